"""Metric plans: catalog, ledgers, PSB, PV, purchase correction and reports."""
