"""Retail stock-availability metrics on Spark.

From stock ledgers, on-sale periods, status samples and delivery lines, compute
how long each product was available in stores or at the supplying hub (PSB),
how long it was on sale (PV), and by how much its purchase quantity should be
corrected (k).
"""

__version__ = "0.1.0"
