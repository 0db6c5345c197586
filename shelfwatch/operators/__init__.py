"""Generic DataFrame operators: skew-safe ordered scans and interval operations."""
