"""Structured Streaming jobs over the stock ledgers and status samples."""
