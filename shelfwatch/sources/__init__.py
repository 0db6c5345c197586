"""Source tables: fixed schemas and strict readers."""
