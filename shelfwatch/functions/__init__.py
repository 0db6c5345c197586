"""Column-level helpers: zone-free timestamp arithmetic and rounding."""
