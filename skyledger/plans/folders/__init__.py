"""Sums and inventories over folder trees of comma-delimited files."""
