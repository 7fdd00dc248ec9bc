"""Column expressions for field parsing, comparisons, file paths and spherical geometry."""
