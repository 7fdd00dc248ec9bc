"""Writers for text output, atomically published folders, keyed tables and scratch tables."""
