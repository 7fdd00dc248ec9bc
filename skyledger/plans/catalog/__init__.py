"""Selection cuts, exports, distributions and typed loading for the wide object catalogue."""
