"""Per-object time series analysis: light curves, robust means and variability."""
