"""Data quality checks to run on the delivered exports before any job processes them."""
