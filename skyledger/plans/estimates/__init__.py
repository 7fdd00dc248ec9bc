"""Fast estimates with known error bounds, for sizing a job before running it."""
