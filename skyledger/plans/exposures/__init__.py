"""Cloud detection, gain calibration and period search for the nightly campaign's multi-object exposures."""
