"""Per-object flux statistics that account for outliers and unequal measurement errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.clipping import clipped_mean
from skyledger.operators.medians import median_and_mad
from skyledger.operators.scatter import find_excess_scatter
from skyledger.sources.exports import (
    FLUX_ERROR,
    KEY,
    measurements,
    measurements_by_object,
)


def compute_median_fluxes(forced_lines: DataFrame) -> DataFrame:
    """Compute each object's exact median flux and unscaled median absolute deviation."""
    medians = median_and_mad(measurements_by_object(forced_lines), "flux")
    return medians.withColumnsRenamed(
        {"n_values": "n_measurements", "median": "median_flux", "mad": "mad_flux"}
    )


def compute_clipped_fluxes(
    forced_lines: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Compute each object's flux mean and standard deviation after clipping outliers such as cosmic-ray hits."""
    clipped = clipped_mean(
        measurements_by_object(forced_lines), "flux", sigmas, max_passes
    )
    return clipped.withColumnsRenamed(
        {
            "n_values": "n_measurements",
            "mean": "clipped_mean",
            "stddev": "clipped_stddev",
        }
    )


def find_variables(
    forced_lines: DataFrame, min_measurements: int, chi2_above: float
) -> DataFrame:
    """Return the objects whose reduced chi-square against a constant flux exceeds ``chi2_above``.

    Only measurements with a positive, finite error are included.
    """
    valid_measurements = measurements(forced_lines, FLUX_ERROR).filter(
        F.col("flux_error") > 0
    )
    variable_objects = find_excess_scatter(
        valid_measurements, KEY, "flux", "flux_error", min_measurements, chi2_above
    )
    return variable_objects.withColumnsRenamed(
        {"n_values": "n_measurements", "mean": "weighted_flux"}
    )
