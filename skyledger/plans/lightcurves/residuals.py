"""Residuals from each object's median flux, used to detect flares and miscalibrated files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.aggregates import conditional_counts
from skyledger.operators.joins import join_on_key
from skyledger.plans.lightcurves.statistics import compute_median_fluxes
from skyledger.sinks.scratch import materialize
from skyledger.sources.exports import KEY, LINE_ORIGIN, MEASUREMENT
from skyledger.sources.layout import parse_valid_lines

# The standard deviation of a normal distribution, in units of its median absolute deviation (MAD).
SIGMA_PER_MAD = 1.4826
OUTLIER_SIGMAS = 5.0
# With fewer measurements, the MAD is too uncertain for outlier detection.
MIN_MEASUREMENTS = 10


def find_outliers(forced_lines: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Return the lines whose flux is more than ``sigmas`` above or below their object's median."""
    return (
        _compute_residuals(forced_lines, *LINE_ORIGIN)
        .filter(F.abs("n_sigmas") > sigmas)
        .drop("n_of_object")
    )


def compute_file_offsets(
    forced_lines: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Return each file's eligible measurement count, outlier counts and mean inlier residual.

    Clouds or miscalibration shift all fluxes in a file in the same direction, which shows in the mean
    residual. They also bias the median of any object with at least half its measurements in that file,
    so those measurements are ineligible and count only towards ``n_unjudged``. The mean is null if
    the file has no eligible inliers.
    """
    residual = F.col("n_sigmas")
    inlier_residual = F.when(F.abs(residual) <= sigmas, residual)
    conditions = {
        "too_bright": residual > sigmas,
        "too_faint": residual < -sigmas,
        "ordinary": inlier_residual.isNotNull(),
    }
    file_object_stats = (
        _compute_residuals(forced_lines, "file_path")
        .groupBy("file_path", KEY, "n_of_object")
        .agg(
            F.count("*").alias("n_measurements"),
            *conditional_counts(conditions),
            F.sum(inlier_residual).alias("sum_sigmas"),
        )
    )
    is_eligible = 2 * F.col("n_measurements") < F.col("n_of_object")

    def sum_eligible(col_name: str) -> Column:
        return F.sum(F.when(is_eligible, F.col(col_name)).otherwise(0))

    return file_object_stats.groupBy("file_path").agg(
        *[
            sum_eligible(name).alias(name)
            for name in ("n_measurements", "n_too_bright", "n_too_faint")
        ],
        F.try_divide(sum_eligible("sum_sigmas"), sum_eligible("n_ordinary")).alias(
            "mean_sigmas"
        ),
        (F.sum("n_measurements") - sum_eligible("n_measurements")).alias("n_unjudged"),
    )


def _compute_residuals(forced_lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return fluxes with ``median_flux`` and ``n_sigmas`` for objects with enough measurements and a nonzero MAD."""
    is_eligible = (F.col("n_measurements") >= MIN_MEASUREMENTS) & (
        F.col("mad_flux") > 0
    )
    baselines = materialize(
        compute_median_fluxes(forced_lines)
        .filter(is_eligible)
        .withColumnRenamed("n_measurements", "n_of_object")
    )
    fluxes = parse_valid_lines(forced_lines, MEASUREMENT).select(
        *passthrough_cols, *MEASUREMENT.names
    )
    n_sigmas = (F.col("flux") - F.col("median_flux")) / (
        SIGMA_PER_MAD * F.col("mad_flux")
    )
    joined = join_on_key(fluxes, baselines, KEY)
    return joined.select(
        *fluxes.columns, "n_of_object", "median_flux", n_sigmas.alias("n_sigmas")
    )
