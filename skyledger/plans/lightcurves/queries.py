"""Queries on the ``forced_lines`` table. Exports write to a scratch path unless ``output`` is given."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.lightcurves import curves, residuals, statistics
from skyledger.sinks.scratch import new_scratch_path
from skyledger.sources.tables import read_table


def light_curve_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each object's measurements in exposure order and compute the flux change at each step."""
    return curves.build_light_curves(_lines(spark, data_dir))


def latest_measurement_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest line per object and exposure, deduplicating resent and remeasured lines."""
    return curves.export_latest(
        _lines(spark, data_dir), output or new_scratch_path(spark, "latest")
    )


def flux_median_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each object's exact median flux and median absolute deviation."""
    return statistics.compute_median_fluxes(_lines(spark, data_dir))


def clipped_mean_flux(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute each object's mean flux after iterative sigma clipping."""
    return statistics.compute_clipped_fluxes(
        _lines(spark, data_dir), sigmas, max_passes
    )


def variable_objects(
    spark: SparkSession,
    data_dir: str,
    min_measurements: int = 5,
    chi2_above: float = 5.0,
) -> DataFrame:
    """Find the objects whose flux varies more than their measurement errors explain."""
    return statistics.find_variables(
        _lines(spark, data_dir), min_measurements, chi2_above
    )


def flux_outlier_lines(
    spark: SparkSession, data_dir: str, sigmas: float = residuals.OUTLIER_SIGMAS
) -> DataFrame:
    """Find outliers relative to each object's median flux, such as flares and cosmic rays."""
    return residuals.find_outliers(_lines(spark, data_dir), sigmas)


def file_flux_offsets(
    spark: SparkSession, data_dir: str, sigmas: float = residuals.OUTLIER_SIGMAS
) -> DataFrame:
    """Compute each file's flux offset from the per-object medians to detect miscalibrated files."""
    return residuals.compute_file_offsets(_lines(spark, data_dir), sigmas)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forced_lines")
