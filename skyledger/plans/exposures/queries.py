"""Queries on the ``exposure_lines`` table. Writes go to scratch space unless ``output`` is given."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.periodogram import TrialPeriods
from skyledger.plans.exposures import calibration, periods
from skyledger.sinks.scratch import new_scratch_path
from skyledger.sources.tables import read_table


def exposure_flux_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exposure's flux offset from the per-object medians, to detect cloudy exposures."""
    return calibration.compute_exposure_offsets(_lines(spark, data_dir))


def calibrated_flux_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_iterations: int = calibration.ITERATIONS,
) -> DataFrame:
    """Fit each exposure's gain and export all measurements with cloud-corrected fluxes."""
    output = output or new_scratch_path(spark, "calibrated")
    return calibration.export_calibrated(_lines(spark, data_dir), output, n_iterations)


def light_curve_periods(
    spark: SparkSession, data_dir: str, trials: TrialPeriods = TrialPeriods()
) -> DataFrame:
    """Find the best-fit period of each well-sampled light curve."""
    return periods.find_periods(_lines(spark, data_dir), trials)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exposure_lines")
