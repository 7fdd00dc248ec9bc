"""Detect and correct cloud-dimmed exposures using objects observed in multiple exposures."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import join_on_key, materialize_unless_small
from skyledger.operators.medians import median, median_and_mad
from skyledger.operators.skew import KeyedRows
from skyledger.plans.lightcurves.residuals import SIGMA_PER_MAD
from skyledger.sinks.filesystem import require_absent
from skyledger.sinks.scratch import materialize, write_and_read_back
from skyledger.sources.exports import (
    EXPOSURE_ID,
    FLUX_ERROR,
    KEY,
    LINE_ORIGIN,
    MEASUREMENT,
    measurements,
)
from skyledger.sources.layout import parse_valid_lines
from skyledger.sources.listing import Paths
from skyledger.sources.text import read_line_table

EXPOSURE = EXPOSURE_ID.name
# Minimum number of exposures needed to establish an object's baseline flux.
MIN_EXPOSURES = 5
# Only measurements above this signal-to-noise ratio are precise enough for calibration.
MIN_CALIBRATOR_SNR = 10
ITERATIONS = 5

_LAYOUT = MEASUREMENT.extended(EXPOSURE_ID, replace(FLUX_ERROR, required=False))


def compute_exposure_offsets(lines: DataFrame) -> DataFrame:
    """Compute each exposure's mean residual from the per-object medians, in flux units and robust sigmas.

    Only objects with enough exposures and a positive MAD are compared. The means are null if there are none.
    """
    measurements_df = materialize(measurements(lines, EXPOSURE_ID))
    baselines = median_and_mad(KeyedRows.of(measurements_df, KEY), "flux").filter(
        F.col("mad") > 0
    )
    residual = F.col("flux") - F.col("median")
    return (
        join_on_key(
            measurements_df,
            materialize(baselines.join(_keys_with_min_exposures(measurements_df), KEY)),
            KEY,
            "left",
        )
        .groupBy(EXPOSURE)
        .agg(
            F.count("*").alias("n_measurements"),
            F.count(residual).alias("n_compared"),
            F.avg(residual).alias("mean_residual"),
            F.avg(residual / (SIGMA_PER_MAD * F.col("mad"))).alias("mean_sigmas"),
        )
    )


def run_calibration_job(
    spark: SparkSession, paths: Paths, output: str, n_iterations: int = ITERATIONS
) -> DataFrame:
    """Run ``export_calibrated`` on text files."""
    require_absent(spark, output)
    return export_calibrated(read_line_table(spark, paths), output, n_iterations)


def export_calibrated(
    lines: DataFrame, output: str, n_iterations: int = ITERATIONS
) -> DataFrame:
    """Write the ``gains`` and ``measurements`` tables to the new folder ``output`` and return ``measurements``.

    ``gain`` and ``calibrated_flux`` are null for measurements whose exposure has no calibrators.
    """
    require_absent(lines.sparkSession, output)
    measurements_df = materialize(
        parse_valid_lines(lines, _LAYOUT).select(*LINE_ORIGIN, *_LAYOUT.names)
    )
    gains = write_and_read_back(
        fit_gains(measurements_df, n_iterations), f"{output}/gains"
    )
    calibrated = join_on_key(measurements_df, gains, EXPOSURE, "left").withColumn(
        "calibrated_flux", _divide_flux_by("gain")
    )
    return write_and_read_back(
        calibrated.select(*LINE_ORIGIN, KEY, EXPOSURE, "gain", "calibrated_flux"),
        f"{output}/measurements",
    )


def fit_gains(measurements_df: DataFrame, n_iterations: int = ITERATIONS) -> DataFrame:
    """Fit each exposure's ``gain`` by median polish of the model flux = object baseline * exposure gain.

    Calibrators are the high-SNR measurements of objects with high SNR in enough exposures. They are
    materialized once, and hot object and exposure keys are detected once, for reuse across iterations.
    """
    if n_iterations < 1:
        raise ValueError(f"gains take at least one iteration, got {n_iterations}")
    error = F.col(FLUX_ERROR.name)
    high_snr = measurements_df.filter(
        (error > 0) & (F.col("flux") > MIN_CALIBRATOR_SNR * error)
    ).select(KEY, EXPOSURE, "flux")
    calibrators = materialize(
        join_on_key(
            high_snr,
            materialize_unless_small(_keys_with_min_exposures(high_snr)),
            KEY,
            "left_semi",
        )
    )
    by_object, by_exposure = (KeyedRows.of(calibrators, key) for key in (KEY, EXPOSURE))

    def refit_factors(
        target: KeyedRows, fixed: KeyedRows, fixed_factors: DataFrame
    ) -> DataFrame:
        joined = join_on_key(calibrators, materialize(fixed_factors), fixed.key, "left")
        return median(
            replace(target, rows=joined.withColumn("ratio", _divide_flux_by("median"))),
            "ratio",
        )

    gains = refit_factors(by_exposure, by_object, median(by_object, "flux"))
    for _ in range(n_iterations - 1):
        gains = refit_factors(
            by_exposure, by_object, refit_factors(by_object, by_exposure, gains)
        )
    return gains.withColumnRenamed("median", "gain")


def _divide_flux_by(factor_column: str) -> Column:
    return F.try_divide("flux", factor_column)


def _keys_with_min_exposures(measurements_df: DataFrame) -> DataFrame:
    exposure_counts = (
        measurements_df.select(KEY, EXPOSURE).distinct().groupBy(KEY).count()
    )
    return exposure_counts.filter(F.col("count") >= MIN_EXPOSURES).select(KEY)
