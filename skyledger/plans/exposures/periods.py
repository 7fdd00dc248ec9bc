"""Find the best-fit period of each light curve, to identify pulsating and eclipsing stars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.periodogram import TrialPeriods, find_best_periods
from skyledger.operators.skew import get_hot_key_threshold
from skyledger.sinks.scratch import materialize
from skyledger.sources.exports import (
    EXPOSURE_TIME,
    FLUX_ERROR,
    KEY,
    LINE_ORIGIN,
    MEASUREMENT,
)
from skyledger.sources.layout import parse_valid_lines

MIN_TIMES = 20

# Computing the sums takes about 3 KB of memory per measurement.
_MAX_CHUNK_ROWS = 20_000


def find_periods(lines: DataFrame, trials: TrialPeriods = TrialPeriods()) -> DataFrame:
    """Return the best-fit ``period_days`` and its ``power`` for each object.

    Objects need at least ``MIN_TIMES`` distinct observation times and a non-constant flux.
    Only measurements with a finite flux, time and positive error are used.
    """
    measurements_df = parse_valid_lines(
        lines, MEASUREMENT.extended(FLUX_ERROR, EXPOSURE_TIME)
    ).filter(F.col("flux_error") > 0)
    # Hash the source location so that identical measurements can also be distributed across tasks.
    with_origin = measurements_df.select(
        KEY, "time", "flux", "flux_error", F.xxhash64(*LINE_ORIGIN)
    )
    materialized = materialize(
        with_origin.toDF(KEY, "time", "value", "error", "origin")
    )
    best_periods = find_best_periods(
        materialized,
        KEY,
        trials,
        MIN_TIMES,
        min(_MAX_CHUNK_ROWS, get_hot_key_threshold(lines.sparkSession)),
    )
    return best_periods.withColumnsRenamed(
        {"n_values": "n_measurements", "period": "period_days"}
    )
