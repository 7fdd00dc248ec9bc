"""Exact per-key medians of finite values.

A key that fits in one task is collected into a sorted array and reduced there, in a single shuffle.
Hot keys are never collected: their middle values are selected by rank.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_on_key
from skyledger.operators.ordering import with_running_total
from skyledger.operators.skew import KeyedRows
from skyledger.sinks.scratch import materialize

# The quantile sketch's rank error is at most 1/accuracy of the rows, so with at least this many rows
# the two quantiles are guaranteed to bracket both middle values.
_BRACKET_QUANTILES = (0.495, 0.505)
_BRACKET_ACCURACY = 1000
_BRACKET_MIN_ROWS = 1000


def median_and_mad(keyed: KeyedRows, value_col: str) -> DataFrame:
    """Return ``n_values``, the exact ``median`` and the median absolute deviation ``mad`` per key."""
    key = keyed.key
    return keyed.values(value_col).per_key(
        partial(_median_and_mad_by_array, key=key),
        partial(_median_and_mad_by_rank, key=key),
    )


def median(keyed: KeyedRows, value_col: str) -> DataFrame:
    """Return the exact ``median`` per key."""

    def median_by_array(values: DataFrame) -> DataFrame:
        arrays_df = values.groupBy(keyed.key).agg(
            F.sort_array(F.collect_list("value")).alias("values")
        )
        return arrays_df.select(
            keyed.key, _sorted_array_median("values").alias("median")
        )

    return keyed.values(value_col).per_key(
        median_by_array,
        lambda values: _median_by_rank(values, keyed.key).drop("n_values"),
    )


def _median_and_mad_by_array(values: DataFrame, key: str) -> DataFrame:
    deviations = F.sort_array(
        F.transform("values", lambda value: F.abs(value - F.col("median")))
    )
    return (
        values.groupBy(key)
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
        .withColumn("median", _sorted_array_median("values"))
        .withColumn("deviations", deviations)
        .select(
            key,
            F.size("values").cast("bigint").alias("n_values"),
            "median",
            _sorted_array_median("deviations").alias("mad"),
        )
    )


def _median_and_mad_by_rank(values: DataFrame, key: str) -> DataFrame:
    medians = materialize(_median_by_rank(values, key))
    deviations = join_on_key(values, medians, key).select(
        key, F.abs(F.col("value") - F.col("median")).alias("value")
    )
    mads = _median_by_rank(deviations, key).select(key, F.col("median").alias("mad"))
    return medians.join(mads, key)


def _median_by_rank(values: DataFrame, key: str) -> DataFrame:
    """Compute the exact median while shuffling only the 1% of values closest to it.

    Approximate quantiles bracket the median. Clamping all other values to the bracket's bounds leaves
    the median unchanged and lets them be counted instead of sorted.
    """
    brackets = materialize(
        values.groupBy(key).agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", _BRACKET_QUANTILES, _BRACKET_ACCURACY).alias(
                "bracket"
            ),
        )
    )
    n_values = F.col("n_values")
    clamped = F.least(F.greatest("value", F.get("bracket", 0)), F.get("bracket", 1))
    value_counts = materialize(
        join_on_key(values, brackets, key)
        .withColumn(
            "value",
            F.when(n_values >= _BRACKET_MIN_ROWS, clamped).otherwise(F.col("value")),
        )
        .groupBy(key, "n_values", "value")
        .agg(F.count("*").alias("copies"))
    )
    last_rank = F.col("running_total")
    is_middle_value = (2 * last_rank >= n_values) & (
        2 * (last_rank - F.col("copies")) <= n_values
    )
    return (
        with_running_total(value_counts, key, "value", "copies")
        .filter(is_middle_value)
        .groupBy(key, "n_values")
        .agg(_midpoint(F.min("value"), F.max("value")).alias("median"))
    )


def _midpoint(lower: Column, upper: Column) -> Column:
    return F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2)


def _sorted_array_median(array_col: str) -> Column:
    size = F.size(array_col)
    return _midpoint(
        F.get(array_col, F.shiftright(size - 1, 1)),
        F.get(array_col, F.shiftright(size, 1)),
    )
