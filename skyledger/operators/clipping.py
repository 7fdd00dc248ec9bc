"""Per-key sigma clipping of finite values.

A key that fits in one task is collected into a sorted array and clipped there, in a single shuffle.
Hot keys are never collected: each pass over them uses map-side partial aggregation.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_on_key
from skyledger.operators.skew import KeyedRows
from skyledger.sinks.scratch import materialize, materialize_and_count


def clipped_mean(
    keyed: KeyedRows, value_col: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Return ``n_values`` per key, along with ``n_kept``, ``mean`` and ``stddev`` after sigma clipping.

    Each pass permanently drops values more than ``sigmas`` sample standard deviations from the mean
    of the remaining values. Clipping stops when a pass drops nothing, or after ``max_passes``.
    """
    if sigmas < 1 or max_passes < 1:
        raise ValueError(
            "clipping needs at least one pass and a limit of at least one sigma"
        )
    kwargs = {"key": keyed.key, "sigmas": sigmas, "max_passes": max_passes}
    return keyed.values(value_col).per_key(
        partial(_clip_arrays, **kwargs), partial(_clip_iteratively, **kwargs)
    )


def _clip_arrays(
    values: DataFrame, key: str, sigmas: float, max_passes: int
) -> DataFrame:
    def clip(state: Column, _: Column) -> Column:
        inliers = state["kept"]
        filtered = _with_moments(
            inliers,
            lambda mean, stddev: F.filter(
                inliers, lambda value: _is_within_sigmas(value, mean, stddev, sigmas)
            ),
        )
        next_state = F.struct(filtered.alias("kept"), F.size(inliers).alias("n_before"))
        return F.when(F.size(inliers) == state["n_before"], state).otherwise(next_state)

    initial_state = F.struct(F.col("values").alias("kept"), F.lit(-1).alias("n_before"))
    inliers = F.aggregate(F.sequence(F.lit(1), F.lit(max_passes)), initial_state, clip)[
        "kept"
    ]
    moments = _with_moments(
        F.col("kept"),
        lambda mean, stddev: F.struct(mean.alias("mean"), stddev.alias("stddev")),
    )
    return (
        values.groupBy(key)
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
        .select(
            key,
            F.size("values").cast("bigint").alias("n_values"),
            inliers.alias("kept"),
        )
        .select(
            key,
            "n_values",
            F.size("kept").cast("bigint").alias("n_kept"),
            moments.alias("moments"),
        )
        .select(key, "n_values", "n_kept", "moments.*")
    )


def _clip_iteratively(
    values: DataFrame, key: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Clip by repeated aggregation. A key's inliers form a range, so each pass stores its bounds, not the values."""
    value = F.col("value")
    aggregates = [
        F.count("*").alias("n_kept"),
        F.least(F.greatest(F.avg(value), F.min(value)), F.max(value)).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    ]
    is_inlier = value.between(F.col("lowest"), F.col("highest")) & _is_within_sigmas(
        value, F.col("mean"), F.col("stddev"), sigmas
    )
    state = materialize(
        values.groupBy(key).agg(F.count("*").alias("n_values"), *aggregates)
    )
    for _ in range(max_passes):
        grouped_inliers = join_on_key(values, state, key).filter(is_inlier).groupBy(key)
        state, n_changed = materialize_and_count(
            grouped_inliers.agg(
                F.max("n_values").alias("n_values"),
                F.max("n_kept").alias("n_before"),
                *aggregates
            ),
            where=F.col("n_kept") < F.col("n_before"),
        )
        if not n_changed:
            break
    return state.select(key, "n_values", "n_kept", "mean", "stddev")


def _is_within_sigmas(
    value: Column, mean: Column, stddev: Column, sigmas: float
) -> Column:
    """Check the clipping limit. Always true if ``stddev`` is zero or null, as it is for a single value."""
    return F.coalesce(
        (F.abs(value - mean) <= sigmas * stddev) | (stddev == 0), F.lit(True)
    )


def _with_moments(
    sorted_values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return ``func(mean, stddev)`` for a sorted array, computing each sum over the array only once."""
    size = F.size(sorted_values)

    def sum_terms(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            sorted_values, F.lit(0.0), lambda acc, value: acc + term(value)
        )

    def with_mean(mean: Column) -> Column:
        sum_of_squares = sum_terms(lambda value: F.pow(value - mean, 2))
        return _evaluate_once(
            F.sqrt(F.try_divide(sum_of_squares, size - 1)), partial(func, mean)
        )

    # Shift by one of the values before summing, so a constant array has an exact mean and zero variance.
    middle = F.get(sorted_values, F.shiftright(size, 1))
    return _evaluate_once(
        _evaluate_once(
            middle, lambda shift: shift + sum_terms(lambda value: value - shift) / size
        ),
        with_mean,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element that refers to it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
