"""The chi-square test of each key's finite values against a constant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.comparisons import greater_than
from skyledger.functions.fields import finite_or_null
from skyledger.operators.joins import join_on_key
from skyledger.sinks.scratch import materialize, materialize_and_count

# Catastrophic cancellation: subtracting sums that agree in over six digits leaves under ten significant digits.
_MAX_CANCELLATION = 1e6


def find_excess_scatter(
    df: DataFrame,
    key: str,
    value_column: str,
    error_column: str,
    min_values: int,
    reduced_chi2_above: float,
) -> DataFrame:
    """Return the keys whose values scatter more than their errors explain. Errors must be positive.

    The result has ``n_values``, the inverse-variance weighted ``mean``, and the ``reduced_chi2`` about it.
    One aggregation pass is enough for nearly every key. If a key's sums cancel or overflow, a second
    pass recomputes them relative to its most precise measurement, which keeps them small.
    """
    measurements = df.select(
        key, F.col(value_column).alias("value"), F.col(error_column).alias("error")
    )
    chi2 = F.col("chi2")
    tolerance = F.col("squares") / _MAX_CANCELLATION
    dof = F.col("n_values") - 1
    is_finite = finite_or_null(chi2 + F.col("weight")).isNotNull()
    is_below_threshold = is_finite & (chi2 + tolerance <= reduced_chi2_above * dof)
    is_stable = is_finite & (chi2 > tolerance)
    sums = _weighted_sums(measurements, key, origin=F.lit(0.0), unit=F.lit(1.0))
    is_candidate = (F.col("n_values") >= max(min_values, 2)) & ~is_below_threshold
    sums, n_unstable = materialize_and_count(
        sums.filter(is_candidate), where=~is_stable
    )
    if n_unstable:
        baselines = materialize(
            sums.filter(~is_stable).select(key, "best_value", "best_error")
        )
        recomputed = _weighted_sums(
            join_on_key(measurements, baselines, key),
            key,
            F.col("best_value"),
            F.col("best_error"),
        )
        sums = sums.filter(is_stable).unionByName(recomputed)
    scatter = sums.select(
        key, "n_values", "mean", F.try_divide(chi2, dof).alias("reduced_chi2")
    )
    return scatter.filter(greater_than(F.col("reduced_chi2"), reduced_chi2_above))


def _weighted_sums(
    measurements: DataFrame, key: str, origin: Column, unit: Column
) -> DataFrame:
    """Compute the weighted sums, ``mean`` and ``chi2`` for each key.

    Values are relative to ``origin`` and weights are in units of ``1/unit**2``. Both must be constant within a key.
    """
    sqrt_weight = unit / F.col("error")
    residual = (F.col("value") - origin) / F.col("error")
    sums = measurements.groupBy(key).agg(
        F.count("*").alias("n_values"),
        F.min(origin).alias("origin"),
        F.min(unit).alias("unit"),
        F.sum(sqrt_weight * sqrt_weight).alias("weight"),
        F.sum(sqrt_weight * residual).alias("moment"),
        F.sum(residual * residual).alias("squares"),
        F.min_by("value", "error").alias("best_value"),
        F.min("error").alias("best_error"),
    )
    mean_offset = F.try_divide("moment", "weight")
    return sums.withColumns(
        {
            "mean": F.col("origin") + mean_offset * F.col("unit"),
            "chi2": F.col("squares") - mean_offset * F.col("moment"),
        }
    )
