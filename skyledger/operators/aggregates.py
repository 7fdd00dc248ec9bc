"""Aggregations that use map-side partial aggregation to reduce rows before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_SUM_TYPE = "decimal(38,0)"


def conditional_counts(predicates: Mapping[str, Column]) -> list[Column]:
    """Build one ``n_<name>`` count per predicate, so that all counts share a single scan."""
    return [
        F.count_if(predicate).alias(f"n_{name}")
        for name, predicate in predicates.items()
    ]


def exact_sum(column: Column) -> Column:
    """Sum 64-bit integers into a decimal to avoid overflow. Return 0 if there are no values.

    Row-by-row decimal addition is slow. Instead, each integer is split into four 16-bit words that are
    summed as integers, which is safe for 10**14 rows. Only those four sums are combined as decimals.
    """
    total = F.sum(F.shiftright(column, 48)).cast(EXACT_SUM_TYPE)
    for shift in (32, 16, 0):
        total = total * (1 << 16) + F.sum(
            F.shiftright(column, shift).bitwiseAND(0xFFFF)
        )
    return F.coalesce(total, F.lit(0))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *also: Column
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls sort lowest), plus the aggregates in ``also``.

    Uses an aggregation instead of a ranking window, so each task shuffles only one row for a hot key.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    grouped = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("_latest"), *also
    )
    return grouped.select("*", "_latest.*").drop("_latest")
