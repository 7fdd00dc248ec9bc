"""Pass counts for a table of user-defined cuts on arbitrary catalogue fields."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.comparisons import (
    equal_to,
    greater_than,
    strictly_between,
    less_than,
)
from skyledger.functions.fields import number, split_fields
from skyledger.operators.joins import join_on_key
from skyledger.operators.ordering import with_running_total
from skyledger.sinks.scratch import materialize
from skyledger.sources.exports import CATALOG

MAX_CUTS_TESTED_PER_LINE = 1000

_COMPARISONS = ("gt", "lt", "eq", "inside")
_RULE_COLUMNS = ("cut_id", "comparison", "threshold", "upper_threshold", "empty_as")


def count_selections(
    lines: DataFrame,
    cuts: DataFrame,
    max_broadcast_cuts: int = MAX_CUTS_TESTED_PER_LINE,
) -> DataFrame:
    """Return the number of passing lines, ``n_pass``, for each ``cut_id``.

    A cut compares the numeric value of field ``field_no``, or ``empty_as`` if the field is empty, with
    its thresholds using ``gt``, ``lt``, ``eq`` or ``inside``. Invalid cuts get a count of zero.

    Up to ``max_broadcast_cuts`` cuts are broadcast and evaluated on every line, which avoids shuffling
    the lines. Above that, counts are derived from the ranks of the thresholds among the field's values.
    """
    valid_cuts = cuts.filter(
        F.col("comparison").isin(*_COMPARISONS) & (F.col("field_no") >= 1)
    )
    valid_cuts = valid_cuts.select(
        (F.col("field_no") - 1).alias("index"), *_RULE_COLUMNS
    )
    texts = lines.select(
        F.posexplode(split_fields(F.col("line_text"), CATALOG.delimiter)).alias(
            "index", "text"
        )
    )
    count_fn = (
        _count_by_predicate
        if valid_cuts.count() <= max_broadcast_cuts
        else _count_by_rank
    )
    partial_counts = count_fn(texts, valid_cuts).unionByName(
        cuts.select("cut_id", F.lit(0).alias("n"))
    )
    return partial_counts.groupBy("cut_id").agg(F.sum("n").alias("n_pass"))


def _passes_cut(value: Column) -> Column:
    comparison = F.col("comparison")
    threshold = F.col("threshold")
    return (
        F.when(comparison == "gt", greater_than(value, threshold))
        .when(comparison == "lt", less_than(value, threshold))
        .when(comparison == "eq", equal_to(value, threshold))
        .otherwise(strictly_between(value, threshold, F.col("upper_threshold")))
    )


def _count_by_predicate(texts: DataFrame, cuts: DataFrame) -> DataFrame:
    """Evaluate the cuts with a broadcast join, parsing only the fields they reference, once each."""
    rules_by_field = cuts.groupBy("index").agg(
        F.collect_list(F.struct(*_RULE_COLUMNS)).alias("rules")
    )
    parsed = F.struct(
        number(F.col("text")).alias("value"), (F.col("text") == "").alias("is_empty")
    )
    return (
        texts.join(F.broadcast(rules_by_field), "index")
        .select("rules", F.inline_outer(F.array(parsed)))
        .select("value", "is_empty", F.inline_outer("rules"))
        .filter(
            _passes_cut(
                F.when(F.col("is_empty"), F.col("empty_as")).otherwise(F.col("value"))
            )
        )
        .select("cut_id", F.lit(1).alias("n"))
    )


def _count_by_rank(texts: DataFrame, cuts: DataFrame) -> DataFrame:
    """Express each cut's count as the rank of its upper bound minus the rank of its lower bound.

    Real NaN values never pass a cut, so NaN, which Spark sorts last, is the sentinel for empty fields.
    """
    key_columns = ["index", "value"]
    bounds = materialize(cuts.select("cut_id", "index", F.inline(_range_bounds())))
    text = F.col("text")
    value = F.when(text == "", math.nan).otherwise(F.nanvl(number(text), F.lit(None)))
    referenced_fields = join_on_key(
        texts, materialize(bounds.select("index").distinct()), "index", "left_semi"
    )
    histogram = materialize(
        referenced_fields.select(
            "index", value.alias("value"), F.lit(1).alias("copies")
        )
        .unionByName(bounds.select(*key_columns, F.lit(0).alias("copies")))
        .filter(F.col("value").isNotNull())
        .groupBy(key_columns)
        .agg(F.sum("copies").alias("copies"))
    )
    ranks = materialize(with_running_total(histogram, "index", "value", "copies"))
    rank = F.col("running_total") - F.when(F.col("inclusive"), 0).otherwise(
        F.col("copies")
    )
    return join_on_key(bounds, ranks, key_columns).select(
        "cut_id", (F.col("sign") * rank).alias("n")
    )


def _range_bounds() -> Column:
    """Return the bounds whose signed ranks sum to a cut's count, or an empty array if nothing can pass."""

    def build_bounds(
        lower: Column | float,
        upper: Column | float,
        include_lower: bool,
        include_upper: bool,
    ) -> Column:
        bounds = ((lower, not include_lower, -1), (upper, include_upper, 1))
        names = ("value", "inclusive", "sign")
        return F.array(
            *[
                F.struct(*[F.lit(item).alias(name) for item, name in zip(bound, names)])
                for bound in bounds
            ]
        )

    comparison = F.col("comparison")
    threshold = F.col("threshold")
    upper = F.col("upper_threshold")
    numeric_bounds = (
        F.when(threshold.isNull() | F.isnan(threshold), None)
        .when(comparison == "gt", build_bounds(threshold, math.inf, False, True))
        .when(comparison == "lt", build_bounds(-math.inf, threshold, True, False))
        .when(comparison == "eq", build_bounds(threshold, threshold, True, True))
        .when(less_than(threshold, upper), build_bounds(threshold, upper, False, False))
    )
    empty_field_bounds = F.when(
        _passes_cut(F.col("empty_as")), build_bounds(math.nan, math.nan, True, True)
    )
    return F.flatten(F.array_compact(F.array(numeric_bounds, empty_field_bounds)))
