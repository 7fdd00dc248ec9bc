"""Audit join fan-out and unmatched lines using per-key line counts instead of running the full join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.fields import integer
from skyledger.operators.joins import join_on_key, materialize_unless_small
from skyledger.sinks.filesystem import require_absent
from skyledger.sinks.scratch import materialize
from skyledger.sources.exports import (
    KEY,
    LINE_ORIGIN,
    is_joinable,
    with_join_key,
    line_key,
)
from skyledger.sources.tables import union_tables


def count_lines_per_key(forced_lines: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Count each export's lines per join key as ``n_forced`` and ``n_object``.

    Lines with too few fields are counted under the null key.
    """
    join_key = F.when(is_joinable(), line_key()).alias(KEY)
    is_forced = F.col("is_forced")
    return (
        forced_lines.select(join_key, F.lit(True).alias("is_forced"))
        .union(object_lines.select(join_key, F.lit(False)))
        .groupBy(KEY)
        .agg(
            F.count_if(is_forced).alias("n_forced"),
            F.count_if(~is_forced).alias("n_object"),
        )
    )


def count_join(forced_lines: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Return one summary row counting total and short lines per input, shared keys and joined pairs."""
    is_short = F.col(KEY).isNull()
    n_forced = F.col("n_forced")
    n_object = F.col("n_object")
    n_pairs = F.when(~is_short, n_forced * n_object)
    metrics = {
        "n_forced_lines": n_forced,
        "n_object_lines": n_object,
        "n_forced_short": F.when(is_short, n_forced),
        "n_object_short": F.when(is_short, n_object),
        "n_shared_keys": F.when(n_pairs > 0, 1),
        "n_pairs": n_pairs,
    }
    agg_exprs = [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name) for name, expr in metrics.items()
    ]
    return count_lines_per_key(forced_lines, object_lines).agg(*agg_exprs)


def profile_fanout(forced_lines: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Return the key count, pair count and minimum key for each (``n_forced``, ``n_object``) combination."""
    return (
        _count_lines_per_joinable_key(forced_lines, object_lines)
        .groupBy("n_forced", "n_object")
        .agg(
            F.count("*").alias("n_keys"),
            F.sum(F.col("n_forced") * F.col("n_object")).alias("n_pairs"),
            F.min(KEY).alias("first_key"),
        )
    )


def count_file_pairs(forced_lines: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Count joined pairs and shared keys for each matching measurement file and object file.

    ``pair_share`` is the fraction of the measurement file's pairs that come from that object file.
    """
    forced_counts, object_counts = (
        materialize_unless_small(
            with_join_key(lines)
            .groupBy(KEY, "file_path")
            .count()
            .toDF(KEY, f"{side}_path", f"n_{side}")
        )
        for side, lines in (("forced", forced_lines), ("object", object_lines))
    )
    # Keys can be skewed even after aggregating per file: a header line's key may appear in every file.
    file_pair_counts = (
        join_on_key(forced_counts, object_counts, KEY)
        .groupBy("forced_path", "object_path")
        .agg(
            F.sum(F.col("n_forced") * F.col("n_object")).alias("n_pairs"),
            F.count("*").alias("n_keys"),
        )
    )
    # Each window partition holds at most one row per object file, regardless of file size.
    forced_file_total = F.sum("n_pairs").over(Window.partitionBy("forced_path"))
    return file_pair_counts.withColumn(
        "pair_share", F.col("n_pairs") / forced_file_total
    )


def parse_key_as_id() -> Column:
    """Parse the trimmed join key as an integer, or return null if it is not one."""
    return integer(F.trim(KEY))


def find_key_format_conflicts(
    forced_lines: DataFrame, object_lines: DataFrame
) -> DataFrame:
    """Find keys such as ``7``, ``07`` and ``+7`` that format the same id differently and so fail to join."""
    key_variants = _count_lines_per_joinable_key(forced_lines, object_lines).select(
        F.col(KEY).alias("key_text"),
        parse_key_as_id().alias("object_id"),
        "n_forced",
        "n_object",
    )
    # Give each unparseable key its own window partition to avoid skew on the null id.
    id_window = Window.partitionBy(
        "object_id", F.when(F.col("object_id").isNull(), F.col("key_text"))
    )
    variant_counts = key_variants.withColumn(
        "n_spellings", F.count("*").over(id_window)
    )
    return variant_counts.filter(F.col("n_spellings") > 1).drop("n_spellings")


def export_unmatched(
    forced_lines: DataFrame, object_lines: DataFrame, output: str
) -> DataFrame:
    """Write the lines whose key is missing from the other export, partitioned by ``source_table``.

    Unmatched keys are derived from the per-key counts. There are usually few enough to broadcast,
    which avoids shuffling the lines.
    """
    spark = forced_lines.sparkSession
    require_absent(spark, output)
    key_counts = _count_lines_per_joinable_key(forced_lines, object_lines)
    unmatched_keys = materialize(
        key_counts.filter(F.least("n_forced", "n_object") == 0).select(KEY)
    )
    lines = with_join_key(
        union_tables({"forced_lines": forced_lines, "object_lines": object_lines})
    )
    columns = ["source_table", *LINE_ORIGIN, KEY, "line_text"]
    unmatched_lines = join_on_key(
        lines.select(columns), unmatched_keys, KEY, "left_semi"
    ).select(columns)
    unmatched_lines.write.partitionBy("source_table").parquet(output)
    return spark.read.schema(unmatched_lines.schema).parquet(output).select(columns)


def _count_lines_per_joinable_key(
    forced_lines: DataFrame, object_lines: DataFrame
) -> DataFrame:
    return count_lines_per_key(forced_lines, object_lines).filter(
        F.col(KEY).isNotNull()
    )
