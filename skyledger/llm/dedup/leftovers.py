"""Exact candidate filtering for documents that may share an LSH bucket only because of a common passage.

Uses prefix filtering with a positional bound. With shingles ordered globally by ascending frequency,
the overlap of two sets is at most the length of either suffix starting at their first common shingle.
Similar sets must therefore share a shingle in their prefixes, where frequent boilerplate does not appear.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.dedup.shingles import JaccardSimilarity
from skyledger.operators.joins import profile_join_keys, join_on_key
from skyledger.sinks.scratch import materialize


def find_cross_component_pairs(
    docs_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Generate candidate (``source``, ``target``) pairs from (``doc_id``, ``text``, ``component_id``) rows.

    The result includes every similar cross-component pair and no same-component pairs. It may contain duplicates.
    """
    size = F.col("size")
    remaining = F.col("remaining")
    # Prefixes assume the best case: the larger set contains the smaller, and the smaller matches one of equal size.
    larger_df = materialize(
        _rank_shingles(docs_df, similarity).filter(
            100 * remaining >= similarity.percent * size
        )
    )
    smaller_df = larger_df.filter(
        similarity.suffices(remaining, size, size)
    ).selectExpr(
        "shingle",
        "doc_id AS target",
        "component_id AS other",
        "size AS other_size",
        "remaining AS other_remaining",
    )
    shingle_stats = profile_join_keys(larger_df, ["shingle"])

    def skew_aware_join(
        left_df: DataFrame, right_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        # The shingle statistics bound the rows per key on both sides. Without hot keys, neither side needs profiling.
        if shingle_stats.large_keys:
            return join_on_key(materialize(left_df), materialize(right_df), keys)
        return join_on_key(
            left_df, right_df, keys, censuses=[shingle_stats, shingle_stats]
        )

    # Join to best-case bounds per component first, so same-component document pairs are never generated.
    component_bounds_df = smaller_df.groupBy("shingle", "other").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_remaining").alias("other_remaining"),
    )
    candidates_df = (
        skew_aware_join(larger_df, component_bounds_df, ["shingle"])
        .filter((F.col("component_id") != F.col("other")) & _can_be_similar(similarity))
        .select("shingle", "other", "doc_id", "size", "remaining")
    )
    pairs_df = skew_aware_join(candidates_df, smaller_df, ["shingle", "other"]).filter(
        _can_be_similar(similarity)
    )
    return pairs_df.selectExpr("doc_id AS source", "target")


def _rank_shingles(docs_df: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Rank each document's cross-component shingles, rarest first, with ``remaining`` as the suffix length at each."""
    shingles_df = materialize(
        docs_df.select(
            "doc_id", "component_id", similarity.shingles("text").alias("set")
        )
        .withColumn("size", F.size("set").cast("bigint"))
        .select("doc_id", "component_id", "size", F.explode("set").alias("shingle"))
    )
    cross_component_df = (
        shingles_df.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("component_id") != F.max("component_id")).alias("crosses"),
        )
        .filter("crosses")
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(F.desc("frequency"), "shingle")
    return (
        join_on_key(shingles_df, cross_component_df, "shingle", "left")
        .filter("crosses")
        .select(
            *shingles_df.columns,
            F.row_number().over(suffix_window).cast("bigint").alias("remaining")
        )
    )


def _can_be_similar(similarity: JaccardSimilarity) -> Column:
    max_overlap = F.least("remaining", "other_remaining")
    size = F.col("size")
    other_size = F.col("other_size")
    return (other_size <= size) & similarity.suffices(max_overlap, size, other_size)
