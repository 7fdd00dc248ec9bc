"""Near-duplicate document grouping using locality-sensitive hashing (LSH) on banded min-max hashes.

The algorithm avoids all-pairs comparison within a bucket:

1. Documents with identical shingle sets are linked to the one with the lowest id, and only that
   representative is processed further.
2. Each bucket member is compared with the bucket's centre. For a group of near-duplicates of any
   size, this takes only a few comparisons per document.
3. A bucket whose non-centre members span multiple components may contain undetected edges. These
   documents go through an exact prefix filter that generates only cross-component candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.common.frames import bloom_join, split_by_bloom_filter
from skyledger.llm.dedup.leftovers import find_cross_component_pairs
from skyledger.llm.dedup.shingles import MinMaxHash, JaccardSimilarity
from skyledger.operators.components import connected_components
from skyledger.operators.joins import (
    profile_join_keys,
    join_on_key,
    materialize_unless_small,
)
from skyledger.operators.skew import KeyStats
from skyledger.sinks.scratch import materialize, materialize_and_count


def find_near_duplicate_groups(
    docs_df: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    hasher: MinMaxHash = MinMaxHash(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    Similar documents are connected by edges, each verified against the full shingle sets.
    ``component_id`` is the lowest id in the connected component, and the document with that id is
    kept. Rows with a null id or no words (including null text) produce no edges and are kept. Rows
    with duplicate ids are each returned, and the edges of all their texts apply to that id. Other
    input columns are ignored.
    """
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), "text")
    hashed_df = texts_df.select(
        "doc_id", hasher.sketch("text", similarity).alias("sketch")
    )
    sketches_df = materialize(hashed_df.select("doc_id", "sketch.*"))
    representatives_df, duplicate_edges_df = _deduplicate_shingle_sets(sketches_df)
    entries_df = representatives_df.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    # Every join on bucket uses a subset of these entries, so profile the keys once and reuse the statistics.
    bucket_stats = profile_join_keys(entries_df, ["bucket"])
    members_df = _get_bucket_members(entries_df, bucket_stats)
    non_centre_df = _get_non_centre_members(members_df, bucket_stats)

    candidates_df = materialize(
        bloom_join(
            texts_df, members_df.select("doc_id"), ["doc_id"], "left_semi"
        ).distinct()
    )
    sizes = F.col("n_shingles"), F.col("centre_shingles")
    eligible_df = non_centre_df.filter(similarity.suffices(F.least(*sizes), *sizes))
    edges_df = _verify_pairs(
        eligible_df.selectExpr("doc_id AS source", "centre AS target"),
        candidates_df,
        similarity,
    )
    components_df = connected_components(
        materialize(edges_df.unionByName(duplicate_edges_df))
    )

    unresolved_df = candidates_df.join(
        _find_unresolved_members(non_centre_df, components_df, bucket_stats), "doc_id"
    )
    unresolved_df, n_unresolved = materialize_and_count(unresolved_df)
    if n_unresolved:
        pairs_df = find_cross_component_pairs(unresolved_df, similarity)
        new_edges_df, n_new_edges = materialize_and_count(
            _verify_pairs(pairs_df, unresolved_df, similarity)
        )
        if n_new_edges:
            components_df = connected_components(
                new_edges_df.union(components_df.select("node", "component"))
            )

    groups_df = _with_component(
        sketches_df.select("doc_id", "n_shingles"), components_df
    )
    return groups_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all columns and one row per non-null id."""
    groups_df = find_near_duplicate_groups(docs_df, similarity).dropna(subset="doc_id")
    status_df = groups_df.groupBy(
        F.col("doc_id").cast(docs_df.schema["doc_id"].dataType).alias("doc_id")
    ).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows"))
    affected_df = materialize(status_df.filter(~F.col("kept") | (F.col("n_rows") > 1)))
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs_df, affected_df, ["doc_id"]
    )
    packed_df = candidates_df.select("doc_id", F.struct("*").alias("row")).filter(
        F.col("doc_id").isNotNull()
    )
    deduped_df = packed_df.groupBy("doc_id").agg(
        F.min_by("row", F.xxhash64("row.text")).alias("row")
    )
    kept_df = deduped_df.join(
        affected_df.filter(~F.col("kept")), "doc_id", "left_anti"
    ).select("row.*")
    return (
        unmatched_df.filter(F.col("doc_id").isNotNull())
        .union(docs_df.filter(F.col("doc_id").isNull()))
        .union(kept_df)
    )


def _deduplicate_shingle_sets(sketches_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of the lowest-id document for each shingle set, and edges to it from its duplicates."""
    valid_df = sketches_df.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    deduped_df = materialize(
        valid_df.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_copies"),
            F.any_value("buckets").alias("buckets"),
        )
    )
    dups_df = materialize_unless_small(
        deduped_df.filter(F.col("n_copies") > 1).selectExpr(
            "digest", "doc_id AS target"
        )
    )
    edges_df = join_on_key(
        valid_df.selectExpr("digest", "doc_id AS source"), dups_df, "digest", "left"
    )
    return deduped_df, edges_df.filter(F.col("source") != F.col("target")).select(
        "source", "target"
    )


def _get_bucket_members(entries_df: DataFrame, bucket_stats: KeyStats) -> DataFrame:
    """Return entries that share a ``bucket``, adding ``n_met``: the document's collision count over all buckets."""
    shared_buckets_df = materialize(
        entries_df.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    candidates_df, _ = split_by_bloom_filter(entries_df, shared_buckets_df, ["bucket"])
    return materialize(
        join_on_key(candidates_df, shared_buckets_df, "bucket", "left", [bucket_stats])
        .filter(F.col("count").isNotNull())
        .withColumn(
            "n_met", F.sum(F.col("count") - 1).over(Window.partitionBy("doc_id"))
        )
    )


def _get_non_centre_members(df: DataFrame, bucket_stats: KeyStats) -> DataFrame:
    """Return the members of each ``bucket`` except its ``centre``, the member with the most collisions overall."""
    centres_df = (
        df.groupBy("bucket")
        .agg(F.max(F.struct("n_met", "doc_id", "n_shingles")).alias("best"))
        .selectExpr(
            "bucket", "best.doc_id AS centre", "best.n_shingles AS centre_shingles"
        )
    )
    joined_df = join_on_key(
        df.select("bucket", "doc_id", "n_shingles"),
        centres_df,
        "bucket",
        "left",
        [bucket_stats],
    )
    return materialize(joined_df.filter(F.col("doc_id") != F.col("centre")))


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the distinct (``source``, ``target``) pairs whose texts meet the similarity threshold."""
    joined_df = pairs_df = materialize(pairs_df.distinct())
    id_stats = profile_join_keys(
        pairs_df.select(F.explode(F.array("source", "target")).alias("doc_id")),
        ["doc_id"],
    )
    for side in ("source", "target"):
        side_texts_df = texts_df.select(
            F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")
        )
        joined_df = join_on_key(joined_df, side_texts_df, side, "left", [id_stats])
    return joined_df.filter(similarity.holds("source_text", "target_text")).select(
        "source", "target"
    )


def _find_unresolved_members(
    non_centre_df: DataFrame, components_df: DataFrame, bucket_stats: KeyStats
) -> DataFrame:
    """Return non-centre members (``doc_id``, ``component_id``) of buckets in which they span multiple components."""
    labelled_df = materialize(
        _with_component(non_centre_df.select("doc_id", "bucket"), components_df)
    )
    is_mixed = F.min("component_id") != F.max("component_id")
    mixed_buckets_df = (
        labelled_df.groupBy("bucket").agg(is_mixed.alias("is_mixed")).filter("is_mixed")
    )
    unresolved_df = join_on_key(
        labelled_df, mixed_buckets_df, "bucket", "left_semi", [bucket_stats]
    )
    # Group by doc_id alone so these rows can be joined to their texts without another shuffle.
    return unresolved_df.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id")
    )


def _with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    labelled_df = df.join(
        components_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled_df.withColumn(
        "component_id", F.coalesce("component", "doc_id")
    ).drop("component")
