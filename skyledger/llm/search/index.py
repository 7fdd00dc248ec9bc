"""Approximate maximum inner product search using multi-probe p-stable LSH.

Vectors are scaled by the maximum norm and augmented with one coordinate that places them on the unit
sphere, where the nearest neighbour of a normalised query has the largest inner product. Search runs in two passes:

1. Each query probes its few most likely buckets. Its k-th best score bounds the distance to its neighbours.
2. Each query probes buckets in descending probability of containing a point at that distance, until the
   cumulative probability reaches the target recall. Queries that cannot reach it fall back to a full scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import sizes_to_bounds, list_array
from skyledger.llm.common.frames import probe_cells
from skyledger.llm.search.pstable import PStableHash
from skyledger.llm.search.scoring import CANDIDATE_SCHEMA, best_in_cell, to_matrix
from skyledger.llm.search.sizing import MAX_PROBES_PER_TABLE, TARGET_RECALL, IndexSizing
from skyledger.operators.joins import join_on_key
from skyledger.sinks.scratch import materialize, materialize_and_count

# Bucket containing every vector, equivalent to a hash table with no projections.
_FULL_SCAN_BUCKET = 0
# Buckets over _PART_ROWS rows are split into parts. Each task processes about _CELL_VALUES vector elements.
_PART_ROWS = 4096
_CELL_VALUES = 1 << 21
_INITIAL_PROBES_PER_TABLE = 3
_PLANNING_BATCH_SIZE = 128


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Convert (``vec_id``, ``embedding``) rows to deduplicated (``id``, ``vector``, ``norm``) rows.

    Drops rows with a null id, and vectors that are null, zero or contain a null or non-finite value.
    """
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors = df.select(
        F.col("vec_id").cast("bigint"), "embedding", F.sqrt(squared_norm)
    ).toDF("id", "vector", "norm")
    is_valid = F.col("id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < np.inf)
    return vectors.filter(is_valid).distinct()


@dataclass(frozen=True)
class MultiprobeIndex:
    """LSH index holding valid vectors in ``rows`` (``id``, ``vector``, ``buckets``) and the query hashing parameters."""

    rows: DataFrame
    n_rows: int
    largest_norm: float
    hashing: PStableHash

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sizing: IndexSizing = IndexSizing(),
        **hash_options: float
    ) -> Self:
        """Index the output of ``select_valid_vectors``, zero-padding shorter vectors.

        ``hash_options`` are passed to ``PStableHash``. If ``n_projections`` is omitted, ``sizing`` tunes it to the data.
        """
        vectors = materialize(select_valid_vectors(embeddings))
        n_rows, n_dimensions, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max("norm")
        ).first()
        hasher, max_norm = (
            PStableHash((n_dimensions or 1) + 1, **hash_options),
            max_norm or 1.0,
        )
        padded = vectors.select("id", _resize_vector(hasher))
        if "n_projections" not in hash_options:
            hasher = sizing.refined(hasher, padded, n_rows, max_norm)

        @F.arrow_udf("array<bigint>")
        def assign_buckets(batch: pa.Array) -> pa.Array:
            scaled = to_matrix(batch) / max_norm
            extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
            keys = hasher.buckets(np.column_stack([scaled, extra_coordinate]))
            return list_array(keys.ravel(), hasher.n_tables * np.arange(len(batch) + 1))

        return cls(
            materialize(padded.withColumn("buckets", assign_buckets("vector"))),
            n_rows,
            max_norm,
            hasher,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        max_probes_per_table: int = MAX_PROBES_PER_TABLE,
    ) -> DataFrame:
        """Return the approximate top ``k`` matches for each valid query vector, excluding the query's own id.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner
        product in double precision. Ties are broken by ascending id, and an id with multiple vectors uses
        its highest score. A query returns fewer than ``k`` rows only if the index has no more matches.
        """
        queries = self._queries(queries)
        initial_probes = self._probes(
            F.lit(-np.inf), recall=None, per_table=_INITIAL_PROBES_PER_TABLE
        )
        initial_top_k = materialize(
            _merge_top_k(
                self._candidates(queries.withColumn("buckets", initial_probes), k), k
            )
        )
        min_scores = initial_top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score"
        )
        bounded_queries = queries.join(min_scores, "id", "left").withColumn(
            "floor", F.coalesce("score", "floor")
        )
        probes = self._probes(F.col("floor"), recall, max_probes_per_table)
        candidates = self._candidates(
            bounded_queries.select("id", "vector", "floor", probes.alias("buckets")), k
        )
        return _merge_top_k(candidates.unionByName(initial_top_k.drop("rank")), k)

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run the brute-force equivalent of ``search``, scoring every query against every vector in blocks."""
        full_scan = F.array(F.lit(_FULL_SCAN_BUCKET).cast("bigint"))
        return _merge_top_k(
            self._candidates(
                self._queries(queries).withColumn("buckets", full_scan), k
            ),
            k,
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        return materialize(
            select_valid_vectors(queries).select(
                "id", _resize_vector(self.hashing), F.lit(-np.inf).alias("floor")
            )
        )

    def _probes(
        self, min_score: Column, recall: float | None, per_table: int
    ) -> Column:
        """Select the most likely buckets. If ``recall`` is set, keep only enough to reach it at ``min_score``."""
        hasher, max_norm = self.hashing, self.largest_norm

        def plan_probes(vectors: np.ndarray, min_scores: np.ndarray) -> pa.Array:
            keys, expected_recall = hasher.probes_for_scores(
                vectors, min_scores / max_norm, per_table
            )
            n_probes = np.full(len(keys), keys.shape[1])
            if recall is not None:
                needs_full_scan = (expected_recall[:, -1] < recall) | np.isinf(
                    min_scores
                )
                n_probes = np.where(
                    needs_full_scan, 1, (expected_recall < recall).sum(axis=1) + 1
                )
                keys[needs_full_scan, 0] = _FULL_SCAN_BUCKET
            return list_array(
                keys[np.arange(keys.shape[1]) < n_probes[:, None]],
                sizes_to_bounds(n_probes),
            )

        def plan_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for vectors, min_scores in batches:
                for start in range(0, len(vectors), _PLANNING_BATCH_SIZE):
                    block = slice(start, start + _PLANNING_BATCH_SIZE)
                    yield plan_probes(
                        to_matrix(vectors[block]), min_scores[block].to_numpy()
                    )

        return F.arrow_udf(plan_batches, "array<bigint>")("vector", min_score)

    def _candidates(self, queries: DataFrame, k: int) -> DataFrame:
        """Co-partition queries and vectors by bucket and return each query's top ``k`` candidates per task."""
        queries, n_full_scans = materialize_and_count(
            queries, F.array_contains("buckets", _FULL_SCAN_BUCKET)
        )
        vectors = self.rows
        if n_full_scans:
            vectors = vectors.withColumn(
                "buckets",
                F.array_append("buckets", F.lit(_FULL_SCAN_BUCKET).cast("bigint")),
            )
        sizes = (
            vectors.select(F.explode("buckets").alias("bucket"))
            .groupBy("bucket")
            .count()
        )
        probed = queries.select(F.explode("buckets").alias("bucket")).distinct()
        part_counts = sizes.join(probed, "bucket").select(
            "bucket", F.ceil(F.col("count") / _PART_ROWS).alias("n_parts")
        )
        part_counts = materialize(part_counts)
        n_values = self.n_rows * self.hashing.n_tables * self.hashing.n_dimensions
        n_cells = max(
            ceil(n_values / _CELL_VALUES),
            vectors.sparkSession.sparkContext.defaultParallelism,
        )

        def assign_cells(df: DataFrame, part_numbers: Column) -> DataFrame:
            """Emit each row once per cell with its ``parts``. Only ids are shuffled until cells are assigned."""
            entries = join_on_key(
                df.select("id", F.explode("buckets").alias("bucket")),
                part_counts,
                "bucket",
            )
            part = F.xxhash64("bucket", "part_number")
            parts = entries.withColumn(
                "part_number", F.explode(part_numbers.cast("array<bigint>"))
            )
            assignments = parts.groupBy("id", F.pmod(part, n_cells).alias("cell")).agg(
                F.collect_set(part).alias("parts")
            )
            return assignments.join(df.drop("buckets"), "id")

        build_side = assign_cells(
            vectors, F.array(F.pmod(F.xxhash64("id"), F.col("n_parts")))
        )
        probe_side = assign_cells(queries, F.sequence(F.lit(0), F.col("n_parts") - 1))
        return probe_cells(
            build_side, probe_side, n_cells, partial(best_in_cell, k), CANDIDATE_SCHEMA
        )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    n_hits, n_exact = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.count("hit"), F.count("*"))
        .first()
    )
    return n_hits / n_exact if n_exact else 1.0


def _resize_vector(hasher: PStableHash) -> Column:
    """Zero-pad or truncate ``vector`` to the index dimension, preserving inner products with indexed vectors."""
    length = hasher.n_dimensions - 1
    zeros = F.array_repeat(
        F.get("vector", 0) - F.get("vector", 0), length - F.size("vector")
    )
    return F.slice(F.concat("vector", zeros), 1, length).alias("vector")


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge candidates across hash tables. Each task keeps ``k`` rows per query before the ranking shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = merged.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
