"""Tuning the number of projections in an LSH index.

With a fixed number of projections, each bucket holds a fixed fraction of the rows, so query cost grows
with table size. Smaller buckets help only if neighbours are close enough to be retrieved from them.
Neighbour distances are estimated from a small sample of queries in a single scan of all vectors.
"""

from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.common.frames import Batches
from skyledger.llm.search.pstable import PStableHash
from skyledger.llm.search.scoring import to_matrix

TARGET_RECALL = 0.95
MAX_PROBES_PER_TABLE = 256


@dataclass(frozen=True)
class IndexSizing:
    """Search parameters to tune an index for. ``bucket_rows`` is the approximate minimum bucket size.

    Tuning uses a hash-based sample of at most ``n_pilots`` rows. It affects only search cost:
    a query that cannot reach its target recall with the chosen buckets falls back to exact search.
    """

    k: int = 20
    recall: float = TARGET_RECALL
    max_probes_per_table: int = MAX_PROBES_PER_TABLE
    bucket_rows: int = 4096
    n_pilots: int = 128

    def refined(
        self, hasher: PStableHash, vectors: DataFrame, n_rows: int, max_norm: float
    ) -> PStableHash:
        """Return ``hasher`` with projections added to minimise the rows (``id``, ``vector``) sample queries scan."""
        max_projections = ceil(
            log(self.bucket_rows / max(n_rows, 1), hasher.unrelated_collision)
        )
        configs = [
            replace(hasher, n_projections=n)
            for n in range(hasher.n_projections, max_projections + 1)
        ]
        if len(configs) < 2:
            return hasher
        sample = self._pilots(vectors, n_rows)
        queries = to_matrix(sample["vector"].combine_chunks())
        min_scores = (
            _kth_best_scores(vectors, sample["id"].to_numpy(), queries, self.k)
            / max_norm
        )

        def estimate_scan_fraction(config: PStableHash) -> float:
            _, recalls = config.probes_for_scores(
                queries, min_scores, self.max_probes_per_table
            )
            fractions = (
                (recalls < self.recall).sum(axis=1) + 1
            ) * config.unrelated_collision**config.n_projections
            return np.where(
                recalls[:, -1] < self.recall, 1.0, np.minimum(fractions, 1.0)
            ).mean()

        return min(configs, key=estimate_scan_fraction)

    def _pilots(self, vectors: DataFrame, n_rows: int) -> pa.Table:
        sample_key = F.xxhash64("id", "vector") / 2.0**64 + 0.5
        # Prefilter with a generous margin so that each task does not send its own top ``n_pilots`` rows.
        prefiltered = vectors.filter(sample_key <= (2 * self.n_pilots + 64) / n_rows)
        return prefiltered.orderBy(sample_key).limit(self.n_pilots).toArrow()


def _kth_best_scores(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's k-th largest inner product, excluding its own id, or -inf if there are fewer than ``k``."""

    def compute_partition_top_k(batches: Batches) -> Batches:
        top_k = np.full((len(queries), k), -np.inf)
        for batch in batches:
            scores = queries @ to_matrix(batch["vector"]).T
            scores[query_ids[:, None] == batch["id"].to_numpy()] = -np.inf
            top_k = np.partition(np.hstack([top_k, scores]), -k, axis=1)[:, -k:]
        yield pa.record_batch(
            {"query": np.repeat(np.arange(len(queries)), k), "score": top_k.ravel()}
        )

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    ranked = vectors.mapInArrow(
        compute_partition_top_k, "query bigint, score double"
    ).withColumn("rank", rank)
    return np.array(
        [row.score for row in sorted(ranked.filter(F.col("rank") == k).collect())]
    )
