"""Exact inner product scoring of queries against the vectors in their probed buckets."""

import numpy as np
import pandas as pd
import pyarrow as pa

from skyledger.llm.common.arrays import positions_by_value
from skyledger.llm.common.frames import Batches

CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"

_SCORES_PER_BATCH = 1 << 19
# Matrix multiplication may round differently from the final sum, by far less than this fraction of the maximum score.
_ROUNDING_TOLERANCE = 1e-12


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def best_in_cell(k: int, stored: pa.Table, batches: Batches) -> Batches:
    """Yield the top ``k`` stored rows for each query (``id``, ``vector``, ``parts``, ``floor``) within its parts.

    ``stored`` has columns (``id``, ``vector``, ``parts``). Scores below a query's ``floor`` are filtered out.
    """
    ids = stored["id"].to_numpy()
    vectors = to_matrix(stored["vector"].combine_chunks())
    part_to_rows = _rows_by_part(stored["parts"].combine_chunks())
    max_norm = np.linalg.norm(vectors, axis=1).max()
    for batch in batches:
        query_ids, queries, min_scores = (
            batch["id"].to_numpy(),
            to_matrix(batch["vector"]),
            batch["floor"].to_numpy(),
        )
        tolerances = _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(queries, axis=1)

        def rerank(candidates: list[np.ndarray]) -> pa.RecordBatch:
            query_idx, row_idx = np.divmod(
                np.unique(np.concatenate(candidates)), len(ids)
            )
            scores = sum(
                q[query_idx] * v[row_idx]
                for q, v in zip(queries.T.copy(), vectors.T.copy())
            )
            pairs = pd.DataFrame(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[row_idx],
                    "score": scores,
                }
            )
            ranked = pairs.sort_values(["score", "vec_id"], ascending=[False, True])
            top_k = (
                ranked.drop_duplicates(["query_id", "vec_id"])
                .groupby("query_id")
                .head(k)
            )
            return pa.RecordBatch.from_pandas(top_k, preserve_index=False)

        candidates, n_candidates = [], 0
        for part, query_rows in _rows_by_part(batch["parts"]).items():
            if (rows := part_to_rows.get(part)) is None:
                continue
            block_size = max(1, _SCORES_PER_BATCH // len(rows))
            for block in (
                query_rows[start : start + block_size]
                for start in range(0, len(query_rows), block_size)
            ):
                scores = queries[block] @ vectors[rows].T
                scores[query_ids[block, None] == ids[rows]] = -np.inf
                kth_best = (
                    np.partition(scores, -k, axis=1)[:, -k]
                    if len(rows) > k
                    else -np.inf
                )
                thresholds = np.maximum(kth_best, min_scores[block]) - tolerances[block]
                query_idx, row_idx = np.nonzero(
                    (scores >= thresholds[:, None]) & (scores > -np.inf)
                )
                candidates.append(block[query_idx] * len(ids) + rows[row_idx])
                if (n_candidates := n_candidates + len(query_idx)) >= _SCORES_PER_BATCH:
                    yield rerank(candidates)
                    candidates, n_candidates = [], 0
        if n_candidates:
            yield rerank(candidates)


def _rows_by_part(parts: pa.ListArray) -> dict[int, np.ndarray]:
    rows = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy())
    return {
        part: rows[positions]
        for part, positions in positions_by_value(parts.flatten().to_numpy())
    }
