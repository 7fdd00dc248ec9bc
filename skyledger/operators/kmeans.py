"""Multi-start k-means, with every run initialised, refined and compared on the full dataset.

A single run of Lloyd's algorithm can converge to a poor local optimum. Here all runs share each pass
over the data, and each task emits only a few partial sums per run and cluster.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value so that workers need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ITERATIONS = 100

Batches = Iterator[pa.RecordBatch]


def nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each row, breaking ties by lowest index."""
    if not len(centres):
        return F.lit(None).cast("int")
    terms = (
        [f"({name} - ({float(coord)!r}D))" for name, coord in zip(feature_cols, centre)]
        for centre in centres
    )
    distances = F.expr(
        f"array({', '.join(' + '.join(f'{diff} * {diff}' for diff in diffs) for diffs in terms)})"
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_centres(
    points: DataFrame,
    feature_cols: Sequence[str],
    id_cols: Sequence[str],
    k: int,
    seed: int,
    n_starts: int = 12,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Fit ``k`` cluster centres, or fewer if there are fewer than ``k`` distinct points.

    A run has converged when the fraction of rows closer to another cluster's mean than to their own is
    at most ``tolerance``. Of the runs with the most non-empty clusters, the lowest-cost one is returned.
    ``points`` is scanned once per pass; ``id_cols`` identify its rows.
    """
    centres = prev_centres = _init_centres(
        points.select(*feature_cols, F.xxhash64(*id_cols).alias("draw")),
        k,
        n_starts,
        seed,
    )
    if not centres.size:
        return centres[0]
    converged_runs = []
    for iteration in range(_MAX_ITERATIONS):
        sizes, n_reassigned, costs, sums = np.split(
            _cluster_sums(points.select(*feature_cols), centres, prev_centres),
            [1, 2, 3],
            axis=2,
        )
        has_converged = (
            n_reassigned.sum(axis=(1, 2)) <= tolerance * sizes[0].sum()
        ) & (iteration > 0)
        converged_runs += [
            (-np.count_nonzero(sizes[i]), costs[i].sum(), prev_centres[i])
            for i in np.flatnonzero(has_converged)
        ]
        means = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
        prev_centres, centres = centres[~has_converged], means[~has_converged]
        if not len(centres):
            break
    if not converged_runs:
        raise RuntimeError(f"k-means did not settle within {_MAX_ITERATIONS} passes")
    return min(converged_runs, key=lambda run: run[:2])[2]


def _init_centres(points: DataFrame, k: int, n_starts: int, seed: int) -> np.ndarray:
    """Return k-means++ centres indexed by (run, cluster, feature), from rows of features plus a final random integer.

    Each pass does weighted sampling: a row's priority is an exponential variate divided by its squared
    distance to the nearest chosen centre. Taking the minimum samples a row in proportion to that distance.
    """
    rng, centres = np.random.default_rng(seed), np.empty(
        (n_starts, 0, len(points.columns) - 1)
    )

    def sample_candidates(batches: Batches) -> Batches:
        for batch in batches:
            *columns, row_hashes = (column.to_numpy() for column in batch.columns)
            candidates = []
            for run, (run_centres, multiplier) in enumerate(zip(centres, multipliers)):
                weights = (
                    _squared_distances(columns, run_centres).min(axis=0)
                    if len(run_centres)
                    else np.ones(len(row_hashes))
                )
                if len(indices := np.flatnonzero(weights)):
                    priorities = (
                        -np.log(
                            (row_hashes[indices].view(np.uint64) * multiplier | 1)
                            / 2.0**64
                        )
                        / weights[indices]
                    )
                    point = [column[indices[priorities.argmin()]] for column in columns]
                    candidates.append(
                        {"start": run, "time": priorities.min(), "point": point}
                    )
            if candidates:
                yield pa.RecordBatch.from_pylist(candidates)

    for _ in range(k):
        multipliers = rng.integers(1 << 64, size=n_starts, dtype=np.uint64) | 1
        candidates_df = points.mapInArrow(
            sample_candidates, "start bigint, time double, point array<double>"
        )
        new_centres = sorted(
            candidates_df.groupBy("start")
            .agg(F.min(F.struct("time", "point"))["point"])
            .collect()
        )
        if len(new_centres) < n_starts:
            break
        centres = np.concatenate(
            [centres, [[point] for _, point in new_centres]], axis=1
        )
    return centres


def _cluster_sums(
    points: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> np.ndarray:
    """Return the row count, reassignments since ``prev_centres``, cost and feature sums per run and cluster."""
    n_starts, k, n_features = centres.shape

    def sum_partition(batches: Batches) -> Batches:
        totals = np.zeros((n_starts, k, 3 + n_features))
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            for run_totals, run_centres, run_prev_centres in zip(
                totals, centres, prev_centres
            ):
                distances = _squared_distances(columns, run_centres)
                labels = distances.argmin(axis=0)
                terms = [
                    None,
                    labels
                    != _squared_distances(columns, run_prev_centres).argmin(axis=0),
                    distances.min(axis=0),
                    *columns,
                ]
                run_totals += np.column_stack(
                    [np.bincount(labels, term, k) for term in terms]
                )
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    totals_df = (
        points.mapInArrow(sum_partition, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    return np.reshape(
        [total for _, total in sorted(totals_df.collect())], (n_starts, k, -1)
    )


def _squared_distances(
    columns: Sequence[np.ndarray], centres: np.ndarray
) -> np.ndarray:
    """Return squared Euclidean distances indexed by (centre, row)."""
    return sum(
        np.square(column - coords[:, None])
        for column, coords in zip(columns, centres.T)
    )
