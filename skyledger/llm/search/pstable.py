"""Locality-sensitive hashing (LSH) with Gaussian (2-stable) projections and multi-probe bucket ordering."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyledger.llm.common.arrays import splitmix64

_PROBE_OFFSETS = np.array([-1, 0, 1])


@dataclass(frozen=True)
class PStableHash:
    """LSH with ``n_tables`` tables, each quantising ``n_projections`` random projections into slots of size ``width``.

    Points lie on the unit sphere. More projections give smaller buckets but require more probes. At
    the default width, five extra projections reduce collisions between unrelated points tenfold.
    """

    n_dimensions: int
    n_tables: int = 8
    n_projections: int = 10
    width: float = 3.0
    seed: int = 0

    @property
    def unrelated_collision(self) -> float:
        """The collision probability of two orthogonal unit vectors under a single projection."""
        ratio = self.width / 2
        return math.erf(ratio) + math.expm1(-(ratio**2)) / (ratio * math.sqrt(math.pi))

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return bucket keys with shape (n_points, n_tables)."""
        slots = np.floor(self._positions(points)).astype(np.int64)
        return self._keys((slots * self._slot_weights).sum(axis=-1, keepdims=True))[
            ..., 0
        ]

    def probes(
        self, points: np.ndarray, distances: np.ndarray, per_table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's probe sequence across all tables, and the expected recall after each probe.

        Buckets are ranked by the probability of containing a neighbour at the given distance. The neighbour's
        projections differ from the point's by Gaussian noise, giving a probability for the point's slot and both
        adjacent slots. Probabilities multiply, so pruning to the top ``per_table`` after each projection is exact.
        """
        positions = self._positions(points)
        slots = np.floor(positions).astype(np.int64)[..., None] + _PROBE_OFFSETS
        stddev = np.maximum(distances, 1e-9)[:, None, None, None] / self.width
        lower_edges = slots - positions[..., None]
        slot_probs = _normal_cdf((lower_edges + 1) / stddev) - _normal_cdf(
            lower_edges / stddev
        )

        shape = (len(points), self.n_tables, -1)
        probs = np.ones((*shape[:2], 1))
        sums = np.zeros((*shape[:2], 1), np.int64)
        for projection, weight in enumerate(self._slot_weights):
            probs = (
                probs[..., None, :] * slot_probs[:, :, projection, :, None]
            ).reshape(shape)
            sums = (
                sums[..., None, :] + weight * slots[:, :, projection, :, None]
            ).reshape(shape)
            if probs.shape[-1] > per_table:
                top_idx = np.argpartition(-probs, per_table - 1, axis=-1)[
                    ..., :per_table
                ]
                probs = np.take_along_axis(probs, top_idx, -1)
                sums = np.take_along_axis(sums, top_idx, -1)

        table_order = np.argsort(-probs, axis=-1, kind="stable")
        probs = np.take_along_axis(probs, table_order, -1)
        keys = self._keys(np.take_along_axis(sums, table_order, -1))
        # Buckets within a table are mutually exclusive, and tables are independent.
        log_miss_probs = np.log(np.maximum(1 - np.cumsum(probs, axis=-1), 1e-12))
        log_miss_deltas = np.diff(log_miss_probs, axis=-1, prepend=0).reshape(
            len(points), -1
        )
        probe_order = np.argsort(
            -probs.reshape(len(points), -1), axis=-1, kind="stable"
        )
        expected_recall = -np.expm1(
            np.cumsum(np.take_along_axis(log_miss_deltas, probe_order, -1), axis=-1)
        )
        return (
            np.take_along_axis(keys.reshape(len(points), -1), probe_order, -1),
            expected_recall,
        )

    def probes_for_scores(
        self, queries: np.ndarray, scores: np.ndarray, per_table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inner product scores to distances and return ``probes``. Queries omit the augmented coordinate.

        A non-finite score is treated as an orthogonal point.
        """
        norms = np.maximum(np.linalg.norm(queries, axis=1), np.finfo(float).tiny)
        directions = np.pad(queries / norms[:, None], ((0, 0), (0, 1)))
        cosines = np.where(np.isfinite(scores), scores, 0) / norms
        return self.probes(
            directions, np.sqrt(np.maximum(2 - 2 * cosines, 0)), per_table
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        """Return projections in units of ``width``, with shape (n_points, n_tables, n_projections)."""
        directions, offsets = self._projections
        return (points @ directions / self.width + offsets).reshape(
            len(points), self.n_tables, self.n_projections
        )

    def _keys(self, sums: np.ndarray) -> np.ndarray:
        return splitmix64(sums + np.arange(1, self.n_tables + 1)[:, None]).view(
            np.int64
        )

    @cached_property
    def _projections(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        n_hashes = self.n_tables * self.n_projections
        return rng.standard_normal((self.n_dimensions, n_hashes)), rng.random(n_hashes)

    @cached_property
    def _slot_weights(self) -> np.ndarray:
        return splitmix64(np.arange(1, self.n_projections + 1)).view(np.int64)


def _normal_cdf(values: np.ndarray) -> np.ndarray:
    grid = np.linspace(-8, 8, 1601)
    return np.interp(
        values, grid, [math.erfc(-value / math.sqrt(2)) / 2 for value in grid]
    )
