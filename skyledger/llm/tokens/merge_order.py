"""Finite-state acceptor for exactly the piece sequences that byte-pair encoding (BPE) can produce.

A sequence is valid if re-encoding each adjacent pair of pieces in isolation yields the same pair,
so the state is just the previous piece. Most pairs of pieces have an arc, far too many to
precompute, so arcs are evaluated lazily.
"""

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np

from skyledger.llm.common.arrays import ArrayCache

_CACHE_SLOTS = 1 << 21
_CACHED_SINGLE_ARCS = 1 << 14


class MergeOrderAcceptor:
    """Acceptor over piece texts and merge costs keyed by id. Any other id, such as a byte id, is the start state."""

    def __init__(self, texts: Mapping[int, str], costs: Mapping[int, float]) -> None:
        self._texts = texts
        self._cost_of = {text: costs[piece] for piece, text in texts.items()}
        self._history = cache(self._replay)
        self.has_arc = lru_cache(_CACHED_SINGLE_ARCS)(self._stay_apart)
        self._has_arcs = ArrayCache(self._all_stay_apart, np.zeros(_CACHE_SLOTS, bool))

    def has_arcs(self, states: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Evaluate ``has_arc`` for a batch of (state, piece) pairs."""
        return self._has_arcs((states.astype(np.int64) + 1) << 32 | pieces)

    def _all_stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        return np.array(
            [
                self._stay_apart((pair >> 32) - 1, pair & 0xFFFFFFFF)
                for pair in pairs.tolist()
            ]
        )

    def _stay_apart(self, state: int, piece: int) -> bool:
        """Replay both pieces' merges (lowest cost first, then leftmost) and check that none crosses their boundary."""
        right = self._history(piece)
        if right[-1][1] != self._texts[piece]:
            return False
        if state not in self._texts:
            return True
        left = self._history(state)
        left_idx = 0
        right_idx = 0
        while True:
            (left_cost, _, last_symbol), (right_cost, first_symbol, _) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_cost = self._cost_of.get(last_symbol + first_symbol, math.inf)
            if boundary_cost < left_cost and boundary_cost <= right_cost:
                return False
            if right_cost < left_cost:
                right_idx += 1
            elif left_cost < math.inf:
                left_idx += 1
            else:
                return True

    def _replay(self, piece: int) -> list[tuple[float, str, str]]:
        """Return (next merge cost, first symbol, last symbol) for each step of merging a piece's characters."""
        symbols, steps = list(self._texts[piece]), []
        while not steps or steps[-1][0] < math.inf:
            merges = [
                (self._cost_of.get(a + b, math.inf), idx)
                for idx, (a, b) in enumerate(pairwise(symbols))
            ]
            cost, idx = min(merges, default=(math.inf, 0))
            steps.append((cost, symbols[0], symbols[-1]))
            symbols[idx : idx + 2] = ["".join(symbols[idx : idx + 2])]
        return steps
