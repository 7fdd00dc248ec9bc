"""Interpolated modified Kneser-Ney probabilities from a shard of trigram counts.

Trigrams are sharded by middle token, so each shard has all the trigram and bigram counts needed
to predict the next token. Only unigram probabilities and discounts are shared across shards.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import (
    HashIndex,
    bounds_to_row_indices,
    row_sums,
    run_bounds,
)
from skyledger.llm.quality.vocabulary import pair_keys, split_tokens

# Fallback discounts for counts of 0, 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = np.array([0, 0.5, 1.0, 1.5])


def modified_discounts(n_with_count: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the n-gram count-of-counts for 0 to 4."""
    n, counts = n_with_count[1:5], np.arange(1, 4)
    if not n.all():
        return _DEFAULT_DISCOUNTS
    discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return np.append(0, discounts) if (discounts > 0).all() else _DEFAULT_DISCOUNTS


class NgramCounts(NamedTuple):
    """Distinct bigrams (``middle``, ``last``), each the suffix of ``n_firsts`` distinct trigrams.

    ``first`` and ``n`` hold the first tokens and counts of those trigrams, flattened in bigram order.
    """

    middle: np.ndarray
    last: np.ndarray
    n_firsts: np.ndarray
    first: np.ndarray
    n: np.ndarray


@dataclass(frozen=True)
class SmoothingParams:
    """Shared parameters: ``discounts`` by n-gram order, language and count, and unigram probabilities by token."""

    discounts: dict[int, np.ndarray]
    unigrams: np.ndarray
    token_bounds: np.ndarray

    @classmethod
    def from_summary(cls, summary: pa.Table, token_bounds: np.ndarray) -> Self:
        """Estimate the parameters from ``compute_global_statistics`` output and each language's token bounds."""
        level, language, item, n = (
            summary[name].to_numpy() for name in ("level", "language", "item", "n")
        )
        token_languages = bounds_to_row_indices(token_bounds)
        n_outcomes = np.diff(token_bounds) - 1
        continuations = np.zeros(len(token_languages), np.int64)
        continuations[item[level == 1]] = n[level == 1]

        n_with_count = np.zeros((4, len(n_outcomes), 5), np.int64)
        n_with_count[1] = np.column_stack(
            [row_sums(continuations == count, token_bounds) for count in range(5)]
        )
        n_with_count[level[level > 1], language[level > 1], item[level > 1]] = n[
            level > 1
        ]
        discounts = {
            order: np.reshape([*map(modified_discounts, n_with_count[order])], (-1, 4))
            for order in (1, 2, 3)
        }

        token_discounts = discounts[1][token_languages, np.minimum(continuations, 3)]
        discounted_probs = (continuations - token_discounts) / np.maximum(
            row_sums(continuations, token_bounds), 1
        )[token_languages]
        uniform_backoff = (
            1 - row_sums(discounted_probs, token_bounds, np.float64)
        ) / n_outcomes
        return cls(
            discounts, discounted_probs + uniform_backoff[token_languages], token_bounds
        )


def _context_keys(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Encode the context (all tokens but the last) of each bigram or trigram as an integer key."""
    return reduce(pair_keys, ngrams[:-1]).astype(np.int64, copy=False)


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[run_bounds(keys)[:-1]]


def _compute_interpolation_terms(
    context_ids: np.ndarray, counts: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return context backoff weights and discounted n-gram probabilities. Unseen entries (index -1) get 1 and 0."""
    totals = np.bincount(context_ids, counts)
    backoff_weights = np.append(np.bincount(context_ids, discounts) / totals, 1)
    discounted_probs = np.zeros(len(counts) + 1)
    np.subtract(counts, discounts, out=discounted_probs[:-1])
    discounted_probs[:-1] /= totals[context_ids]
    return backoff_weights, discounted_probs


class _NgramLevel:
    """Discounted probabilities and context backoff weights for a shard's bigrams or trigrams."""

    def __init__(
        self,
        ngrams: Sequence[np.ndarray],
        counts: np.ndarray,
        smoothing: SmoothingParams,
    ) -> None:
        languages = split_tokens(ngrams[-1], smoothing.token_bounds)[0].astype(np.int16)
        discounts = smoothing.discounts[len(ngrams)]
        self._contexts = HashIndex(_deduplicate_sorted(_context_keys(ngrams)))
        context_ids = self._contexts.positions(_context_keys(ngrams)).astype(np.int32)
        self._left, self._kept = _compute_interpolation_terms(
            context_ids, counts, discounts[languages, np.minimum(counts, 3)]
        )
        self._grams = HashIndex(pair_keys(context_ids, ngrams[-1]))

    def interpolate(
        self, ngrams: Sequence[np.ndarray], probabilities: np.ndarray
    ) -> None:
        """Interpolate the lower-order ``probabilities`` with this order's estimates, in place."""
        context_ids = self._contexts.positions(_context_keys(ngrams))
        probabilities *= self._left.take(context_ids)
        probabilities += self._kept.take(
            self._grams.positions(pair_keys(context_ids, ngrams[-1]))
        )


class ShardModel:
    """A Kneser-Ney model for the seen and unseen trigrams whose middle token belongs to one shard."""

    def __init__(self, counts: NgramCounts, smoothing: SmoothingParams) -> None:
        bigrams = (counts.middle, counts.last)
        trigram_suffixes = (np.repeat(tokens, counts.n_firsts) for tokens in bigrams)
        self._trigrams = _NgramLevel(
            (counts.first, *trigram_suffixes), counts.n, smoothing
        )
        self._bigrams = _NgramLevel(bigrams, counts.n_firsts, smoothing)
        self._unigrams = smoothing.unigrams

    def probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each trigram's last token given its first two."""
        probabilities = self._unigrams[trigrams[2]]
        self._bigrams.interpolate(trigrams[1:], probabilities)
        self._trigrams.interpolate(trigrams, probabilities)
        return probabilities


def compute_global_statistics(counts_df: DataFrame) -> DataFrame:
    """Aggregate the statistics shared by all shards from rows of ``language`` and ``NgramCounts`` arrays.

    ``n`` counts distinct bigrams ending in token ``item`` at ``level`` 1, and n-grams with count ``item`` otherwise.
    """
    level_dfs = (
        counts_df.select(
            F.lit(level).alias("level"), "language", F.explode(array_col).alias("item")
        )
        for level, array_col in enumerate(("last", "n_firsts", "n"), 1)
    )
    filtered_df = reduce(lambda acc, df: acc.union(df), level_dfs).filter(
        (F.col("level") == 1) | (F.col("item") <= 4)
    )
    return filtered_df.groupBy("level", "language", "item").agg(F.count("*").alias("n"))
