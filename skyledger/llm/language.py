"""Language identification using prediction by partial matching (PPM).

Each language is modelled by a byte-level context tree. A text is assigned to the language whose
static (non-adaptive) model encodes it in the fewest bits.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import (
    ArrayCache,
    find,
    positions_by_value,
    row_sums,
    run_bounds,
    struct_array,
)
from skyledger.llm.common.counting import (
    UNDETERMINED,
    count_keys,
    language_index,
    collect_languages,
    keep_most_frequent,
)
from skyledger.llm.common.texts import map_texts, get_utf8_buffers, sanitize_text

MAX_ORDER = 5

# Node key layout, from high bits to low: language id, context length, n-gram.
_GRAM_BITS = 8 * (MAX_ORDER + 1)
_LANGUAGE_SHIFT = _GRAM_BITS + MAX_ORDER.bit_length()
_LENGTH_CACHE_SLOTS = 1 << 21
# This byte never occurs in valid UTF-8, so it can pad the context before the start of a text.
_START_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for one context length. An n-gram is a context plus the next byte, packed as a big-endian integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # Escape count per context: the number of distinct bytes seen plus the counts of pruned n-grams.
    escapes: np.ndarray
    # Total count, in the next shorter context, of the bytes seen in this one. They are excluded after an escape.
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language, indexed by context length from 0. Uses escape method C with full exclusion."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def from_counts(
        cls, keys: np.ndarray, counts: np.ndarray, totals: np.ndarray, order: int
    ) -> Self:
        """Build the tree from one language's sorted node keys, which must include the suffixes of every n-gram.

        ``totals`` holds each node's context total before pruning: the sum of counts plus one per distinct byte.
        """
        levels = []
        for length in range(order + 1):
            in_level = keys % (1 << _LANGUAGE_SHIFT) >> _GRAM_BITS == length
            ngrams = keys[in_level] & _byte_mask(length + 1)
            freqs = counts[in_level]
            suffix_counts = np.zeros_like(freqs)
            if levels:
                suffix_counts = levels[-1].counts[
                    np.searchsorted(levels[-1].grams, ngrams & _byte_mask(length))
                ]
            bounds = run_bounds(ngrams >> 8)
            contexts = ngrams[bounds[:-1]] >> 8
            total = totals[in_level][bounds[:-1]]
            excluded = row_sums(suffix_counts, bounds)
            levels.append(
                _ContextLevel(
                    ngrams,
                    freqs,
                    contexts,
                    total,
                    total - row_sums(freqs, bounds),
                    excluded,
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & _byte_mask(length + 1)
            context_hits, context_idx = find(level.contexts, suffixes >> 8)
            ngram_hits, ngram_idx = find(level.grams, suffixes[context_hits])
            rows = pending[context_hits]
            weight = level.escapes[context_idx]
            total = level.totals[context_idx] - excluded[rows]
            weight[ngram_hits] = level.counts[ngram_idx]
            probability[rows] *= weight / total
            excluded[rows] = level.excluded[context_idx]
            pending = np.delete(pending, context_hits[ngram_hits])
        probability[pending] /= 256 - len(self.levels[0].grams)
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree per language and contexts of up to ``order`` bytes."""

    trees: dict[str, ContextTree]
    order: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, its posterior probability ``score`` and the text's ``bits_per_byte``.

        Uses a uniform prior and breaks ties by language name. Null texts and texts without letters
        get ``und``, 0 and null, as does every text if the model is empty.
        """
        return map_texts(
            text,
            self._predict_block,
            "lang_pred string, score double, bits_per_byte double",
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits with axes (text, language). Each distinct n-gram is looked up once."""
        ngrams, bounds = _grams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        lengths = self._gram_lengths(encoded.dictionary.to_numpy()).T.copy()
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        return np.column_stack(
            [
                row_sums(lang_lengths[ngram_idx], bounds, np.float64)
                for lang_lengths in lengths
            ]
        )

    @cached_property
    def _gram_lengths(self) -> ArrayCache:
        def compute_code_lengths(ngrams: np.ndarray) -> np.ndarray:
            return np.column_stack([tree.code_lengths(ngrams) for tree in trees])

        trees = list(self.trees.values())
        return ArrayCache(
            compute_code_lengths,
            np.zeros((_LENGTH_CACHE_SLOTS // len(trees), len(trees))),
        )

    def _predict_block(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        is_scorable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        if is_scorable.any():
            scorable_texts = texts.filter(is_scorable)
            bits = self.code_lengths(scorable_texts)
            min_bits = bits.min(axis=1)
            labels[is_scorable] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            score[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[is_scorable] = (
                min_bits / pc.binary_length(scorable_texts).to_numpy()
            )
        return struct_array(
            lang_pred=pa.array(labels, pa.string()),
            score=score,
            bits_per_byte=pa.array(bits_per_byte, mask=~is_scorable),
        )


def train_identifier(
    docs_df: DataFrame, order: int = 4, max_nodes: int | None = None
) -> LanguageIdentifier:
    """Train a language identifier by counting contexts in (``text``, ``lang``) rows.

    Rows missing either value are ignored, and duplicate rows are counted each time.

    The model is shipped to every task and uses up to 48 bytes per node. All nodes are kept unless
    ``max_nodes`` is set. That budget is split equally between languages: the least frequent nodes
    over it are pruned, and their counts are added to the escape counts of their contexts.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, got {order}")
    train_df = docs_df.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    languages = collect_languages(train_df)

    def build_keys(texts: pa.Array, lang_ids: np.ndarray) -> np.ndarray:
        ngrams, bounds = _grams(texts, order)
        return ngrams | np.repeat(lang_ids << _LANGUAGE_SHIFT, np.diff(bounds))

    ngrams_df = count_keys(
        train_df.select(language_index(languages), sanitize_text("text").alias("text")),
        build_keys,
    )
    key = F.col("key")
    language = F.shiftright("key", _LANGUAGE_SHIFT)
    suffixes = [
        key.bitwiseAND(-1 << _LANGUAGE_SHIFT | _byte_mask(n + 1)) + (n << _GRAM_BITS)
        for n in range(order + 1)
    ]
    counts_df = (
        ngrams_df.select(F.explode(F.array(*suffixes)).alias("key"), "n")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    # Window partitions stay small because a context has at most 256 nodes.
    nodes_df = counts_df.withColumn(
        "total", F.sum(F.col("n") + 1).over(Window.partitionBy(F.shiftright("key", 8)))
    )
    if max_nodes is not None:
        nodes_df = keep_most_frequent(
            nodes_df.withColumn("language", language),
            max_nodes // max(len(languages), 1),
        )
    keys, counts, totals = (
        col.to_numpy() for col in nodes_df.select("key", "n", "total").toArrow().columns
    )
    sort_idx = np.argsort(keys)
    trees = {
        languages[lang_id]: ContextTree.from_counts(
            *(col[sort_idx[rows]] for col in (keys, counts, totals)), order
        )
        for lang_id, rows in positions_by_value(keys[sort_idx] >> _LANGUAGE_SHIFT)
    }
    return LanguageIdentifier(trees, order)


def _byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte (the byte and its ``order`` preceding bytes) and the offsets of each text."""
    data, bounds = get_utf8_buffers(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data, np.zeros(1, np.uint8)])
    ngrams = np.ndarray(len(data), ">i8", padded, strides=(1,)) & _byte_mask(order + 1)
    start_padding = int.from_bytes(bytes([_START_PADDING_BYTE] * (order + 1)))
    for position in range(order):
        ngram_idx = bounds[:-1][np.diff(bounds) > position] + position
        text_mask = _byte_mask(position + 1)
        ngrams[ngram_idx] = ngrams[ngram_idx] & text_mask | start_padding & ~text_mask
    return ngrams, bounds
