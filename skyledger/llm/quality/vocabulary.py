"""Vocabulary and integer trigram encoding for the quality language model.

Every word seen more than once in a language's training text gets its own token, with no vocabulary size limit.
Singletons and unseen words map to word-shape tokens, so singletons estimate the probability of unseen words.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import (
    HashIndex,
    sizes_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
)
from skyledger.llm.common.counting import LANGUAGE_BITS, count_keys
from skyledger.llm.common.texts import Words, build_byte_class_table

# Trigram arrays have these rows and one column per trigram. Their token IDs are global across languages.
TRIGRAM_PARTS = ("first", "middle", "last")

# A word shape combines the classes of the first and last bytes with one of four length buckets.
_BYTE_CLASS = build_byte_class_table(
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()[]-",
).astype(np.int64)
_N_CLASSES, _N_LENGTHS, _LENGTH_STEP = 8, 4, 4

# The third and later consecutive occurrences of a word map to the STUTTER shape.
START, END, STUTTER, FIRST_SHAPE = range(4)
FIRST_WORD = FIRST_SHAPE + _N_CLASSES * _N_CLASSES * _N_LENGTHS
# A shape's probability is split across this many words; otherwise out-of-vocabulary text would score like normal text.
WORDS_PER_SHAPE = 1000

_HASH_BITS = 63 - LANGUAGE_BITS


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary stored as sorted word keys. Each key packs a language index and a word hash."""

    keys: np.ndarray
    n_languages: int

    @property
    def n_outcomes(self) -> np.ndarray:
        """The number of tokens each language's model can predict (all except ``START``)."""
        return (
            FIRST_WORD
            - 1
            + np.bincount(self.keys >> _HASH_BITS, minlength=self.n_languages)
        )

    @cached_property
    def token_bounds(self) -> np.ndarray:
        """The bounds of each language's range of global token IDs."""
        return sizes_to_bounds(self.n_outcomes + 1)

    def tokens(
        self, texts: pa.Array, languages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a language-local token ID for each word, and the bounds of each text's tokens."""
        words = Words.of(texts)
        keys = _word_keys(words, languages)
        positions = self._word_index.positions(keys)
        language_offsets = self.token_bounds[languages] - FIRST_WORD * languages
        tokens = positions + np.repeat(
            FIRST_WORD - language_offsets, np.diff(words.bounds)
        )
        oov_indices = np.flatnonzero(positions < 0)
        starts = words.starts[oov_indices]
        ends = words.ends[oov_indices]
        classes = (
            _BYTE_CLASS[words.data[starts]] * _N_CLASSES
            + _BYTE_CLASS[words.data[ends - 1]]
        )
        length_buckets = np.minimum((ends - starts) // _LENGTH_STEP, _N_LENGTHS - 1)
        tokens[oov_indices] = FIRST_SHAPE + classes * _N_LENGTHS + length_buckets
        equals_previous = np.zeros(len(keys) + 1, bool)
        equals_previous[1:-1] = keys[1:] == keys[:-1]
        equals_previous[words.bounds] = False
        tokens[np.flatnonzero(equals_previous[1:] & equals_previous[:-1]) + 1] = STUTTER
        return tokens, words.bounds

    def trigrams(
        self,
        texts: pa.Array,
        languages: np.ndarray,
        token_filter: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigrams whose middle token passes ``token_filter``, and the row index of each one's text.

        Before filtering, there is one trigram per word, plus one for the end of each text that has words.
        """
        tokens, bounds = self.tokens(texts, languages)
        n_words = np.diff(bounds)
        text_starts = bounds[:-1] + 3 * np.arange(len(texts)) + 2
        padded = np.full(len(tokens) + 3 * len(texts), START, np.int32)
        padded[concat_ranges(text_starts, n_words)] = tokens
        padded[(text_starts + n_words)[n_words > 0]] = END
        is_predicted = padded != START
        padded += np.repeat(self.token_bounds[languages].astype(np.int32), n_words + 3)
        positions = np.flatnonzero(is_predicted[2:] & token_filter(padded[1:-1]))
        row_indices = bounds_to_row_indices(
            np.searchsorted(positions, sizes_to_bounds(n_words + 3))
        )
        return (
            np.stack([padded[offset:].take(positions) for offset in range(3)]),
            row_indices,
        )

    @cached_property
    def _word_index(self) -> HashIndex:
        return HashIndex(self.keys)


def learn_vocabulary(texts: DataFrame, n_languages: int) -> Vocabulary:
    """Build a vocabulary from (``text``, ``language``) rows. Words seen only once in a language map to shapes."""
    counts = count_keys(
        texts, lambda block, languages: _word_keys(Words.of(block), languages)
    )
    repeated_keys = counts.filter(F.col("n") > 1).select("key").toArrow()
    return Vocabulary(np.sort(repeated_keys["key"].to_numpy()), n_languages)


def split_tokens(
    tokens: np.ndarray, token_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split global token IDs into language indices and language-local token IDs."""
    languages = np.searchsorted(token_bounds, tokens, "right") - 1
    return languages, tokens - token_bounds[languages]


def words_per_token(tokens: np.ndarray) -> np.ndarray:
    """Return the number of equally likely words that each language-local token represents."""
    return np.where((tokens >= STUTTER) & (tokens < FIRST_WORD), WORDS_PER_SHAPE, 1)


def pair_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit integers into 64-bit keys that preserve their sort order."""
    return major.astype(np.int64) << 32 | minor


def _word_keys(words: Words, languages: np.ndarray) -> np.ndarray:
    hashes = (words.hashes() >> (64 - _HASH_BITS)).view(np.int64)
    return np.repeat(languages << _HASH_BITS, np.diff(words.bounds)) | hashes
