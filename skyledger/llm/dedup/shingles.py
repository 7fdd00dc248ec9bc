"""Sets of word shingles and their min-max hash signatures."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import (
    sizes_to_bounds,
    list_array,
    splitmix64,
    concat_ranges,
    row_sums,
    struct_array,
)
from skyledger.llm.common.texts import (
    Words,
    binary_array,
    block_slices,
    map_texts,
    sanitize_text,
)

# Odd multiplier for the order-sensitive polynomial hash: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats texts as similar if the Jaccard similarity of their shingle sets is at least ``percent``.

    A shingle is a 64-bit hash of ``shingle_words`` consecutive words after ASCII lowercasing. A text
    with fewer words produces one shingle, and a text with no words produces none.
    """

    shingle_words: int = 5
    percent: int = 75

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles as a flat array with per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        padding = self.shingle_words - 1
        # Zero-pad each text so that shingles never span two texts and short texts still fill a shingle.
        text_starts = words.bounds[:-1] + padding * np.arange(len(texts))
        padded_hashes = np.zeros(words.bounds[-1] + padding * len(texts), np.uint64)
        padded_hashes[concat_ranges(text_starts, n_words)] = words.hashes()
        window_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
        for offset in range(self.shingle_words):
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += padded_hashes[offset : offset + len(window_hashes)]

        sizes = np.maximum(n_words - padding, np.minimum(n_words, 1))
        shingles = splitmix64(window_hashes[concat_ranges(text_starts, sizes)])
        bounds = sizes_to_bounds(sizes)
        for start, end in zip(bounds, bounds[1:]):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[bounds] = True
        return shingles[is_first[:-1]], sizes_to_bounds(row_sums(is_first[:-1], bounds))

    def shingles(self, text: Column | str) -> Column:
        """Return each text's shingle set as an array column."""

        def shingle_block(texts: pa.Array) -> pa.Array:
            shingles, bounds = self.sets(texts)
            return list_array(shingles.view(np.int64), bounds)

        return map_texts(text, shingle_block, "array<bigint>")

    def suffices(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        """Check whether two sets with the given sizes and overlap meet the similarity threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def holds(self, text: Column | str, other_text: Column | str) -> Column:
        """Check whether two texts meet the threshold on their full shingle sets. Both must contain words."""

        def compare_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, other_texts in batches:
                for block in block_slices(texts):
                    yield self._compare_block(texts[block], other_texts[block])

        return F.arrow_udf(compare_batches, "boolean").asNondeterministic()(
            sanitize_text(text), sanitize_text(other_text)
        )

    def _compare_block(self, texts: pa.Array, other_texts: pa.Array) -> pa.BooleanArray:
        encoded = pa.concat_arrays([texts, other_texts]).dictionary_encode()
        shingle_sets = []
        for block in block_slices(encoded.dictionary):
            shingles, bounds = self.sets(encoded.dictionary[block])
            shingle_sets += np.split(shingles, bounds[1:-1])
        pairs = (
            (shingle_sets[i], shingle_sets[j])
            for i, j in encoded.indices.to_numpy().reshape(2, -1).T
        )
        is_similar = [
            self.suffices(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in pairs
        ]
        return pa.array(is_similar, pa.bool_())


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing, which keeps the minimum and maximum shingle under each permutation.

    Each value collides between two sets with probability equal to their Jaccard similarity, so a
    signature needs half as many permutations as MinHash. The estimate also has lower variance because
    the two values are sampled without replacement. An LSH band combines the minima and maxima of
    ``band_permutations`` permutations. With the defaults, a pair with similarity 0.75 shares no band
    with probability 5e-6, or up to 1e-4 for sets of only a few shingles.
    """

    n_bands: int = 32
    band_permutations: int = 2
    seed: int = 0

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute signatures with axes (permutation, min/max, set). Empty sets get 0."""
        n_permutations = self.n_bands * self.band_permutations
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(n_permutations, 2), dtype=np.uint32
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        starts = bounds[non_empty]
        values = shingles.astype(np.uint32)
        signatures = np.zeros((n_permutations, 2, len(bounds) - 1), np.uint32)
        for (min_hashes, max_hashes), (multiplier, offset) in zip(
            signatures, coefficients
        ):
            permuted = values * (multiplier | 1)
            permuted += offset
            min_hashes[non_empty] = np.minimum.reduceat(permuted, starts)
            max_hashes[non_empty] = np.maximum.reduceat(permuted, starts)
        return signatures

    def sketch(self, text: Column | str, similarity: JaccardSimilarity) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit shingle set ``digest`` and LSH ``buckets`` (one per band)."""

        def sketch_block(texts: pa.Array) -> pa.StructArray:
            shingles, bounds = similarity.sets(texts)
            row_offsets = np.arange(len(texts) + 1)
            sums = np.column_stack(
                [
                    row_sums(values, bounds, np.uint64)
                    for values in (shingles, splitmix64(shingles))
                ]
            )
            bands = self.signatures(shingles, bounds).reshape(
                self.n_bands, -1, len(texts)
            )
            buckets = splitmix64(np.arange(self.n_bands))[:, None]
            for position in range(bands.shape[1]):
                buckets = splitmix64(buckets + bands[:, position])
            return struct_array(
                n_shingles=np.diff(bounds),
                digest=binary_array(sums.view(np.uint8).ravel(), 16 * row_offsets).cast(
                    pa.binary()
                ),
                buckets=list_array(
                    buckets.T.ravel().view(np.int64), self.n_bands * row_offsets
                ),
            )

        return map_texts(
            text,
            sketch_block,
            "n_shingles bigint, digest binary, buckets array<bigint>",
        )
