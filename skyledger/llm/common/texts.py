"""Utilities for processing texts in blocks of UTF-8 bytes and tokenising them into words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import (
    sizes_to_bounds,
    splitmix64,
    bounds_to_row_indices,
    concat_ranges,
    release_memory,
    row_sums,
)

# Limits task memory: the intermediate arrays built from a block are tens of times its size.
BLOCK_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Cast a column to string, replacing null with an empty string and malformed UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to blocks of whole texts in an Arrow UDF. The kernel must return one value per text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in block_slices(texts, block_bytes):
                yield kernel(texts[block])
        release_memory()

    # Mark the UDF nondeterministic so the optimiser does not duplicate it into each filter on its result.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield slices of ``texts`` limited to ``block_bytes`` and ``max_rows``. An oversized text gets its own block."""
    _, bounds = get_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(bounds, bounds[start] + block_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets of each text. Texts must not be null."""
    _, offsets, data = (binary_texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``get_utf8_buffers``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def build_byte_class_table(*classes: bytes) -> np.ndarray:
    """Build a lookup table from each byte to its 1-based class id, or 0 if it belongs to no class."""
    table = np.zeros(256, np.uint8)
    for class_id, members in enumerate(classes, 1):
        table[list(members)] = class_id
    return table


@dataclass(frozen=True)
class Words:
    """A block of texts tokenised into words on ASCII whitespace.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` contains the words in ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, text_bounds = get_utf8_buffers(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as integer ids, which are only comparable within this block."""
        sizes = self.ends - self.starts
        words = binary_array(
            self.data[concat_ranges(self.starts, sizes)], sizes_to_bounds(sizes)
        )
        return words.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across blocks. Words are read in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - offsets).view(np.uint64)
            return splitmix64(
                splitmix64(uint64_view[offsets] << (8 * (8 - np.minimum(remaining, 8))))
                + remaining
            )

        # Most words fit in one chunk, so only the longer ones need a segmented sum.
        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words] + 8
        ends = self.ends[long_words]
        chunk_bounds = sizes_to_bounds((ends - starts + 7) >> 3)
        word_idx = bounds_to_row_indices(chunk_bounds)
        offsets = (starts - 8 * chunk_bounds[:-1])[word_idx] + 8 * np.arange(
            len(word_idx)
        )
        hashes[long_words] += row_sums(
            hash_chunks(offsets, ends[word_idx]), chunk_bounds, np.uint64
        )
        return hashes
