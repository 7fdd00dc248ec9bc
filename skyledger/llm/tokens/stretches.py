"""Deduplicate the segments in a block of texts so that each is tokenised only once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np

from skyledger.llm.common.arrays import sizes_to_bounds, concat_ranges
from skyledger.llm.common.texts import binary_array, get_utf8_buffers

# Larger blocks contain more repeated words, so deduplication saves more work.
SEGMENT_BLOCK_BYTES = 6 << 20

RaggedArray = tuple[np.ndarray, np.ndarray]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encode_segments(
    data: np.ndarray,
    text_bounds: np.ndarray,
    is_boundary: np.ndarray,
    encode: Callable[[np.ndarray, np.ndarray], RaggedArray],
) -> RaggedArray:
    """Return token ids and per-text bounds. ``is_boundary`` marks the bytes before which it is safe to split.

    ``encode`` maps the bytes and bounds of the distinct segments to their token ids and bounds.
    """
    is_boundary = np.append(is_boundary, True)
    is_boundary[text_bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    segments = binary_array(data, segment_bounds).dictionary_encode()
    ids, bounds = encode(*get_utf8_buffers(segments.dictionary))
    indices = segments.indices.to_numpy()
    sizes = np.diff(bounds)[indices]
    return (
        ids[concat_ranges(bounds[indices], sizes)],
        sizes_to_bounds(sizes)[np.searchsorted(segment_bounds, text_bounds)],
    )
