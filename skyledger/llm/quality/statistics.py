"""Exact counts of low-quality text signals: symbols, uppercase letters and repetition."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from skyledger.llm.common.arrays import bounds_to_row_indices, row_sums, struct_array
from skyledger.llm.common.texts import Words, map_texts, get_utf8_buffers

# Must be a power of two, because windows are built by repeated doubling.
REPEAT_WINDOW = 8

_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
    # Each code point has exactly one non-continuation byte in UTF-8.
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())
    ),
}
COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_dup_lines",
    *_COUNTED_BYTES,
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the whole text. All counts are 0 for null or empty text.

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by an 8-word window that occurs more than once in the text.
    """
    return map_texts(
        text,
        _compute_block_statistics,
        ", ".join(f"{name} bigint" for name in COUNT_FIELDS),
    )


def _compute_block_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    row_indices = bounds_to_row_indices(words.bounds)
    word_ids, distinct_keys = pd.factorize(row_indices << 32 | words.numbers())
    return struct_array(
        n_words=np.diff(words.bounds),
        n_distinct_words=np.bincount(distinct_keys >> 32, minlength=len(texts)),
        n_repeat_words=row_sums(_in_repeated_window(word_ids), words.bounds),
        n_dup_lines=_count_repeated_lines(texts),
        **_count_bytes(texts),
    )


def _count_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = get_utf8_buffers(texts)
    histograms = np.stack(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(bounds, bounds[1:])
        ]
    )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by a repeated window. Only equal words in the same text may share an ID.

    A window can repeat only if both halves do, so each doubling prunes the candidate start positions.
    A window that crosses a text boundary occurs only once and is discarded.
    """
    starts = np.arange(len(word_ids))
    window_ids = word_ids
    width = 1
    while True:
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
        if width == REPEAT_WINDOW:
            break
        id_by_start = np.full(len(word_ids) + width, -1)
        id_by_start[starts] = window_ids
        second_half_ids = id_by_start[starts + width]
        is_candidate = second_half_ids >= 0
        starts = starts[is_candidate]
        window_ids = pd.factorize(
            window_ids[is_candidate] << 32 | second_half_ids[is_candidate]
        )[0]
        width *= 2
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    row_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate = pd.Index(
        row_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return np.bincount(row_indices[is_duplicate & has_word], minlength=len(texts))
