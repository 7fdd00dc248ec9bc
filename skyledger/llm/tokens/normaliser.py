"""Character and whitespace normalisation, the first stage of the transducer cascade before piece matching."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.common.arrays import sizes_to_bounds, concat_ranges
from skyledger.llm.common.texts import binary_array, block_slices, get_utf8_buffers
from skyledger.llm.tokens.piece_model import SPACE_MARK, PieceModel


class CharacterMap:
    """Normalisation rules, such as NFKC or case folding, applied with leftmost-longest matching.

    The model file stores the size of a byte-level double-array trie, then the trie, then the
    null-terminated replacements. The arc for a byte leads to state ``base XOR byte``,
    and is valid only if that state is labelled with the same byte.
    """

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        # State layout: bits 0-7 hold the label, bit 8 marks a final state, and bit 9 scales the offset above it.
        # A unit with bit 31 set stores a replacement offset instead of a state.
        self._labels = units & 0x800000FF
        self._is_final = units & 0x80000100 == 0x100
        self._bases = np.arange(len(units)) ^ (units >> 10) * np.where(
            units & 0x200, 256, 1
        )
        self._replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._output_starts = np.zeros_like(units)
        self._output_starts[self._is_final] = (
            units[self._bases[self._is_final]] & 0x7FFFFFFF
        )
        terminators = np.flatnonzero(self._replacements == 0)
        self._output_sizes = (
            terminators[np.searchsorted(terminators, self._output_starts)]
            - self._output_starts
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Apply the rules to each text, leaving unmatched bytes unchanged."""
        data, bounds = get_utf8_buffers(texts)
        starts, ends, states = self._matches(data, bounds)
        # The output alternates between a copied span (possibly empty) and a replacement.
        copy_starts = np.append(0, ends)
        copy_ends = np.append(starts, len(data))
        insert_idx = np.arange(1, len(starts) + 1)
        source_offsets = np.insert(
            copy_starts, insert_idx, len(data) + self._output_starts[states]
        )
        sizes = np.insert(
            copy_ends - copy_starts, insert_idx, self._output_sizes[states]
        )
        offset_shifts = sizes_to_bounds(self._output_sizes[states] - (ends - starts))
        output = np.concatenate([data, self._replacements])[
            concat_ranges(source_offsets, sizes)
        ]
        return binary_array(
            output, bounds + offset_shifts[np.searchsorted(starts, bounds)]
        ).cast(texts.type)

    def _matches(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and final state of each match, traversing the trie from all byte offsets at once."""
        match_ends, match_states = np.zeros((2, len(data)), np.int64)
        origins = np.arange(len(data))
        text_ends = np.repeat(bounds[1:], np.diff(bounds))
        cursors = origins
        states = np.zeros(len(data), np.int64)
        while len(cursors):
            states = self._bases[states] ^ data[cursors]
            has_arc = self._labels[states] == data[cursors]
            is_match = has_arc & self._is_final[states]
            match_ends[origins[is_match]], match_states[origins[is_match]] = (
                cursors[is_match] + 1,
                states[is_match],
            )
            can_advance = has_arc & (cursors + 1 < text_ends[cursors])
            origins = origins[can_advance]
            cursors = cursors[can_advance] + 1
            states = states[can_advance]

        starts, prev_end = [], 0
        for start in np.flatnonzero(match_ends).tolist():
            if start >= prev_end:
                starts.append(start)
                prev_end = match_ends[start]
        return np.array(starts, np.int64), match_ends[starts], match_states[starts]


class Normaliser:
    """A model's character map, leading blank and squeezing of blanks, composed in this order."""

    def __init__(self, model: PieceModel) -> None:
        self._characters = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._adds_leading_space = model.adds_leading_space
        self._rewrites = []
        if model.squeezes_spaces:
            self._rewrites += [(f"[ {SPACE_MARK}]+$", ""), ("  +", " ")]
            self._rewrites += [] if model.adds_leading_space else [("^ ", "")]
        self._rewrites += [(SPACE_MARK, " ")]

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for lexicon lookup, replacing ``SPACE_MARK`` with a space."""
        is_empty = pc.equal(texts, "")
        if self._characters and len(texts):
            texts = pa.concat_arrays(
                [self._characters.apply(texts[block]) for block in block_slices(texts)]
            )
        if self._adds_leading_space:
            texts = pc.if_else(is_empty, texts, pc.utf8_replace_slice(texts, 0, 0, " "))
        for pattern, replacement in self._rewrites:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return texts
