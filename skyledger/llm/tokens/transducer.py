"""SentencePiece encoding as the shortest path through a weighted finite-state transducer.

The transducer is a cascade. The normaliser's rewrite rules feed the lexicon, a trie that consumes
bytes and returns to its root by emitting a piece or, at a higher weight, a fallback byte. A unigram
model uses piece costs as weights. BPE scores are not path weights, so BPE pieces have zero weight
and the lexicon is composed with a merge-order acceptor instead. Each input is composed with the
cascade on the fly, and the shortest path in the tropical (min, +) semiring gives its token ids.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.common.arrays import sizes_to_bounds
from skyledger.llm.common.texts import binary_array, get_utf8_buffers
from skyledger.llm.tokens.merge_order import MergeOrderAcceptor
from skyledger.llm.tokens.normaliser import Normaliser
from skyledger.llm.tokens.piece_model import PieceModel
from skyledger.llm.tokens.stretches import RaggedArray, encode_segments

_ROOT, _NO_PIECE = 0, -1
# In a unigram model, an unknown character costs the maximum piece cost plus this penalty.
_UNKNOWN_PENALTY = 10.0
# Batched inputs advance in lockstep, one byte at a time. Below this size, a scalar loop beats vectorisation.
_MIN_BATCH_SIZE = 24


class PieceTransducer:
    """A compiled SentencePiece model. It takes tens of megabytes, so each task compiles its own."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normaliser = Normaliser(model)
        piece_bytes = {piece: text.encode() for piece, text in model.texts.items()}
        self._compile_lexicon(piece_bytes)

        self._byte_ids = np.array(model.byte_ids, np.int32)
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(model.byte_ids)
        }
        # The extra, empty entry at the end is used for out-of-vocabulary ids.
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(model.n_ids + 1)],
            pa.large_binary(),
        )
        self._sizes = pc.binary_length(self._spellings).to_numpy()

        self._acceptor = (
            MergeOrderAcceptor(model.texts, model.costs) if model.is_bpe else None
        )
        self._weights = np.zeros(model.n_ids)
        if not model.is_bpe:
            self._weights[list(model.costs)] = list(model.costs.values())
        self._weights[self._byte_ids[np.r_[0:0x80, 0xC0:0x100]]] = (
            self._weights.max() + _UNKNOWN_PENALTY
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode complete texts and return the token ids with per-text bounds."""
        data, bounds = get_utf8_buffers(self._normaliser.apply(texts))
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return encode_segments(data, bounds, is_boundary, self._shortest_paths)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
        """Decode token ids to text. Control and unknown ids are skipped, and malformed bytes become U+FFFD."""
        lookup_ids = np.where(
            (ids >= 0) & (ids < self._model.n_ids), ids, self._model.n_ids
        )
        data, piece_bounds = get_utf8_buffers(self._spellings.take(lookup_ids))
        first_ids = np.append(lookup_ids, _NO_PIECE)[bounds[:-1]]
        # The leading space added by the normaliser is encoded as part of a piece, not as a fallback byte.
        has_dummy_prefix = (
            first_ids != self._byte_ids[0x20]
        ) & self._model.adds_leading_space
        raw_texts = zip(
            binary_array(data, piece_bounds[bounds]).to_pylist(), has_dummy_prefix
        )
        texts = [
            (text.removeprefix(b" ") if has_prefix else text).decode(errors="replace")
            for text, has_prefix in raw_texts
        ]
        return pa.array(texts, pa.string())

    def _compile_lexicon(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the trie and record the byte pairs that occur in no piece, which are safe split points."""
        prefixes = sorted(
            {
                encoded[:end]
                for encoded in piece_bytes.values()
                for end in range(len(encoded) + 1)
            }
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        self._arcs = np.zeros(256 * len(prefixes), np.min_scalar_type(len(prefixes)))
        self._arcs[
            [state_by_prefix[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        ] = np.arange(1, len(prefixes))
        self._outputs = np.full(len(prefixes), _NO_PIECE, np.int32)
        self._outputs[
            [state_by_prefix[encoded] for encoded in piece_bytes.values()]
        ] = list(piece_bytes)
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = False

    def _shortest_paths(self, data: np.ndarray, bounds: np.ndarray) -> RaggedArray:
        """Relax the arcs of a batch of inputs in topological order, then backtrack along the best paths.

        ``distance[p]`` and ``last_piece[p]`` describe the best path over an input up to and including byte
        ``p``. One path per position is enough, since the acceptor allows only one to reach each position.
        """
        distance = np.full(len(data), math.inf)
        last_piece = np.full(len(data), _NO_PIECE, np.int32)
        positions, ends = bounds[:-1], bounds[1:]
        weights = np.zeros(len(positions))
        states = np.full(len(positions), _NO_PIECE, np.int32)
        while len(positions) >= _MIN_BATCH_SIZE:
            self._relax_together(
                data, distance, last_piece, positions, ends, weights, states
            )
            positions, ends = (
                positions[positions + 1 < ends],
                ends[positions + 1 < ends],
            )
            positions, weights, states = (
                positions + 1,
                distance[positions],
                last_piece[positions],
            )
        for start, end, weight, state in zip(
            positions.tolist(), ends.tolist(), weights.tolist(), states.tolist()
        ):
            self._relax_alone(
                *(array[start:end].data for array in (data, distance, last_piece)),
                weight,
                state,
            )

        is_piece_end = np.zeros(len(data), bool)
        positions, starts = bounds[1:] - 1, bounds[:-1]
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - self._sizes[last_piece[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return last_piece[is_piece_end], sizes_to_bounds(is_piece_end)[bounds]

    def _relax_together(
        self,
        data: np.ndarray,
        distance: np.ndarray,
        last_piece: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
        weights: np.ndarray,
        states: np.ndarray,
    ) -> None:
        """Extend the paths ending just before ``positions`` by one piece, given their weights and acceptor states."""

        def relax(inputs: np.ndarray, targets: np.ndarray, pieces: np.ndarray) -> None:
            total = weights[inputs] + self._weights[pieces]
            improved = np.flatnonzero(total < distance[targets])
            distance[targets[improved]], last_piece[targets[improved]] = (
                total[improved],
                pieces[improved],
            )

        inputs, nodes = np.arange(len(positions)), np.full(len(positions), _ROOT)
        relax(inputs, positions, self._byte_ids[data[positions]])
        while len(inputs):
            nodes = self._arcs[nodes << 8 | data[positions]].astype(np.int64)
            pieces = self._outputs[nodes]
            arcs = np.flatnonzero(pieces != _NO_PIECE)
            if self._acceptor:
                arcs = arcs[self._acceptor.has_arcs(states[inputs[arcs]], pieces[arcs])]
            relax(inputs[arcs], positions[arcs], pieces[arcs])
            active = np.flatnonzero((nodes != _ROOT) & (positions + 1 < ends[inputs]))
            inputs, nodes, positions = (
                inputs[active],
                nodes[active],
                positions[active] + 1,
            )

    def _relax_alone(
        self,
        data: memoryview,
        distance: memoryview,
        last_piece: memoryview,
        weight: float,
        state: int,
    ) -> None:
        """Relax the arcs for all remaining bytes of one input. Scalar counterpart of ``_relax_together``."""
        arcs = self._arcs.data
        outputs = self._outputs.data
        weights = self._weights.data
        for position, byte in enumerate(data):
            candidates = [(position, self._model.byte_ids[byte])]
            node = _ROOT
            target = position
            while (
                target < len(data) and (node := arcs[node << 8 | data[target]]) != _ROOT
            ):
                piece = outputs[node]
                if piece != _NO_PIECE and (
                    not self._acceptor or self._acceptor.has_arc(state, piece)
                ):
                    candidates.append((target, piece))
                target += 1
            for target, piece in candidates:
                if weight + weights[piece] < distance[target]:
                    distance[target], last_piece[target] = (
                        weight + weights[piece],
                        piece,
                    )
            weight = distance[position]
            state = last_piece[position]
