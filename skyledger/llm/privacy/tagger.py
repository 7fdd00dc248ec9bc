"""A character-level PII tagger that processes text in overlapping sliding windows."""

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, cycle
from random import Random
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.privacy.bilstm_crf import BiLstmCrf
from skyledger.llm.privacy.personal_rules import (
    ANCHOR_PATTERN,
    PII_KINDS,
    PII_VALIDATORS,
)
from skyledger.llm.privacy.respelling import augment_example
from skyledger.llm.privacy.spans import Span

WINDOW_CHARS = 128
STRIDE_CHARS = WINDOW_CHARS // 2

# Training alternates between short windows, which are faster, and full windows, which match inference.
_TRAINING_CHARS = (STRIDE_CHARS, WINDOW_CHARS)
_EDGE_PROBABILITY = 0.2
_DECODE_BATCH_SIZE = 256
_PADDING_CHAR = "\n"
# BIO encoding: 0 is outside; kind k uses 2k + 1 for its first character and 2k + 2 for the rest.
_TAGS = np.arange(2 * len(PII_KINDS) + 1)
_ALLOWED_TRANSITIONS = (
    (_TAGS % 2 == 1) | (_TAGS == 0) | np.isin(_TAGS - _TAGS[:, None], (0, 1))
)
# Input symbols are lowercased ASCII. All digits map to "0" and all non-ASCII characters to "x".
_SYMBOL_TABLE = np.array(
    [ord("0" if chr(code).isdigit() else chr(code).lower()) for code in range(128)]
    + [ord("x")]
)

Example = tuple[str, list[Span]]


@dataclass(frozen=True)
class Tagger:
    """A trained PII tagger. Windows with no ``anchor`` match are skipped, as their spans would fail validation."""

    network: BiLstmCrf
    anchor: str = ANCHOR_PATTERN

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        n_steps: int = 500,
        batch_size: int = 24,
        n_hidden: int = 24,
        seed: int = 0,
    ) -> Self:
        """Train on short labelled texts, augmented at every step. With no examples, the tagger predicts no spans."""
        network = BiLstmCrf.untrained(
            128, n_hidden, _ALLOWED_TRANSITIONS, np.random.default_rng(seed)
        )
        rng = Random(seed)
        network.bias[0] = 2

        def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for n_chars in cycle(_TRAINING_CHARS if examples else ()):
                augmented = (
                    augment_example(*example, rng)
                    for example in rng.choices(examples, k=batch_size)
                )
                texts, tags = zip(
                    *(
                        _sample_training_window(*example, n_chars, rng)
                        for example in augmented
                    )
                )
                yield _encode_windows(texts, n_chars), np.stack(tags, axis=1)

        network.fit(generate_batches(), np.linspace(0.06, 0.003, n_steps))
        return cls(network)

    def tag(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return predicted spans keyed by row index, omitting texts with no spans."""
        scores = defaultdict(Counter)
        for windows in batched(self._windows(texts), _DECODE_BATCH_SIZE):
            tags = self.network.decode(
                _encode_windows([window for _, _, window in windows], WINDOW_CHARS)
            )
            for window_index, (kind, start, end) in _tags_to_spans(tags.T):
                row, offset, window = windows[window_index]
                # Weight predictions by their context on both sides, since spans at a window edge may be truncated.
                if (context := min(start, WINDOW_CHARS - end)) and PII_VALIDATORS[kind](
                    window[start:end]
                ):
                    scores[row][Span(kind, offset + start, offset + end)] += context * (
                        end - start
                    )
        return {row: resolve_overlaps(candidates) for row, candidates in scores.items()}

    def _windows(self, texts: pa.Array) -> Iterator[tuple[int, int, str]]:
        anchor = re.compile(self.anchor)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.anchor)
        ).to_pylist():
            text = _PADDING_CHAR * STRIDE_CHARS + texts[row].as_py()
            for start in range(0, len(text), STRIDE_CHARS):
                if anchor.search(text, start, start + WINDOW_CHARS):
                    yield row, start - STRIDE_CHARS, text[start : start + WINDOW_CHARS]


def resolve_overlaps(scores: Mapping[Span, int]) -> list[Span]:
    """Select a text's non-overlapping spans with the highest total score, using weighted interval scheduling."""
    spans = sorted(scores, key=lambda span: (span.end, span.start, span.kind))
    n_predecessors = [
        bisect_right(spans, span.start, key=lambda other: other.end) for span in spans
    ]
    best_scores = [0]
    for span, n in zip(spans, n_predecessors):
        best_scores.append(max(best_scores[-1], best_scores[n] + scores[span]))
    selected, n = [], len(spans)
    while n:
        if best_scores[n] > best_scores[n - 1]:
            selected.append(spans[n - 1])
            n = n_predecessors[n - 1]
        else:
            n -= 1
    return selected[::-1]


def _encode_windows(windows: Sequence[str], n_chars: int) -> np.ndarray:
    code_points = np.frombuffer(
        "".join(window.ljust(n_chars, _PADDING_CHAR) for window in windows).encode(
            "utf-32-le"
        ),
        "<u4",
    )
    return (
        _SYMBOL_TABLE[np.minimum(code_points, len(_SYMBOL_TABLE) - 1)]
        .reshape(-1, n_chars)
        .T
    )


def _sample_training_window(
    text: str, spans: list[Span], n_chars: int, rng: Random
) -> tuple[str, np.ndarray]:
    """Sample a window and its tags around a random span, or around the midpoint if there are no spans.

    The text is occasionally truncated near the span to simulate the padded boundaries seen at inference.
    """
    _, start, end = (
        rng.choice(spans) if spans else (None, len(text) // 2, len(text) // 2)
    )
    crop_start = (
        max(0, start - rng.randrange(8)) if rng.random() < _EDGE_PROBABILITY else 0
    )
    crop_end = (
        end + rng.randrange(12) if rng.random() < _EDGE_PROBABILITY else len(text)
    )
    padded = _PADDING_CHAR * (n_chars + crop_start) + text[crop_start:crop_end]
    tags = np.zeros(len(text) + 2 * n_chars, np.int64)
    for span in spans:
        if crop_start <= span.start and span.end <= crop_end:
            tags[n_chars:][span.start : span.end] = 2 * PII_KINDS.index(span.kind) + 2
            tags[n_chars + span.start] -= 1
    window_start = n_chars + rng.randint(min(end + 4 - n_chars, start - 4), start - 4)
    return (
        padded[window_start : window_start + n_chars],
        tags[window_start : window_start + n_chars],
    )


def _tags_to_spans(tags: np.ndarray) -> Iterator[tuple[int, Span]]:
    """Decode rows of BIO tags into ``(row index, span)`` pairs."""
    is_continuation = np.pad(
        (tags[:, :-1] > 0) & (tags[:, 1:] == tags[:, :-1] + tags[:, :-1] % 2),
        ((0, 0), (1, 1)),
    )
    (rows, starts), (_, last_indices) = np.nonzero(
        (tags > 0) & ~is_continuation[:, :-1]
    ), np.nonzero((tags > 0) & ~is_continuation[:, 1:])
    for row, start, last_index in zip(
        rows.tolist(), starts.tolist(), last_indices.tolist()
    ):
        yield row, Span(PII_KINDS[(tags[row, start] - 1) // 2], start, last_index + 1)
