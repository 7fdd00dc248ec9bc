"""Regex span matching and redaction. Offsets are zero-based code point indices, with exclusive ends."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.common.texts import sanitize_text

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

# Big-endian byte order mark. The decoder strips the first BOM, so prepending one preserves any in the text.
_UTF32_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanRule:
    """A rule that reports the span of ``group`` for each leftmost, non-overlapping match of ``pattern``.

    A match is discarded, without rescanning its text, if the group is shorter than ``min_chars``
    or fails ``accepts``. The pattern must be valid in both Python and RE2. Where it does not match,
    text matching ``skip`` is consumed in one step to avoid quadratic time on long runs. Increment
    ``revision`` when the logic of ``accepts`` changes. With ``whole_match``, the group is only used
    for validation and the span covers the entire match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    accepts: Callable[[str], bool] = bool
    skip: str = ""
    revision: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition that changes whenever its results may change."""
        definition = repr(
            (self.pattern, self.group, self.min_chars, self.skip, self.revision)
        )
        if self.whole_match:
            definition += " whole match"
        return f"{self.kind}@{sha256(definition.encode()).hexdigest()[:12]}"

    def find(self, text: str) -> Iterator[Span]:
        pattern = (
            f"{self.pattern}|(?P<skipped>{self.skip})" if self.skip else self.pattern
        )
        for match in re.finditer(pattern, text, re.ASCII):
            value = match[self.group]
            if (
                match.lastgroup != "skipped"
                and len(value) >= self.min_chars
                and self.accepts(value)
            ):
                yield Span(
                    self.kind, *match.span(0 if self.whole_match else self.group)
                )


def find_spans(texts: pa.Array, rules: Sequence[SpanRule]) -> list[list[Span]]:
    """Return each text's spans in rule order, using one combined regex to filter out non-matching texts first."""
    spans = [[] for _ in range(len(texts))]
    rows = pc.indices_nonzero(
        pc.match_substring_regex(
            texts, "|".join(f"(?:{rule.pattern})" for rule in rules)
        )
    )
    candidates = texts.take(rows)
    for rule in rules:
        for row in rows.filter(
            pc.match_substring_regex(candidates, rule.pattern)
        ).to_pylist():
            spans[row] += rule.find(texts[row].as_py())
    return spans


def spans_array(spans: Sequence[Sequence[Span]]) -> pa.ListArray:
    """Convert per-text span lists to an Arrow array of ``SPANS_TYPE``."""
    return pa.array(
        spans,
        pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Keep only the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in Span._fields))
        ),
        ",",
    )


def redact_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span in the text with ``mask``. Overlapping spans are merged into one mask.

    Offsets refer to the output of ``sanitize_text``, so malformed bytes become U+FFFD in redacted text.
    The text is returned unchanged if ``spans`` is empty or null.
    """

    def apply_mask(encoded: Column) -> Column:
        # With starts and ends sorted independently, no span covers the gap from the n-th end to the next start.
        gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
        gap_ends = F.array_append(
            F.sort_array(spans["start"]), F.shiftright(F.length(encoded), 2)
        )
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.when(start <= end, decode_slice(encoded, start, end)),
        )
        return F.array_join(gaps, mask)

    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(_UTF32_MARK), encoded.substr(4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    # Slicing UTF-8 would rescan from the start for every span. The array wrapper makes Spark encode only once.
    utf32_array = F.array(F.encode(sanitize_text(text), "UTF-32"))
    return F.when(
        F.array_size(spans) > 0, F.transform(utf32_array, apply_mask)[0]
    ).otherwise(text)
