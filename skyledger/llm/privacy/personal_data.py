"""PII detection using regex rules for common formats and a BiLSTM-CRF tagger for other variants."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.common.frames import bounded_sample
from skyledger.llm.common.texts import map_texts, sanitize_text
from skyledger.llm.privacy.personal_rules import (
    ANCHOR_PATTERN,
    PII_KINDS,
    PII_RULES,
    has_card_length,
)
from skyledger.llm.privacy.spans import (
    SPANS_TYPE,
    Span,
    find_spans,
    filter_spans_by_kind,
    spans_array,
)
from skyledger.llm.privacy.tagger import Tagger

FINDINGS_TYPE = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"

_BLOCK_BYTES = 8 << 20
_EXCERPT_CONTEXT_CHARS = 96
_EXCERPTS_PER_TEXT = 8


def label_by_patterns(documents: DataFrame) -> DataFrame:
    """Label ``text`` with regex-matched ``spans``, for training when no annotated data is available.

    Card labels skip the Luhn check because the network can learn the format but not the checksum.
    """
    rules = [
        replace(rule, accepts=has_card_length) if rule.kind == "card" else rule
        for rule in PII_RULES
    ]
    spans = map_texts(
        "text",
        lambda texts: spans_array(find_spans(texts, rules)),
        SPANS_TYPE,
        _BLOCK_BYTES,
    )
    return (
        documents.select("text")
        .filter(F.col("text").rlike("[0-9@]"))
        .select("text", spans.alias("spans"))
    )


def train_tagger(labelled_df: DataFrame, max_excerpts: int = 5000) -> Tagger:
    """Train a tagger on up to ``max_excerpts`` from rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Excerpts are centred on each text's first spans and on its first anchor match, which is often not PII.
    Null texts and spans of unknown kinds are ignored. Null ``spans`` are treated as empty.
    """
    first_anchor = F.nullif(F.regexp_instr("text", F.lit(ANCHOR_PATTERN)), F.lit(0)) - 1
    centres = F.array_compact(
        F.array_append(F.slice("spans.start", 1, _EXCERPTS_PER_TEXT), first_anchor)
    )
    start = F.greatest(F.col("centre") - _EXCERPT_CONTEXT_CHARS, F.lit(0))
    end = F.col("centre") + _EXCERPT_CONTEXT_CHARS

    def is_within_excerpt(span: Column) -> Column:
        return (
            (start <= span["start"])
            & (span["start"] < span["end"])
            & (span["end"] <= end)
        )

    spans = F.coalesce(
        filter_spans_by_kind(F.col("spans"), *PII_KINDS).cast(SPANS_TYPE),
        F.array().cast(SPANS_TYPE),
    )
    excerpts_df = (
        labelled_df.select(sanitize_text("text").alias("text"), spans.alias("spans"))
        .withColumn("centre", F.explode(F.array_distinct(centres)))
        .select(
            F.col("text").substr(start + 1, end - start).alias("text"),
            start.alias("offset"),
            F.filter("spans", is_within_excerpt).alias("spans"),
        )
    )
    examples = [
        (
            row["text"],
            [
                Span(s["kind"], s["start"] - row["offset"], s["end"] - row["offset"])
                for s in row["spans"]
            ],
        )
        for row in bounded_sample(
            excerpts_df.filter(F.col("text") != ""), max_excerpts
        ).to_pylist()
    ]
    return Tagger.fit(examples)


def detect_pii(text: Column | str, tagger: Tagger) -> Column:
    """Return the full text's PII spans (``kind``, ``start``, ``end``, ``by_pattern``), sorted by kind and start.

    All regex spans are kept. Tagger spans are added only if they do not overlap a regex span.
    Null or empty text yields no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.ListArray:
        findings = [
            [(*span, True) for span in spans] for spans in find_spans(texts, PII_RULES)
        ]
        for row, predictions in tagger.tag(texts).items():
            covered = np.zeros(predictions[-1].end, bool)
            for _, start, end, _ in findings[row]:
                covered[start:end] = True
            findings[row] += [
                (*span, False)
                for span in predictions
                if not covered[span.start : span.end].any()
            ]
            findings[row].sort(
                key=lambda finding: (PII_KINDS.index(finding[0]), finding[1])
            )
        fields = {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
        return pa.array(findings, pa.list_(pa.struct(fields)))

    return map_texts(text, detect_batch, FINDINGS_TYPE, _BLOCK_BYTES)
