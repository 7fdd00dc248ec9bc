"""Tests for PII detection. All addresses and numbers are synthetic."""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.privacy.bilstm_crf import BiLstmCrf
from skyledger.llm.privacy.personal_data import (
    label_by_patterns,
    detect_pii,
    train_tagger,
)
from skyledger.llm.privacy.personal_rules import PII_KINDS, PII_RULES
from skyledger.llm.privacy.spans import Span, find_spans
from skyledger.llm.privacy.tagger import WINDOW_CHARS, resolve_overlaps
from skyledger.llm.queries import personal_data_findings
from skyledger.llm.tables import read_corpus_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, make_numbered_documents
from tests.support.compare import assert_same_rows


def reference_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        doubled_sum = sum(
            sum(divmod(2 * digit, 10)) for digit in extract_digits(value)[-2::-2]
        )
        return (sum(extract_digits(value)[::-2]) + doubled_sum) % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    matches = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir, "documents").withColumn(
        "held_out", F.crc32("text") % 3 == 0
    )


@pytest.fixture(scope="module")
def tagger(corpus):
    return train_tagger(label_by_patterns(corpus.filter("NOT held_out")))


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial_weights = vars(
        BiLstmCrf.untrained(5, 3, np.ones((3, 3), bool), rng)
    ).values()
    return BiLstmCrf(*(rng.normal(size=array.shape) for array in initial_weights))


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(5, size=(6, 2)), rng.integers(3, size=(6, 2))
    loss, gradients = network.loss_and_gradients(*batch)
    for name, weights in vars(network).items():
        delta = 1e-7 * rng.normal(size=weights.shape)
        perturbed_loss, _ = replace(
            network, **{name: weights + delta}
        ).loss_and_gradients(*batch)
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradients, name) * delta).sum(), rel=1e-4
        )


def test_viterbi_finds_most_likely_tag_sequence(network):
    symbols = np.array([[0], [3], [1], [4]])
    paths = [np.array(tags)[:, None] for tags in product(range(3), repeat=4)]
    losses = np.array([network.loss_and_gradients(symbols, tags)[0] for tags in paths])
    assert np.exp(-losses).sum() == pytest.approx(1)
    assert np.array_equal(network.decode(symbols), paths[losses.argmin()])


def test_resolve_overlaps_maximizes_total_score():
    left = Span("ip", 0, 5)
    middle = Span("card", 3, 8)
    right = Span("ip", 5, 9)
    assert resolve_overlaps({left: 3, middle: 5, right: 3}) == [left, right]
    assert resolve_overlaps({left: 2, middle: 5, right: 2}) == [middle]


def test_pattern_spans_match_reference():
    rng = Random(0)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "1",
        "25",
        "300",
        "+1",
        " ",
        "-",
        "(",
        "é",
        "4111111111111111",
        "5550",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    assert find_spans(pa.array(texts), PII_RULES) == [
        reference_spans(text) for text in texts
    ]


def test_tagger_finds_spans_in_held_out_documents_without_patterns(corpus, tagger):
    texts = [row.text for row in corpus.filter("held_out").collect()]
    expected = {
        (row, *span) for row, text in enumerate(texts) for span in reference_spans(text)
    }
    actual = {
        (row, *span)
        for row, spans in tagger.tag(pa.array(texts)).items()
        for span in spans
    }
    assert len(expected) > 20 and len(actual & expected) >= 0.95 * len(
        actual | expected
    )


def test_skipping_windows_without_an_anchor_preserves_results(corpus, tagger):
    texts = pa.array(
        [row.text for row in corpus.filter("held_out AND n_chars < 2000").collect()]
    )
    assert tagger.tag(texts) == replace(tagger, anchor="").tag(texts) != {}


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("email", "nobody [at] example [dot] org"),
        ("ip", "192[.]0[.]2[.]146"),
        ("card", "4111.1111.1111.1111"),
        ("phone", "(202) 555-0143"),
    ],
)
def test_detects_alternative_formats_at_any_window_offset(tagger, kind, value):
    texts = [
        f"{('the onst ' * 20)[:offset]} {value} and so on"
        for offset in range(WINDOW_CHARS)
    ]
    expected = {
        offset: [(kind, offset + 1, offset + 1 + len(value))]
        for offset in range(WINDOW_CHARS)
    }
    assert tagger.tag(pa.array(texts)) == expected


def test_combines_tagger_and_pattern_spans_and_ignores_non_pii_numbers(spark, tagger):
    non_pii_text = "On 2024-03-01 12:30 version 3.10.2 cost 1,250,000,000 and order 4111111111111112 was late."
    texts = [
        *EDGE_CASE_TEXTS,
        "7" * 30_000,
        "a" * 200_000 + "@ b@c.de",
        non_pii_text,
        "call 202-555-0143 or é@a.b on 192.0.2.1",
    ]
    spans_df = make_numbered_documents(spark, texts).select(detect_pii("text", tagger))
    *edge_case_spans, long_text_spans, non_pii_spans, mixed_spans = (
        row[0] for row in spans_df.collect()
    )
    assert not any(edge_case_spans) and not non_pii_spans
    assert long_text_spans == [("email", 200_002, 200_008, True)]
    assert [span for span in mixed_spans if span.kind != "email"] == [
        ("ip", 30, 39, True),
        ("phone", 5, 17, False),
    ]


def test_tagger_finds_no_spans_without_training_data(spark):
    untrained_tagger = train_tagger(label_by_patterns(make_documents(spark, [])))
    assert untrained_tagger.tag(pa.array(["call 202-555-0143"])) == {}
    assert (
        make_documents(spark, []).select(detect_pii("text", untrained_tagger)).isEmpty()
    )


def test_query_reports_all_pattern_spans(spark, corpus, corpus_dir):
    findings = personal_data_findings(spark, corpus_dir).collect()
    pattern_spans = {
        row.doc_id: [":".join(map(str, span)) for span in reference_spans(row.text)]
        for row in corpus.collect()
    }
    serialized_spans = {
        doc_id: ",".join(spans) for doc_id, spans in pattern_spans.items()
    }
    expected = [
        (doc_id, *map(text.count, PII_KINDS), sha256(text.encode()).hexdigest())
        for doc_id, text in serialized_spans.items()
    ]
    assert_same_rows([row[:-1] for row in findings], expected)
    assert all(
        set(pattern_spans[row.doc_id]) <= set(row.spans.split(",")) for row in findings
    )
