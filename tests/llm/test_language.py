import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.language import train_identifier
from skyledger.llm.queries import document_languages
from skyledger.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    make_numbered_documents,
    prose,
)

ORDER = 4
TRAINING = {
    lang: [prose(seed, 40, lang) for seed in (1, 2, 3, 3)] + ["a"] for lang in SYLLABLES
}


@pytest.fixture(scope="module")
def training_rows(spark):
    rows = [(0, text, lang) for lang, texts in TRAINING.items() for text in texts]
    return make_documents(
        spark, [*rows, (None, None, "silent"), (1, "unlabelled", None)]
    )


@pytest.fixture(scope="module")
def identifier(training_rows):
    return train_identifier(training_rows, ORDER)


def iter_contexts(text):
    padded = b"\xff" * ORDER + text.encode()
    for pos in range(ORDER, len(padded)):
        yield [padded[pos - length : pos] for length in range(ORDER, -1, -1)], padded[
            pos
        ]


def reference_code_length(training_texts, text):
    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        pair for sample in training_texts for pair in iter_contexts(sample)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for byte_counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_bytewise_reference(identifier):
    texts = [prose(9, 30), "", "a", prose(9, 30, "öl"), "QQ \U0001f9d1 kakaöl"]
    expected = [
        [reference_code_length(TRAINING[lang], text) for lang in identifier.trees]
        for text in texts
    ]
    assert list(identifier.trees) == list(TRAINING)
    assert np.allclose(identifier.code_lengths(pa.array(texts)), expected, rtol=1e-12)


def test_pruned_tree_respects_node_limit_and_probabilities_sum_to_one(training_rows):
    for tree in train_identifier(training_rows, ORDER, max_nodes=300).trees.values():
        assert 20 < sum(len(level.grams) for level in tree.levels) <= 150
        for context in (b"kaka", b" sch", b"zzzz"):
            assert np.exp2(
                -tree.code_lengths(int.from_bytes(context) << 8 | np.arange(256))
            ).sum() == pytest.approx(1)


def test_pruning_preserves_code_lengths_of_retained_highest_order_ngrams(
    training_rows, identifier
):
    for lang, tree in train_identifier(
        training_rows, ORDER, max_nodes=600
    ).trees.items():
        ngrams = tree.levels[ORDER].grams
        assert len(ngrams) and tree.code_lengths(ngrams) == pytest.approx(
            identifier.trees[lang].code_lengths(ngrams)
        )


def test_training_retains_all_nodes_with_many_languages(spark):
    # Synthetic text: random letters produce many distinct contexts.
    text = (
        np.random.default_rng(0)
        .integers(ord("a"), ord("z"), 10_000, np.uint8)
        .tobytes()
        .decode()
    )
    docs_df = make_documents(
        spark, [(0, text, "wide"), *((1, "a", f"narrow {i}") for i in range(50))]
    )
    tree = train_identifier(docs_df, ORDER).trees["wide"]
    expected_nodes = {
        (context, byte)
        for contexts, byte in iter_contexts(text)
        for context in contexts
    }
    assert sum(len(level.grams) for level in tree.levels) == len(expected_nodes)


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = (
        make_numbered_documents(spark, EDGE_CASE_TEXTS)
        .select(identifier.predict("text").alias("p"))
        .select("p.*")
        .collect()
    )
    for text, (lang, score, rate) in zip(EDGE_CASE_TEXTS, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert lang in TRAINING and 0.5 <= score <= 1 and rate > 0
        else:
            assert (lang, score, rate) == ("und", 0, None)


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs_df = make_documents(spark, [(1, "same", "b"), (2, "same", "a")])
    assert docs_df.select(train_identifier(docs_df).predict("text")).first()[0][:2] == (
        "a",
        0.5,
    )


def test_predicts_undetermined_without_training_data(spark):
    prediction = train_identifier(make_documents(spark, [])).predict("text")
    assert make_numbered_documents(spark, ["word"]).select(prediction).first()[0] == (
        "und",
        0,
        None,
    )
    assert make_documents(spark, []).select(prediction).collect() == []


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    predictions_df = document_languages(spark, corpus_dir).join(
        read_corpus_table(spark, corpus_dir, "documents"), "doc_id"
    )
    n_held_out, accuracy = (
        predictions_df.filter("held_out")
        .agg(F.count("*"), F.expr("avg(int(lang = lang_pred))"))
        .first()
    )
    assert 200 < n_held_out < 300 and accuracy > 0.97
