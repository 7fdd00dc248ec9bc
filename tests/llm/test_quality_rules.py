import re
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from skyledger.llm.quality.decision_list import DecisionList
from skyledger.llm.quality.rules import (
    apply_quality_rules,
    document_statistics,
    learn_quality_rules,
)
from skyledger.llm.queries import quality_rule_verdicts
from skyledger.llm.sql import BASE_QUALITY_STATISTICS
from skyledger.llm.tables import read_corpus_table
from skyledger.sinks.scratch import materialize
from skyledger.sources.tables import literal_table
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents,
    make_numbered_documents,
    prose,
)
from tests.support.compare import assert_same_rows

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(words)),
    )


def test_document_statistics_match_python_reference(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "é\n", "a\t", "<#> ", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)),
    ]
    expected = [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        document_statistics(make_numbered_documents(spark, texts)).select(
            "doc_id", *BASE_COUNT_COLUMNS, "n_distinct_words"
        ),
        expected,
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    classified_df = quality_rule_verdicts(spark, corpus_dir)
    assert_same_rows(
        classified_df.select("doc_id", *BASE_COUNT_COLUMNS, "base_failed"),
        run_corpus_sql(BASE_QUALITY_STATISTICS, corpus_dir),
    )
    assert classified_df.where("base_failed AND kept").isEmpty()


def test_sequential_covering_recovers_true_rules_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    is_good = ~(
        ((features.a > 0.7) & (features.b <= 0.4)) | (features.c > 0.9)
    ).to_numpy()
    decision_list = DecisionList.learn(
        features[:4000], is_good[:4000] ^ (rng.random(4000) < 0.03)
    )
    predictions_df = spark.createDataFrame(features[4000:]).select(
        decision_list.verdict({name: F.col(name) for name in features})
    )
    assert np.mean(np.ravel(predictions_df.collect()) == is_good[4000:]) > 0.985
    assert 2 <= len(decision_list.rules) <= 5


def test_learns_no_rules_from_inseparable_data():
    assert DecisionList.learn(
        pd.DataFrame({"a": [1.0] * 30}), np.arange(30) % 2 == 0
    ) == DecisionList((), True)


def test_learned_rules_generalize_to_held_out_labels(spark, corpus_dir):
    stats_df = materialize(
        document_statistics(read_corpus_table(spark, corpus_dir, "documents"))
    )
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    classified_df = apply_quality_rules(
        stats_df, learn_quality_rules(stats_df, labels_df.where("doc_id % 3 > 0"))
    )
    held_out_df = classified_df.where("NOT base_failed").join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    keep_rate_by_quality = dict(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rate_by_quality[1] > 0.97 and keep_rate_by_quality[0] < 0.25


def test_only_base_rules_apply_without_usable_labels(spark):
    rows = [
        (1, prose(1), None),
        (1, prose(1), None),
        (None, prose(2), "ka"),
        (2, None, "ka"),
        (3, "ab " * 50, "ka"),
    ]
    stats_df = document_statistics(make_documents(spark, rows))
    rules = learn_quality_rules(
        stats_df, literal_table(spark, [(1, None, None), (None, 0, 0)], LABELS_SCHEMA)
    )
    classified_df = apply_quality_rules(stats_df, rules).select("doc_id", "kept")
    assert_same_rows(
        classified_df, [(1, True), (1, True), (None, True), (2, False), (3, False)]
    )


def test_empty_input_returns_no_rows(spark):
    stats_df = document_statistics(make_documents(spark, []))
    assert apply_quality_rules(
        stats_df, learn_quality_rules(stats_df, literal_table(spark, [], LABELS_SCHEMA))
    ).isEmpty()
