import re
from itertools import combinations
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.dedup.groups import drop_near_duplicates, find_near_duplicate_groups
from skyledger.llm.dedup.leftovers import find_cross_component_pairs
from skyledger.llm.dedup.shingles import MinMaxHash, JaccardSimilarity
from skyledger.llm.queries import near_duplicates
from skyledger.llm.sql import NEAR_DUPLICATE_GROUPS
from skyledger.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents,
    make_numbered_documents,
    prose,
)
from tests.support.compare import assert_same_rows
from tests.support.settings import settings


def make_token_sequence(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def reference_groups(texts):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= 75 * len(
            left_set | right_set
        ):
            min_label, max_label = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def make_edge_case_texts():
    rng = Random(0)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for pos in rng.sample(range(len(words)), n_edits):
            words[pos] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    threshold_cases = [
        make_token_sequence("t", 0, 34),
        make_token_sequence("t", 0, 44),
        make_token_sequence("u", 0, 33),
        make_token_sequence("u", 0, 43),
    ]
    transitive_chain = [
        make_token_sequence("c", start, start + 60) for start in range(0, 150, 7)
    ]
    edited_copies = [
        apply_random_edits(make_token_sequence("f", 0, 100), rng.randrange(7))
        for _ in range(150)
    ]
    boilerplate = [
        f"{make_token_sequence('b', 0, 80)} {make_token_sequence(f'own{n // 2}x', 0, 14 + n % 2)}"
        for n in range(120)
    ]
    normalization_cases = ["Two WORDS", "two\nwords", "two words É", "two words é"]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *threshold_cases,
        *transitive_chain,
        *edited_copies,
        *boilerplate,
        *normalization_cases,
        *[prose(1)] * 150,
    ]
    return rng.sample(texts, len(texts))


def test_groups_match_all_pairs_reference(spark, as_if_huge):
    texts = make_edge_case_texts()
    assert_same_rows(
        find_near_duplicate_groups(make_numbered_documents(spark, texts)),
        reference_groups(texts),
    )


def test_shuffle_joins_reuse_hot_key_detection(spark, monkeypatch):
    monkeypatch.setattr(
        joins, "take_census", hot_key_scan_spy := Mock(wraps=joins.take_census)
    )
    texts = make_edge_case_texts()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            find_near_duplicate_groups(make_numbered_documents(spark, texts)),
            reference_groups(texts),
        )
    assert hot_key_scan_spy.call_count <= 6


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        near_duplicates(spark, corpus_dir),
        run_corpus_sql(NEAR_DUPLICATE_GROUPS, corpus_dir),
    )


def test_no_pairs_from_shared_boilerplate_or_within_a_component(spark):
    boilerplate = make_token_sequence("b", 0, 80)
    texts = [
        f"{boilerplate} {make_token_sequence(f'own{n}x', 0, 30 if n < 200 else 1)}"
        for n in range(400)
    ]
    docs_df = make_numbered_documents(spark, texts).withColumn(
        "component_id", F.least("doc_id", F.lit(200))
    )
    assert find_cross_component_pairs(docs_df, JaccardSimilarity()).isEmpty()


def test_similarity_estimates_are_unbiased_with_lower_variance_than_minhash():
    texts = [
        make_token_sequence(f"p{pair_id}x", 0, n_words)
        for pair_id in range(2000)
        for n_words in (7, 8)
    ]
    signatures = MinMaxHash().signatures(*JaccardSimilarity().sets(pa.array(texts)))
    estimates = (signatures[..., ::2] == signatures[..., 1::2]).mean(axis=(0, 1))
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.8 * 0.75 * 0.25 / signatures[..., 0].size


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    ids_and_seeds = [(5, 1), (3, 1), (3, 1), (4, 2), (None, 1), (None, 1)]
    docs_df = make_documents(
        spark,
        [(doc_id, prose(seed), None) for doc_id, seed in ids_and_seeds]
        + [(6, None, None)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(3,), (4,), (6,), (None,), (None,)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
