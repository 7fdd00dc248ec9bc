import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import HashIndex
from skyledger.llm.common.counting import merge_counts, keep_most_frequent
from skyledger.llm.common.frames import (
    BLOOM_FILTER_WORDS_SETTING,
    bounded_sample,
    broadcast_with_code,
    bloom_semi_join,
    bloom_join,
    split_by_bloom_filter,
)
from skyledger.llm.common.texts import Words, block_slices
from skyledger.sources.tables import literal_table
from tests.support.compare import assert_same_rows
from tests.support.settings import settings


@given(st.lists(st.text("ab\x00é \n\x0b\xa0", max_size=40)))
def test_word_hashes_and_ids_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    for word_ids in (words.hashes(), words.numbers()):
        assert (
            len(set(all_words))
            == len(set(word_ids))
            == len(set(zip(all_words, word_ids)))
        )


def test_block_slices_batch_by_size_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, "", "d"])
    assert [texts[block].to_pylist() for block in block_slices(texts, 4)] == [
        ["aa", "bb"],
        ["c" * 9],
        ["", "d"],
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 127, 128, 50_000])
def test_hash_index_finds_exactly_the_indexed_keys(n_keys):
    lookup_keys = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63, 100_000), [0, -1]
    )
    positions = HashIndex(lookup_keys[:n_keys]).positions(lookup_keys)
    assert positions.tolist() == [*range(n_keys), *[-1] * (len(lookup_keys) - n_keys)]


def test_broadcast_object_works_when_library_is_not_importable(spark):
    broadcast_index = broadcast_with_code(spark, HashIndex(np.array([7, 9])))
    script = (
        "import pickle, sys, numpy; sys.modules['skyledger'] = None; "
        "print(pickle.load(sys.stdin.buffer).positions(numpy.array([9, 8])).tolist())"
    )
    with open(broadcast_index._path, "rb") as pickle_file:
        assert (
            subprocess.check_output(
                [sys.executable, "-c", script], stdin=pickle_file, text=True
            )
            == "[1, -1]\n"
        )


def test_merge_counts_preserves_totals_across_flushes():
    samples = np.random.default_rng(0).integers(1 << 20, size=(6, 500_000))
    partial_counts = list(
        merge_counts(
            (np.unique(batch, return_counts=True) for batch in samples), emit_from=1000
        )
    )
    keys, counts = map(np.concatenate, zip(*partial_counts))
    assert len(partial_counts) > 1
    assert np.array_equal(np.bincount(keys, counts), np.bincount(samples.ravel()))


def test_keep_most_frequent_drops_ties_at_cutoff(spark):
    counts_df = literal_table(
        spark,
        [(0, 9), (0, 5), (0, 5), (1, 3), (1, 2), (1, 1)],
        "language int, n bigint",
    )
    assert_same_rows(keep_most_frequent(counts_df, 2), [(0, 9), (1, 3), (1, 2)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("filter_words", ["1", "4096"])
def test_bloom_join_matches_regular_join_even_with_saturated_filter(
    spark, how, filter_words
):
    left_df = literal_table(
        spark,
        [(key, "x") for key in [*range(300), 7, None]],
        "k bigint, filter_word string",
    )
    right_df = literal_table(
        spark, [(key, 1) for key in [*range(0, 400, 7), 7, None]], "k bigint, v int"
    )
    with settings(spark, {BLOOM_FILTER_WORDS_SETTING: filter_words}):
        assert_same_rows(
            bloom_join(left_df, right_df, ["k"], how),
            expected := left_df.join(right_df, "k", how).collect(),
        )
        if how == "left_semi":
            assert_same_rows(bloom_semi_join(left_df, right_df, ["k"]), expected)


def test_bloom_filter_has_low_false_positive_rate(spark):
    candidates_df, _ = split_by_bloom_filter(
        spark.range(100_000), spark.range(1000), ["id"]
    )
    assert 1000 <= candidates_df.count() < 1010


def test_bounded_sample_is_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn("half", F.col("id") % 2)
    sample = bounded_sample(df, 200)
    assert len(sample) == 200 and min(Counter(sample["half"].to_pylist()).values()) > 70
    assert sample == bounded_sample(df.repartition(3), 200)
