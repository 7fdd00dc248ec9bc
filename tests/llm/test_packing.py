import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.queries import BYTE_BPE_FILE, packed_pieces
from skyledger.llm.tables import read_corpus_table
from skyledger.llm.tokens.best_two_fit import best_two_fit
from skyledger.llm.tokens.byte_bpe import ByteBpe
from skyledger.llm.tokens.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from skyledger.llm.tokens.stretches import resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose
from tests.support.compare import assert_same_rows, max_partition_fraction


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.from_file(resolve_vocabulary_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library_ids():
    hf_tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_BPE_FILE)))
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_pack(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        bin_items = []
        for length in list(remaining):
            if sum(bin_items) + length <= capacity:
                bin_items.append(length)
                remaining.remove(length)
        available_capacity = capacity - sum(bin_items[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if bin_items[-1] < sum(pair) <= available_capacity
        ]
        if len(bin_items) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, bin_items.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            bin_items += pair
        bins.append(sorted(bin_items))
    return bins


def pack_by_histogram(lengths, capacity):
    return [
        sorted(pattern.elements())
        for pattern, n_bins in best_two_fit(Counter(lengths), capacity)
        for _ in range(n_bins)
    ]


def assert_contiguous(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=8))
def test_histogram_packing_matches_per_item_reference(length_counts):
    lengths = list(Counter(length_counts).elements())
    assert pack_by_histogram(lengths, 30) == reference_pack(lengths, 30)


def test_replacing_shortest_item_with_a_pair_saves_a_bin():
    assert pack_by_histogram([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_packing_plan_stays_small_for_a_trillion_items():
    length_counts = dict(
        enumerate(
            np.random.default_rng(0).integers(1, 2 * 10**9, size=1024).tolist(), 1
        )
    )
    plan = list(best_two_fit(length_counts, 1024))
    assert sum(pattern.total() * n_bins for pattern, n_bins in plan) == sum(
        length_counts.values()
    )
    assert sum(len(pattern) for pattern, _ in plan) < 10_000


def test_token_ids_match_tokenizers_library(library_ids):
    rng = Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "　",
        "a",
        "é",
        "中",
        "'s",
        "'",
        "1",
        "<|endoftext|>",
        "<",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [" " * 1_100_000 + "\tx"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5000)]
    token_ids, offsets = ByteBpe.from_file(
        resolve_vocabulary_path(BYTE_BPE_FILE)
    ).encode(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == list(map(library_ids, texts))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="no plain byte-level"):
        ByteBpe.from_file(resolve_vocabulary_path("word_bpe_49k.json"))


def test_sequences_contain_each_token_of_edge_case_rows_exactly_once(
    spark, tokenizer, library_ids
):
    texts = [*EDGE_CASE_TEXTS[:-1], " a" * 63, " a" * 64, " a" * 127]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [
        (None, prose(1), "ka")
    ] * 3
    packed_df = pack_pieces(
        split_into_pieces(make_documents(spark, rows), tokenizer, 64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (row.doc_id, row.start + pos, sequences[row.sequence_id][row.offset + pos])
        for row in packed_df.collect()
        for pos in range(row.length)
    )
    expected = (
        (doc_id, *token)
        for doc_id, text, _ in rows
        for token in enumerate([*library_ids(text), 2])
    )
    assert actual == Counter(expected)
    assert_contiguous(packed_df.collect(), 64)


def test_packing_skewed_lengths_is_balanced_and_independent_of_partitioning(
    spark, as_if_huge
):
    pieces_df = spark.range(3000).selectExpr(
        "id AS salt", "if(id % 3 = 0, id % 50 + 1, 20) AS length", "0 AS offset"
    )
    packed_df = pack_pieces(pieces_df, 50)
    assert max_partition_fraction(packed_df) < 0.3
    assert_same_rows(pack_pieces(pieces_df.repartition(3), 50), packed_df.collect())


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_pieces(
        split_into_pieces(make_documents(spark, []), tokenizer)
    ).isEmpty()


def test_query_splits_only_long_documents_and_packs_efficiently(
    spark, corpus_dir, library_ids
):
    expected = []
    for doc_id, text in (
        read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        token_ids = np.array([*library_ids(text), 2], "<u4")
        for piece_index, end in enumerate(range(len(token_ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    packed_rows = packed_pieces(spark, corpus_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert_contiguous(packed_rows, 1024)
    assert len({row.sequence_id for row in packed_rows}) <= 1.01 * ceil(
        sum(row.length for row in packed_rows) / 1024
    )
