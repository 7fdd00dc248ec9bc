from dataclasses import replace
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from skyledger.llm.queries import PIECE_MODEL_FILE, sentencepiece_ids
from skyledger.llm.tables import read_corpus_table
from skyledger.llm.tokens.piece_coding import decode_tokens, encode_documents
from skyledger.llm.tokens.piece_model import SPACE_MARK, read_piece_model
from skyledger.llm.tokens.stretches import resolve_vocabulary_path
from skyledger.llm.tokens.transducer import PieceTransducer
from skyledger.sources.tables import literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


@pytest.fixture(scope="module")
def model():
    return read_piece_model(resolve_vocabulary_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(PIECE_MODEL_FILE))
    )


@pytest.fixture
def definition():
    return proto.ModelProto.FromString(
        resolve_vocabulary_path(PIECE_MODEL_FILE).read_bytes()
    )


def encode_texts(model, texts):
    ids, offsets = PieceTransducer(model).encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def make_random_texts(model, extras, n_texts):
    rng = Random(0)
    pieces = list(model.texts.values())
    choices = [*pieces[:1500], *rng.sample(pieces, 1500), *extras * 100]
    return ["".join(rng.choices(choices, k=rng.randrange(12))) for _ in range(n_texts)]


@pytest.mark.parametrize("n_texts", [3, 4000])
def test_shortest_path_encoding_matches_sentencepiece_bpe(model, library, n_texts):
    texts = make_random_texts(
        model,
        [" ", "   ", SPACE_MARK, "\n", "\U0001f9d1", "aaa", "---", "<s>", "<0x41>"],
        n_texts,
    )
    texts += [" " * 70 + "x", "=" * 333]
    assert encode_texts(model, texts) == library.encode(texts)


def test_unigram_model_with_whitespace_collapsing_matches_sentencepiece(
    model, definition, tmp_path
):
    # Synthetic scores are multiples of a power of two so that their sums are exact.
    definition.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    definition.normalizer_spec.remove_extra_whitespaces = True
    for piece, score in zip(
        definition.pieces,
        np.random.default_rng(0).integers(1 << 15, 1 << 17, 32_000).tolist(),
    ):
        piece.score = -score / (1 << 13)
    (path := tmp_path / "unigram.model").write_bytes(definition.SerializeToString())
    texts = make_random_texts(model, [" ", "   ", "\n", "\U0001f9d1"], 500)
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode_texts(read_piece_model(path), texts) == expected


def load_models_with_normalization(model_proto, rule_name, folder):
    rules = proto.ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
    )
    model_proto.normalizer_spec.precompiled_charsmap = (
        rules.normalizer_spec.precompiled_charsmap
    )
    (path := folder / "mapped.model").write_bytes(model_proto.SerializeToString())
    return read_piece_model(path), SentencePieceProcessor(model_file=str(path))


@pytest.mark.parametrize("rule_name", ["nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("squeezes", [False, True])
@pytest.mark.parametrize("adds_space", [False, True])
def test_model_with_character_map_matches_sentencepiece(
    definition, tmp_path, rule_name, squeezes, adds_space
):
    definition.normalizer_spec.remove_extra_whitespaces = squeezes
    definition.normalizer_spec.add_dummy_prefix = adds_space
    charmap_model, reference = load_models_with_normalization(
        definition, rule_name, tmp_path
    )
    # Whitespace, control characters, combining marks, Hangul jamo, half-width kana and characters NFKC expands.
    characters = f"  aAe{SPACE_MARK}\t\n\0\x01\xa0\u3000\u0301\u0302\u0323\u1100\u1161\u11a8\uff76\uff9e¨ﬁ①㍿\ufdfa"
    rng = Random(1)
    texts = ["".join(rng.choices(characters, k=rng.randrange(9))) for _ in range(3000)]
    assert encode_texts(charmap_model, texts) == reference.encode(texts)


def test_character_map_handles_edge_case_texts(spark, definition, tmp_path):
    charmap_model, reference = load_models_with_normalization(
        definition, "nmt_nfkc", tmp_path
    )
    encoded_df = encode_documents(
        make_documents(spark, [(None, text, None) for text in EDGE_CASE_TEXTS]),
        charmap_model,
    )
    assert [row.token_ids for row in encoded_df.collect()] == reference.encode(
        [text or "" for text in EDGE_CASE_TEXTS]
    )


def test_rejects_model_with_invalid_character_map(definition, tmp_path):
    definition.normalizer_spec.precompiled_charsmap = b"map"
    (path := tmp_path / "mapped.model").write_bytes(definition.SerializeToString())
    with pytest.raises(ValueError, match="character map"):
        read_piece_model(path)


def test_shortest_path_breaks_ties_by_longest_last_piece(model):
    tied_model = replace(
        model,
        texts={300: "a", 301: "aa"},
        costs={300: 1, 301: 1},
        is_bpe=False,
        adds_leading_space=False,
    )
    assert encode_texts(tied_model, ["aaa"]) == [[300, 301]]


def test_edge_case_texts_round_trip(spark, model):
    rows = [
        (None, text, None)
        for text in (*EDGE_CASE_TEXTS, "twice", "twice", f"a{SPACE_MARK}b")
    ]
    encoded_df = encode_documents(make_documents(spark, rows), model)
    decoded = encoded_df.select(
        decode_tokens(F.col("token_ids"), model), "round_trips"
    ).collect()
    assert decoded == [(text or "", True) for _, text, _ in rows[:-1]] + [
        ("a b", False)
    ]
    assert encode_documents(make_documents(spark, []), model).isEmpty()


def test_decode_tolerates_invalid_token_sequences(spark, model):
    sequences = [
        None,
        [],
        [None, -5, 2, 99_999],
        [model.byte_ids[0xC3]],
        [model.byte_ids[0x20]],
    ]
    df = literal_table(spark, [(ids,) for ids in sequences], "ids array<int>")
    assert [
        row[0] for row in df.select(decode_tokens(F.col("ids"), model)).collect()
    ] == ["", "", "", "�", " "]


def test_sentencepiece_ids_query_matches_reference(spark, corpus_dir, library):
    corpus_df = read_corpus_table(spark, corpus_dir, "documents")
    result = sentencepiece_ids(spark, corpus_dir).join(corpus_df, "doc_id").toArrow()
    assert result["token_ids"].to_pylist() == library.encode(result["text"].to_pylist())
    assert len(result) == 1000 and all(result["round_trips"].to_pylist())
