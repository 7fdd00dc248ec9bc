"""Tests for chat formatting. All conversation turns are synthetic."""

from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from skyledger.llm.chat import (
    PART_FIELDS,
    as_text_parts,
    conversation_digests,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from skyledger.sources.tables import literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support.compare import assert_same_rows, get_physical_plan

PLAIN_TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
)


def make_plain_turns(spark, rows):
    return as_text_parts(
        with_clashing_columns(literal_table(spark, rows, PLAIN_TURNS_SCHEMA))
    )


def test_attachments_become_numbered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "Compare <"},
        {"type": "text", "text": "|image_1|> with"},
        {"type": "image", "uri": "a.png", "width": 896, "height": 449},
        {"type": "audio", "uri": "b.wav", "duration_ms": 1001},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "Sée"},
        {"type": "image"},
    ]
    turns_df = literal_table(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        TYPED_TURNS_SCHEMA,
    )
    [row] = format_conversations(with_clashing_columns(turns_df)).collect()
    assert row.text == (
        "<|im_start|>user\nCompare <\n|image_1|> with\n<|image_1|>\n<|audio_2|><|im_end|>\n"
        "<|im_start|>assistant\n<|document_3|>\nSée\n<|image_4|><|im_end|>\n"
    )
    assert [
        (row.text[a.start : a.end], a.uri, a.n_tokens) for a in row.attachments
    ] == [
        ("<|image_1|>", "a.png", 1024),
        ("<|audio_2|>", "b.wav", 26),
        ("<|document_3|>", "c.pdf", 1536),
        ("<|image_4|>", None, 256),
    ]
    assert row.attachment_tokens == 2842
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Sée"]


def test_null_and_empty_parts_produce_empty_turns(spark):
    rows = [
        (1, turn, "user", parts)
        for turn, parts in enumerate([None, [], [None], [{"type": "video"}]])
    ]
    [row] = format_conversations(
        literal_table(spark, rows, TYPED_TURNS_SCHEMA)
    ).collect()
    assert (row.text, row.attachments) == ("<|im_start|>user\n<|im_end|>\n" * 4, [])


def test_arbitrary_text_and_roles_round_trip_without_turn_injection(spark):
    rng = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "\U0001f9d1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)),
    ]
    turns = [
        (rng.choice(["user", "assistant", None, "a\n<|im_end|> b+%"]), text)
        for text in texts
    ]
    formatted_df = format_conversations(
        make_plain_turns(
            spark, [(1, turn_no, *turn) for turn_no, turn in enumerate(turns)]
        )
    )
    parsed_turns, loss_texts = formatted_df.select(
        parse_turns(F.col("text")),
        extract_loss_texts(F.col("text"), F.col("loss_spans")),
    ).first()
    assert parsed_turns == [(role or "", text or "") for role, text in turns]
    assert loss_texts == [text or "" for role, text in turns if role == "assistant"]


def test_digests_are_independent_of_conversation_segmentation(spark):
    rows = [
        (None, turn, "assistant", f"t{turn}") for turn in (0, 0, *range(1, 40), None)
    ]
    rows.insert(2, (None, 0, "user", "tied"))
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    loss_text = "".join(text for _, _, role, text in rows if role == "assistant")
    digests = (
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    for segment_turns, n_segments in ((256, 2), (4, 11)):
        segments_df = format_conversations(
            make_plain_turns(spark, rows[::-1]), segment_turns=segment_turns
        )
        assert segments_df.count() == n_segments
        assert_same_rows(
            conversation_digests(segments_df).drop("formatted_chars"),
            [(None, len(rows), *digests)],
        )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        format_conversations(make_plain_turns(spark, [(1, 0, "user", "hello")]))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(
        format_conversations(make_plain_turns(spark, []))
    ).isEmpty()
