"""Format conversations with typed content parts for training, using only Spark SQL functions.

A turn is rendered as ``<|im_start|>role``, one line per part, and ``<|im_end|>``. An attachment
becomes a numbered placeholder such as ``<|image_2|>``, which a model's loader later expands.
Every control token starts with ``<|``, a sequence that never appears in escaped text.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# A part's type is text, image, audio or document. Fields that its type does not use are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "duration_ms": "int",
    "pages": "int",
}


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of this type from the given ``PART_FIELDS``."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a part has no fields {sorted(unknown)}")
    values = fields | {"type": F.lit(part_type)}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Escape every ``<|`` by inserting a backslash. Already escaped occurrences get one more."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


class PartVisitor(ABC):
    """Builds an expression that dispatches on a part's type. Unknown and null types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class AttachmentTokenCounter(PartVisitor):
    """Counts the tokens an attachment expands to, assuming at least one tile, frame or page. Null for text."""

    tile_pixels: int = 448
    per_tile: int = 256
    frame_ms: int = 40
    per_page: int = 768

    def text(self, part: Column) -> Column:
        return F.lit(None)

    def image(self, part: Column) -> Column:
        return (
            _count_units(part["width"], self.tile_pixels)
            * _count_units(part["height"], self.tile_pixels)
            * self.per_tile
        )

    def audio(self, part: Column) -> Column:
        return _count_units(part["duration_ms"], self.frame_ms)

    def document(self, part: Column) -> Column:
        return _count_units(part["pages"], 1) * self.per_page


@dataclass(frozen=True, eq=False)
class _PartFormatter(PartVisitor):
    """Renders a part as escaped text or as the placeholder for attachment ``number``."""

    number: Column

    def text(self, part: Column) -> Column:
        return escape(F.coalesce(part["text"], F.lit("")))

    def image(self, part: Column) -> Column:
        return F.format_string("<|image_%d|>", self.number)

    def audio(self, part: Column) -> Column:
        return F.format_string("<|audio_%d|>", self.number)

    def document(self, part: Column) -> Column:
        return F.format_string("<|document_%d|>", self.number)


def as_text_parts(turns: DataFrame) -> DataFrame:
    """Convert plain turns (``conv_id``, ``turn``, ``role``, ``text``) to turns with a single text part."""
    return turns.select(
        "conv_id",
        "turn",
        "role",
        F.array(content_part("text", text=F.col("text"))).alias("parts"),
    )


def format_conversations(
    turns: DataFrame,
    token_counter: PartVisitor = AttachmentTokenCounter(),
    segment_turns: int = 256,
    loss_role: str = "assistant",
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``parts``); other columns are ignored.

    Returns one row per ``conv_id`` and ``segment``. A segment covers ``segment_turns``
    consecutive turn numbers, so very long conversations are split across tasks without truncation.
    Each row has the formatted ``text``; the ``loss_spans`` (``start``, ``end``, in code points) of
    the text parts of ``loss_role``; the ``attachments`` (``number``, ``type``, ``uri``, ``start``,
    ``end``, ``n_tokens``) in placeholder order; and their total ``attachment_tokens``.

    Turns are ordered by number (nulls last), then by role and content; duplicate rows are kept. A
    null role, text, part or list of parts is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Roles are URL-encoded, which leaves plain names unchanged. Empty input gives
    empty output.
    """
    keys = ["conv_id", "segment"]
    turn_window = Window.partitionBy(keys).orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    running_window = (
        Window.partitionBy(keys)
        .orderBy("place", "part_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parts = (
        turns.select(
            "conv_id",
            "turn",
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            "parts",
        )
        .withColumn(
            "segment",
            F.call_function("div", F.col("turn").cast("bigint"), F.lit(segment_turns)),
        )
        .withColumns(
            {
                "place": F.row_number().over(turn_window),
                "n_parts": F.array_size("parts"),
            }
        )
        .select(
            *keys,
            "place",
            "role",
            "n_parts",
            F.posexplode_outer("parts").alias("part_no", "part"),
        )
        .withColumn("n_tokens", token_counter.visit(F.col("part")).cast("bigint"))
        .withColumn("number", F.count("n_tokens").over(running_window))
        .withColumn("body", _PartFormatter(F.col("number")).visit(F.col("part")))
    )

    header = F.concat(F.lit(TURN_START), F.url_encode("role"))
    prefix = F.when(F.col("part_no") > 0, "").otherwise(header)
    suffix = F.when(F.col("part_no") < F.col("n_parts") - 1, "").otherwise(TURN_END)
    parts_with_offsets = (
        parts.withColumn("written", F.concat(prefix, F.lit("\n"), "body", suffix))
        .withColumn(
            "end", F.sum(F.length("written")).over(running_window) - F.length(suffix)
        )
        .withColumn("start", F.col("end") - F.length("body"))
    )

    is_text = F.col("n_tokens").isNull()
    attachment = F.struct("number", "part.type", "part.uri", "start", "end", "n_tokens")
    return parts_with_offsets.groupBy(keys).agg(
        F.array_join(
            _collect_sorted(F.struct("start", "written"))["written"], ""
        ).alias("text"),
        _collect_sorted(
            F.when(is_text & (F.col("role") == loss_role), F.struct("start", "end"))
        ).alias("loss_spans"),
        _collect_sorted(F.when(~is_text, attachment)).alias("attachments"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped turns (``role``, ``content``)."""
    turns = F.regexp_extract_all(
        text, F.lit(f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}")
    )

    def parse_turn(turn: Column) -> Column:
        role = F.url_decode(F.substring_index(turn, "\n", 1))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.instr(turn, "\n") + 1)).alias("content"),
        )

    return F.transform(turns, parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and compute per-conversation counts and SHA-256 digests to audit an export.

    ``turns_sha256`` covers role and content, each followed by a line feed; ``loss_sha256`` covers
    the text in the loss spans. Partial SHA-256 digests cannot be merged, so unlike formatting, this
    requires each conversation to fit in a single task.
    """
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["content"], F.lit("\n")),
    )
    parsed_segment = F.struct(
        F.col("segment").isNull().alias("is_last"),
        "segment",
        F.array_join(transcript, "").alias("transcript"),
        F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "loss"
        ),
    )
    conversations = (
        segments.withColumn("turns", parse_turns(F.col("text")))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            _collect_sorted(parsed_segment).alias("read"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    loss_text = F.array_join("read.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("read.transcript", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _count_units(size: Column, unit_size: int) -> Column:
    return F.greatest(F.ceil(size / unit_size), F.lit(1))


def _collect_sorted(values: Column) -> Column:
    return F.sort_array(F.collect_list(values))
