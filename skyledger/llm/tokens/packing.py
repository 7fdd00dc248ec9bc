"""Packing tokenised documents into training sequences, splitting only those that exceed the sequence length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import (
    sizes_to_bounds,
    list_array,
    bounds_to_row_indices,
    struct_array,
)
from skyledger.llm.common.texts import binary_array, map_texts
from skyledger.llm.tokens.best_two_fit import best_two_fit
from skyledger.llm.tokens.byte_bpe import ByteBpe
from skyledger.llm.tokens.stretches import SEGMENT_BLOCK_BYTES
from skyledger.sinks.scratch import materialize
from skyledger.sources.tables import literal_table

SEQUENCE_TOKENS = 1024
END_ID = 2

_PIECES_TYPE = "array<struct<piece:int,start:bigint,length:bigint,token_ids:binary>>"
# Salt the row numbering window to avoid skew, since most pieces may have the same length.
_SALT_BUCKETS = 4096


def split_into_pieces(
    documents: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each (``doc_id``, ``text``) row, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian uint32). Only a document's first piece can be shorter than ``capacity``.
    Null or empty text yields only ``end_id``. Rows are not deduplicated, and other columns are ignored.
    """

    def encode_and_split(texts: pa.Array) -> pa.ListArray:
        ids, bounds = tokenizer.encode(texts)
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        n_tokens = np.diff(bounds) + 1
        n_full = (n_tokens - 1) // capacity
        first_length = (n_tokens - 1) % capacity + 1
        piece_bounds = sizes_to_bounds(n_full + 1)
        doc_idx = bounds_to_row_indices(piece_bounds)
        piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
        length = np.where(piece_idx == 0, first_length[doc_idx], capacity)
        pieces = struct_array(
            piece=piece_idx.astype(np.int32),
            start=first_length[doc_idx] + piece_idx * capacity - length,
            length=length,
            token_ids=binary_array(
                ids.view(np.uint8), 4 * sizes_to_bounds(length)
            ).cast(pa.binary()),
        )
        return list_array(pieces, piece_bounds)

    pieces = map_texts("text", encode_and_split, _PIECES_TYPE, SEGMENT_BLOCK_BYTES)
    return documents.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack rows by ``length`` using best-two-fit, assigning ``sequence_id`` (0-based) and ``offset``.

    Packing is global, but only the length histogram is collected to the driver. The resulting plan maps
    the n-th piece of each length to a position, and executors number the pieces. Equal-length pieces are
    ordered by row hash, so the result is deterministic regardless of partitioning or retries.
    """
    pieces = pieces.drop("sequence_id", "offset")
    salted = materialize(
        pieces.select(F.struct("*").alias("row"), F.col("length").cast("bigint"))
        .withColumn("draw", F.xxhash64("row"))
        .withColumn("salt", F.pmod("draw", _SALT_BUCKETS))
    )
    group_counts = salted.groupBy("length", "salt").count()
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    numbered = (
        salted.withColumn(
            "in_group",
            F.row_number().over(Window.partitionBy("length", "salt").orderBy("draw"))
            - 1,
        )
        .join(
            group_counts.select("length", "salt", group_offset.alias("n_before")),
            ["length", "salt"],
        )
        .withColumn("number", F.col("n_before") + F.col("in_group"))
    )
    histogram = dict(salted.groupBy("length").count().take(capacity + 1))
    return (
        numbered.join(
            F.broadcast(_slots(pieces.sparkSession, histogram, capacity)), "length"
        )
        .withColumn("nth", F.col("number") - F.col("first_number"))
        .filter("nth >= 0 AND nth < per_sequence * n_sequences")
        .selectExpr(
            "row.*",
            "first_sequence + nth DIV per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _slots(spark: SparkSession, histogram: dict[int, int], capacity: int) -> DataFrame:
    """Return one plan row per bin pattern and length. Patterns repeat until a length runs low, bounding plan size."""
    slots = []
    n_assigned = dict.fromkeys(histogram, 0)
    first_sequence = 0
    for pattern, n_sequences in best_two_fit(histogram, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    n_assigned[length],
                    per_sequence,
                    n_sequences,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = (
        "length",
        "first_number",
        "per_sequence",
        "n_sequences",
        "first_sequence",
        "first_offset",
    )
    return literal_table(spark, slots, ", ".join(f"{name} bigint" for name in columns))
