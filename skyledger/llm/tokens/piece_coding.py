"""Shuffle-free SentencePiece encoding and decoding of a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import sizes_to_bounds, list_array, struct_array
from skyledger.llm.common.texts import block_slices, sanitize_text
from skyledger.llm.tokens.piece_model import PieceModel
from skyledger.llm.tokens.stretches import SEGMENT_BLOCK_BYTES
from skyledger.llm.tokens.transducer import PieceTransducer

_DECODE_BATCH_SIZE = 256


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each (``doc_id``, ``text``) row in full, returning ``doc_id``, ``token_ids`` and ``round_trips``.

    ``round_trips`` is true if decoding reproduces the text, which holds unless normalisation changed it,
    for example by replacing U+2581 with a space. Null text is treated as empty and yields no ids. Rows
    are not deduplicated, and other columns are ignored. Ties between shortest paths are broken by the
    longest final piece.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = PieceTransducer(model)
        for texts in batches:
            for block in block_slices(texts, SEGMENT_BLOCK_BYTES):
                encoded = transducer.encode(texts[block])
                round_trips = pc.equal(transducer.decode(*encoded), texts[block])
                yield struct_array(
                    token_ids=list_array(*encoded), round_trips=round_trips
                )

    encode_udf = F.arrow_udf(
        encode, "token_ids array<int>, round_trips boolean"
    ).asNondeterministic()
    return documents.select(
        "doc_id", encode_udf(sanitize_text("text")).alias("coded")
    ).select("doc_id", "coded.*")


def decode_tokens(token_ids: Column, model: PieceModel) -> Column:
    """Decode token id arrays to text. Null arrays are treated as empty; null, control and unknown ids are skipped."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = PieceTransducer(model)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                block = batch[start : start + _DECODE_BATCH_SIZE]
                sizes = np.asarray(block.value_lengths().fill_null(0))
                yield transducer.decode(
                    block.flatten().fill_null(-1).to_numpy(), sizes_to_bounds(sizes)
                )

    return F.arrow_udf(decode, "string")(token_ids.try_cast("array<int>"))
