"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Inputs may contain duplicates, nulls and extra columns; empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common.frames import bloom_join, unique_column_name
from skyledger.llm.dedup.groups import drop_near_duplicates
from skyledger.llm.jobs import corpus_job
from skyledger.llm.language import train_identifier
from skyledger.llm.privacy.secret_ledger import SecretLedger
from skyledger.llm.quality.perplexity import (
    classify_by_perplexity,
    document_key,
    filter_trusted_documents,
)
from skyledger.llm.queries import BYTE_BPE_FILE
from skyledger.llm.tables import read_corpus_table
from skyledger.llm.tokens.byte_bpe import ByteBpe
from skyledger.llm.tokens.packing import split_into_pieces, pack_pieces
from skyledger.llm.tokens.stretches import resolve_vocabulary_path
from skyledger.sinks.scratch import materialize, new_scratch_path

MIN_LANGUAGE_SCORE = 0.9


@corpus_job
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping low-confidence rows and texts that are null or lack letters."""
    prediction_col = unique_column_name(docs, "prediction")
    predicted = docs.withColumn(prediction_col, train_identifier(docs).predict("text"))
    confident = predicted.filter(F.col(prediction_col)["score"] >= MIN_LANGUAGE_SCORE)
    return confident.withColumn("lang", F.col(prediction_col)["lang_pred"]).drop(
        prediction_col
    )


@corpus_job
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a per-language model trained on documents labelled good."""
    classified = classify_by_perplexity(
        docs, filter_trusted_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    key_col = unique_column_name(docs, "key")
    rejected = materialize(
        classified.filter(~F.col("kept")).select(F.col("key").alias(key_col))
    )
    return bloom_join(
        docs.withColumn(key_col, document_key()), rejected, [key_col], "left_anti"
    ).drop(key_col)


@corpus_job
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


@corpus_job
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute ``n_chars`` from the redacted text."""
    redacted = SecretLedger(spark, new_scratch_path(spark, "ledger")).redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


@corpus_job
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece, with its ``token_ids``, a position in a packed sequence."""
    pieces = split_into_pieces(
        docs, ByteBpe.from_file(resolve_vocabulary_path(BYTE_BPE_FILE))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")))


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", drop_low_quality),
    ("near_dedup", drop_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
