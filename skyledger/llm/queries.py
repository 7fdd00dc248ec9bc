"""Jobs that run each corpus operator on a full table in ``data_dir`` with production parameters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.dedup.groups import find_near_duplicate_groups
from skyledger.llm.jobs import corpus_job
from skyledger.llm.language import train_identifier
from skyledger.llm.privacy.personal_data import (
    label_by_patterns,
    detect_pii,
    train_tagger,
)
from skyledger.llm.privacy.personal_rules import PII_KINDS
from skyledger.llm.privacy.secret_ledger import SecretLedger
from skyledger.llm.privacy.secret_rules import BASE_SECRET_RULES, REPORT_SECRET_RULES
from skyledger.llm.privacy.spans import format_spans, filter_spans_by_kind
from skyledger.llm.quality.perplexity import (
    classify_by_perplexity,
    filter_trusted_documents,
)
from skyledger.llm.quality.rules import (
    apply_quality_rules,
    document_statistics,
    learn_quality_rules,
)
from skyledger.llm.search.index import MultiprobeIndex
from skyledger.llm.tables import read_corpus_table
from skyledger.llm.tokens.byte_bpe import ByteBpe
from skyledger.llm.tokens.packing import split_into_pieces, pack_pieces
from skyledger.llm.tokens.piece_coding import encode_documents
from skyledger.llm.tokens.piece_model import read_piece_model
from skyledger.llm.tokens.stretches import resolve_vocabulary_path
from skyledger.sinks.scratch import materialize, new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


@corpus_job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of documents are ``held_out`` of training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = train_identifier(documents.filter(~is_held_out)).predict("text")
    predicted = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


@corpus_job
def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document using fixed base rules and a decision list learned from the labels."""
    statistics = materialize(
        document_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    rules = learn_quality_rules(
        statistics, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


@corpus_job
def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report the secrets in each document. If a ``ledger`` directory is given, skip content it has already scanned."""
    documents = read_corpus_table(spark, data_dir, "documents")
    findings = SecretLedger(
        spark, ledger or new_scratch_path(spark, "ledger"), REPORT_SECRET_RULES
    ).scan(documents)
    kinds = [rule.kind for rule in BASE_SECRET_RULES]
    return _build_span_report(
        findings, kinds, filter_spans_by_kind(F.col("spans"), *kinds)
    )


@corpus_job
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share three quarters of their 5-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


@corpus_job
def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, using patterns and a tagger trained on the pattern matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tagger = train_tagger(label_by_patterns(documents))
    findings = documents.select("doc_id", detect_pii("text", tagger).alias("spans"))
    return _build_span_report(
        findings, PII_KINDS, F.filter("spans", lambda span: span["by_pattern"])
    )


@corpus_job
def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences, returning one row per piece with a checksum of its token IDs."""
    tokenizer = ByteBpe.from_file(resolve_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir))
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


@corpus_job
def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by its perplexity under a model trained on documents labelled good in its language."""
    documents = read_corpus_table(spark, data_dir, "documents")
    trusted = filter_trusted_documents(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return classify_by_perplexity(documents, trusted).drop("key")


@corpus_job
def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """For each embedding whose ID is a multiple of ``query_every``, find the top ``k`` others by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return MultiprobeIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_every == 0), k
    )


@corpus_job
def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the SentencePiece model and check that it round-trips through decoding."""
    model = read_piece_model(resolve_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = encode_documents(read_corpus_table(spark, data_dir, "documents"), model)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        "round_trips",
    )


def _build_span_report(
    findings: DataFrame, kinds: Sequence[str], base_spans: Column
) -> DataFrame:
    """Return per-kind counts and a digest of ``base_spans`` for each document, plus all its ``spans`` as text."""
    count_columns = [
        F.size(filter_spans_by_kind(base_spans, kind)).cast("bigint").alias(f"n_{kind}")
        for kind in kinds
    ]
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *count_columns, digest, format_spans(F.col("spans")).alias("spans")
    )
