"""A quality classifier that rejects documents with high perplexity under a model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.common.frames import bloom_semi_join, bloom_join
from skyledger.llm.common.texts import sanitize_text
from skyledger.llm.quality.ngram_model import NgramModel, language_or_undetermined
from skyledger.sinks.scratch import materialize, materialize_and_count

# Quantiles are computed from a histogram of log perplexities with this many bins per nat.
_STEPS_PER_NAT = 1000
# Length band b covers token counts in [2^b, 2^(b+1)). The last band has no upper bound.
_MAX_LENGTH_BAND = 20


def document_key() -> Column:
    """Hash (``doc_id``, ``text``, ``lang``) into a 64-bit ``key`` that distinguishes rows sharing an ID."""
    return F.xxhash64(
        "doc_id", language_or_undetermined(), sanitize_text("text")
    ).alias("key")


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents labelled good and never bad or toxic in ``labels`` (``doc_id``, ``quality``, ``toxic``)."""
    worst_labels = labels.groupBy(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id")
    ).agg(
        F.min("quality").cast("int").alias("quality"),
        F.max("toxic").cast("int").alias("toxic"),
    )
    trusted_ids = worst_labels.filter(
        (F.col("quality") > 0) & (F.coalesce("toxic", F.lit(0)) == 0)
    ).select("doc_id")
    return bloom_semi_join(documents, materialize(trusted_ids), ["doc_id"])


@dataclass(frozen=True)
class PerplexityThreshold:
    """The log perplexity threshold: the ``quantile`` of comparable held-out texts plus their interquartile range.

    Comparable texts share the document's language and length band. The nearest bands are pooled until
    there are ``min_texts``. A language with fewer in total falls back to the texts of all languages, each
    normalized by its own language's baseline. Short texts therefore get the margin that trusted ones need.
    """

    quantile: float = 0.95
    min_texts: int = 40


def classify_by_perplexity(
    documents: DataFrame,
    trusted: DataFrame,
    threshold: PerplexityThreshold = PerplexityThreshold(),
    n_folds: int = 8,
) -> DataFrame:
    """Classify each (``doc_id``, ``text``, ``lang``) row using a model trained on ``trusted`` (same columns).

    One in ``n_folds`` trusted texts is held out of training to calibrate the thresholds. The result has
    ``doc_id``, ``key``, ``lang``, ``perplexity``, ``max_perplexity`` and ``kept``.

    A text without words, such as a null one, has no perplexity and is rejected. A language without
    held-out text has no threshold, so its documents are kept by default; a null language is treated as ``und``.
    Thresholds are inclusive. Duplicate rows are preserved, and other columns are ignored.
    """

    def with_document_key(df: DataFrame) -> DataFrame:
        return df.select(
            "doc_id",
            document_key(),
            language_or_undetermined(),
            sanitize_text("text").alias("text"),
        )

    trusted = with_document_key(trusted).drop("doc_id")
    documents = with_document_key(documents)
    # Assign folds by text hash, so duplicates of a held-out text cannot leak into training.
    is_held_out = F.pmod(F.xxhash64("text"), n_folds) == 0
    model = NgramModel.train(trusted.filter(~is_held_out))
    held_out = trusted.filter(is_held_out)
    metadata = materialize(
        documents.withColumn("has_words", F.col("text").rlike(r"\S")).drop("text")
    )
    held_out_keys = materialize(held_out.select("key", "lang").distinct())
    # Trusted texts are usually already among the documents. Add only the missing ones to avoid scoring any twice.
    missing_keys, n_missing = materialize_and_count(
        held_out_keys.join(metadata, "key", "left_anti")
    )
    texts = documents.drop("doc_id")
    if n_missing:
        texts = texts.unionByName(
            materialize(bloom_join(held_out, missing_keys, ["key"], "left_semi"))
        )
    scores = materialize(model.log_perplexities(texts))

    # Small enough to broadcast: at most one row per length band and model language.
    thresholds = F.broadcast(
        _compute_thresholds(held_out_keys.join(scores, "key"), threshold)
    )
    within_threshold = F.coalesce(
        F.col("perplexity") <= F.col("max_perplexity"), F.lit(True)
    )
    return (
        metadata.join(scores.select("*", _length_band()), "key", "left")
        .join(thresholds, ["lang", "band"], "left")
        .withColumn("perplexity", F.exp("log_perplexity"))
        .withColumn("kept", F.col("has_words") & within_threshold)
        .select("doc_id", "key", "lang", "perplexity", "max_perplexity", "kept")
    )


def _length_band() -> Column:
    return F.least(F.length(F.bin("n_tokens")) - 1, F.lit(_MAX_LENGTH_BAND)).alias(
        "band"
    )


def _compute_thresholds(scores: DataFrame, threshold: PerplexityThreshold) -> DataFrame:
    """Compute ``max_perplexity`` per language and band from held-out (``lang``, ``n_tokens``, ``log_perplexity``)."""
    step = F.ceil(F.col("log_perplexity") * _STEPS_PER_NAT).alias("step")
    histogram = materialize(
        scores.groupBy("lang", _length_band(), step).agg(
            F.count("*").alias("n_texts"), F.sum("n_tokens").alias("n_tokens")
        )
    )
    # The null pool is the fallback that contains the texts of all languages.
    baselines = histogram.groupBy("lang").agg(
        F.ceil(F.percentile("step", threshold.quantile, F.col("n_tokens"))).alias(
            "level"
        ),
        F.when(F.sum("n_texts") >= threshold.min_texts, F.col("lang")).alias(
            "own_pool"
        ),
    )
    nearer_bands_window = (
        Window.partitionBy("pool", "target")
        .orderBy("distance")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    target_quantile, lower_quartile, upper_quartile = (
        F.percentile(F.col("step") - F.col("level"), q, F.col("n_texts"))
        for q in (threshold.quantile, 0.25, 0.75)
    )
    margins = (
        histogram.join(F.broadcast(baselines), "lang")
        .withColumn("pool", F.explode(F.array("lang", F.lit(None))))
        .withColumn("target", F.explode(F.sequence(F.lit(1), F.lit(_MAX_LENGTH_BAND))))
        .withColumn("distance", F.abs(F.col("band") - F.col("target")))
        .withColumn(
            "n_nearer", F.coalesce(F.sum("n_texts").over(nearer_bands_window), F.lit(0))
        )
        .filter(F.col("n_nearer") < threshold.min_texts)
        .groupBy("pool", "target")
        .agg((target_quantile + upper_quartile - lower_quartile).alias("allowance"))
    )
    max_perplexity = F.exp((F.col("level") + F.col("allowance")) / _STEPS_PER_NAT)
    return margins.join(
        F.broadcast(baselines), F.col("pool").eqNullSafe(F.col("own_pool"))
    ).select(
        "lang", F.col("target").alias("band"), max_perplexity.alias("max_perplexity")
    )
