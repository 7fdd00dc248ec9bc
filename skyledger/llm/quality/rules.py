"""Interpretable quality rules learned from labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.common.frames import bounded_sample
from skyledger.llm.quality.decision_list import DecisionList
from skyledger.llm.quality.statistics import text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Length-normalized features, as (numerator, denominator) column pairs.
_RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def document_statistics(documents: DataFrame) -> DataFrame:
    """Return the ID and ``text_statistics`` of each (``doc_id``, ``text``) row, preserving duplicates."""
    return documents.select("doc_id", text_statistics("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn a decision list from at most ``max_examples`` documents with labels (``doc_id``, ``quality``).

    Quality 0 means bad. Null labels are ignored, and a document with several labels takes the lowest.
    If there are no labels, the decision list keeps every document.
    """
    worst_labels = (
        labels.groupBy("doc_id")
        .agg((F.min("quality").cast("int") > 0).alias("is_good"))
        .dropna()
    )
    features = _features()
    examples = (
        statistics.join(worst_labels, "doc_id")
        .withColumns(features)
        .select("doc_id", "is_good", *features)
    )
    sample = bounded_sample(examples, max_examples).to_pandas()
    return DecisionList.learn(
        sample[list(features)], sample["is_good"].to_numpy(np.bool)
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add or overwrite the columns ``base_failed``, ``kept`` and ``rule`` (the matching learned rule).

    A document fails regardless of the learned rules if it has fewer than 20 words (including null
    or empty text) or if over 30 percent of its words are in repeated windows.
    """
    features = _features()
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    return statistics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.verdict(features),
            "rule": rules.reason(features),
        }
    )


def _features() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return ratios | {"n_words": F.col("n_words")}
