"""Count integer keys, such as n-grams, per language across a corpus."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import run_bounds
from skyledger.llm.common.texts import block_slices
from skyledger.sinks.scratch import materialize

LANGUAGE_BITS = 10
MAX_LANGUAGES = 1 << LANGUAGE_BITS
UNDETERMINED = "und"

_MAX_PENDING_KEYS = 1 << 19

KeyCounts = tuple[np.ndarray, np.ndarray]
KeyExtractor = Callable[[pa.Array, np.ndarray], np.ndarray]


def collect_languages(documents: DataFrame) -> list[str]:
    """Collect the sorted distinct values of ``lang``, which must not be null."""
    languages = sorted(
        row.lang for row in documents.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return languages


def language_index(languages: Sequence[str]) -> Column:
    """Return a ``language`` column with the index of ``lang`` in ``languages``, or -1 if it is missing."""
    known_languages = F.array(*map(F.lit, languages)).cast("array<string>")
    return (F.array_position(known_languages, F.col("lang")) - 1).alias("language")


def merge_counts(
    partial_counts: Iterable[KeyCounts], emit_from: float = np.inf
) -> Iterator[KeyCounts]:
    """Merge (keys, counts) pairs into totals sorted by key, flushing when a merge reaches ``emit_from`` keys."""
    buffer, n_pending = [], 0
    for key_counts in partial_counts:
        buffer.append(key_counts)
        n_pending += len(key_counts[0])
        if n_pending >= _MAX_PENDING_KEYS:
            buffer, n_pending = [_sum_counts(buffer)], 0
            if len(buffer[0][0]) >= emit_from:
                yield buffer.pop()
    if buffer:
        yield _sum_counts(buffer)


def count_partition_keys(
    batches: Iterable[pa.RecordBatch], extract_keys: KeyExtractor
) -> Iterator[KeyCounts]:
    """Count the keys in a partition of (``text``, ``language``) rows using bounded memory."""
    block_counts = (
        np.unique(
            extract_keys(batch["text"][block], batch["language"][block].to_numpy()),
            return_counts=True,
        )
        for batch in batches
        for block in block_slices(batch["text"])
    )
    return merge_counts(block_counts, emit_from=_MAX_PENDING_KEYS)


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the count ``n`` of each ``key`` in (``text``, ``language``) rows, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in count_partition_keys(batches, extract_keys):
            yield pa.record_batch({"key": keys, "n": counts})

    return (
        texts.mapInArrow(count_partition, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def keep_most_frequent(counts: DataFrame, max_per_language: int) -> DataFrame:
    """Keep up to ``max_per_language`` rows with the highest ``n`` per ``language``. Ties are kept or dropped together.

    The threshold comes from a histogram of the counts, which avoids ranking a whole language in one task.
    """
    counts = materialize(counts)
    descending_window = Window.partitionBy("language").orderBy(F.desc("n"))
    thresholds = (
        counts.groupBy("language", "n")
        .count()
        .withColumn("n_kept", F.sum("count").over(descending_window))
        .filter(F.col("n_kept") <= max_per_language)
        .groupBy("language")
        .agg(F.min("n").alias("least"))
    )
    # Safe to broadcast: one threshold per language, so at most MAX_LANGUAGES rows.
    return (
        counts.join(F.broadcast(thresholds), "language")
        .filter(F.col("n") >= F.col("least"))
        .drop("least")
    )


def _sum_counts(partial_counts: Sequence[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    run_starts = run_bounds(keys)[:-1]
    return keys[run_starts], np.add.reduceat(counts, run_starts)
