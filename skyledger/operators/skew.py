"""Data skew detection: find the hot keys that have too many rows for one task.

Hot keys are detected from a sample. The sample only affects how work is partitioned, never the
results.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sinks.scratch import materialize

log = logging.getLogger(__name__)

HOT_KEY_ROWS_SETTING = "spark.skyledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000

# Hot keys are stored as 64-bit hashes with a count, so the list stays under 2 MB regardless of key size.
MAX_LISTED_KEYS = 100_000

# A key larger than an average partition is hot even below the threshold, down to this fraction of the threshold.
_MIN_SHARE_OF_LIMIT = 0.1

# Expected number of sampled rows for the smallest key that ``take_census`` reports. A key three
# times that size is then missed with a probability below 1e-12.
_MIN_SAMPLED_ROWS = 30
_SAMPLE_SEED = 1

Transform = Callable[[DataFrame], DataFrame]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task should process for a single key."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash that identifies a hot key. A collision only causes an extra key to be treated as hot."""
    return F.xxhash64(*keys)


def split_by_keys(
    rows: DataFrame, keys: Sequence[str], key_hashes: Collection[int]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into (unmatched, matched) by whether their ``key_hash`` is in the non-empty ``key_hashes``."""
    hashed = rows.withColumn("_key_hash", key_hash(keys))
    is_matched = F.expr(f"_key_hash IN ({', '.join(map(str, sorted(key_hashes)))})")
    return hashed.filter(~is_matched).drop("_key_hash"), hashed.filter(is_matched).drop(
        "_key_hash"
    )


@dataclass(frozen=True)
class KeyStats:
    """The total row count and the estimated row counts of the largest keys, indexed by ``key_hash``."""

    n_rows: int
    large_keys: dict[int, float]
    parts: dict[str, Self] = field(default_factory=dict)


def sample_rate(least_rows: float) -> float:
    """Return the sampling fraction needed to detect keys with at least ``least_rows`` rows."""
    return min(1.0, _MIN_SAMPLED_ROWS / least_rows)


def take_census(
    rows: DataFrame,
    keys: Sequence[str],
    least_rows: float,
    weight: str | None = None,
    parts: Sequence[str] = (),
) -> KeyStats:
    """Count the rows exactly and find the keys with about ``least_rows`` rows or more, in one scan.

    Only sampled rows keep their key. The rest are counted under a null key, which keeps the shuffle small.

    Pre-aggregated or sampled input can replace a large table if its ``weight`` column gives the number
    of rows that each row represents. Weighted input is not sampled again. The same scan also computes
    separate statistics for the rows flagged by each boolean column in ``parts``.
    """
    rate, n_rows = (
        (1.0, F.col(weight)) if weight else (sample_rate(least_rows), F.lit(1))
    )
    sampled_key = F.when(F.rand(_SAMPLE_SEED) < rate, key_hash(keys))
    part_weights = [
        F.when(F.col(part), n_rows).otherwise(0).alias(part) for part in parts
    ]
    sums = [F.sum(name).alias(name) for name in ("n_rows", *parts)]
    large_key = F.when(F.col("n_rows") >= rate * least_rows, F.col("key"))
    # Besides the large keys, the rollup has two null-key rows: the subtotal of all other rows and the grand total.
    counts = (
        rows.select(sampled_key.alias("key"), n_rows.alias("n_rows"), *part_weights)
        .groupBy("key")
        .agg(*sums)
        .rollup(large_key.alias("large_key"))
        .agg(*sums)
        .orderBy(F.desc("n_rows"))
        .take(MAX_LISTED_KEYS + 2)
    )
    key_counts = [row for row in counts if row.large_key is not None]
    if len(key_counts) >= MAX_LISTED_KEYS:
        log.warning(
            "only the %d largest keys of %s are listed as hot; smaller ones are not",
            MAX_LISTED_KEYS,
            keys,
        )

    def build_stats(name: str) -> KeyStats:
        large_keys = {
            row.large_key: row[name] / rate
            for row in key_counts
            if row[name] >= rate * least_rows
        }
        return KeyStats(round(counts[0][name]) if counts else 0, large_keys)

    return replace(
        build_stats("n_rows"), parts={part: build_stats(part) for part in parts}
    )


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame to process per ``key``, together with the hashes of its hot keys."""

    rows: DataFrame
    key: str
    hot_keys: frozenset[int]

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, sample_from: DataFrame | None = None
    ) -> Self:
        """Detect hot keys in ``rows``, or in ``sample_from``, a cheaper DataFrame that includes the same keys."""
        limit = get_hot_key_threshold(rows.sparkSession)
        stats = take_census(
            rows if sample_from is None else sample_from,
            [key],
            _MIN_SHARE_OF_LIMIT * limit,
        )
        threshold = min(limit, stats.n_rows / get_shuffle_partitions(rows.sparkSession))
        return cls(
            rows,
            key,
            frozenset(
                hashed
                for hashed, n_rows in stats.large_keys.items()
                if n_rows >= threshold
            ),
        )

    def values(self, column: str) -> Self:
        """Select the key and ``column``, renamed to ``value``."""
        return replace(
            self, rows=self.rows.select(self.key, F.col(column).alias("value"))
        )

    def per_key(self, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to the hot keys and ``ordinary`` to the rest, and union the results.

        Both transforms must give the same result for any key. ``ordinary`` may collect a key in one task.
        ``hot`` must not; its input is materialized so that it can be scanned several times, and it
        handles all keys if the number of hot keys reaches ``MAX_LISTED_KEYS``.
        """
        if not self.hot_keys:
            return ordinary(self.rows)
        if len(self.hot_keys) >= MAX_LISTED_KEYS:
            return hot(materialize(self.rows))
        ordinary_rows, hot_rows = split_by_keys(self.rows, [self.key], self.hot_keys)
        return ordinary(ordinary_rows).unionByName(hot(materialize(hot_rows)))
