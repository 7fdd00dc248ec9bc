"""A skew-aware equi-join that salts hot keys to spread them across tasks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.skew import (
    KeyStats,
    get_hot_key_threshold,
    key_hash,
    sample_rate,
    get_shuffle_partitions,
    split_by_keys,
    take_census,
)
from skyledger.sinks.scratch import materialize
from skyledger.sources.tables import literal_table

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_OPPOSITE_SIDE = {"left": "right", "right": "left"}

# A key is salted if it fills this many buckets; detecting smaller keys would need a much larger sample.
_MIN_SALT_BUCKETS = 8
# Salt grid cells are hash-partitioned, so the load is balanced only if there are several per task.
_CELLS_PER_TASK = 8
# With fewer broadcast-side matches per key than this, a task's output stays proportional to its input.
_MIN_FAN_OUT = 8
# Plans containing only these nodes give a retried task the same rows in the same order.
_ORDER_PRESERVING_NODES = frozenset(
    {"LogicalRelation", "Range", "Project", "Filter", "Generate", "Union"}
)


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    censuses: Sequence[KeyStats] | None = None,
    hash_right: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` without sending all rows of a hot key to one task.

    If one side is within the broadcast threshold, only the other side's rows with high fan-out keys
    are shuffled, evenly across all tasks. Otherwise the rows of each hot key are salted into buckets,
    and only their matching rows are replicated to each bucket. A key that is hot on both sides of an
    inner join becomes a grid with one cell per pair of buckets. For the other join types, the right
    side should have few rows per key.

    Adaptive query execution (AQE) is not enough: it measures skew in bytes rather than output rows, and
    it does not split a join that follows an aggregation on the same key. Hot key detection costs an extra
    scan, so materialize expensive inputs, or pass both sides' ``profile_join_keys`` results as ``censuses``.

    With ``hash_right``, a shuffled join builds a hash table per right-side partition instead of sorting.
    The hash table cannot spill, so those partitions must be known to be small.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, got {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    left_types, right_types = (
        [dict(side.dtypes)[key] for key in keys] for side in (left, right)
    )
    if left_types != right_types:
        raise ValueError(
            f"keys must have the same types to hash alike, got {left_types} and {right_types}"
        )
    if fits_broadcast(right):
        return (
            _repartition_high_fan_out(left, right, keys) if how == "inner" else left
        ).join(F.broadcast(right), keys, how)
    if how == "inner" and fits_broadcast(left):
        return F.broadcast(left).join(
            _repartition_high_fan_out(right, left, keys), keys
        )

    spark = left.sparkSession
    sides = {"left": left, "right": right}
    saltable_sides = list(sides) if how == "inner" else ["left"]
    censuses = censuses or [
        profile_join_keys(sides[side], keys) for side in saltable_sides
    ]
    hot_keys = {
        side: stats.large_keys
        for side, stats in zip(saltable_sides, censuses)
        if stats.large_keys
    }

    salt_counts = {
        side: _compute_salt_counts(
            spark, hot_keys[side], hot_keys.get(_OPPOSITE_SIDE[side], {})
        )
        for side in hot_keys
    }
    salt_cols = {side: f"_{side}_salt" for side in hot_keys}
    for side, salt_col in salt_cols.items():
        sides[side] = _salt_hot_keys(sides[side], keys, salt_counts[side], salt_col)
    for side, salt_col in salt_cols.items():
        sides[_OPPOSITE_SIDE[side]] = _replicate_for_salts(
            sides[_OPPOSITE_SIDE[side]], keys, salt_counts[side], salt_col
        )
    if hash_right:
        sides["right"] = sides["right"].hint("shuffle_hash")
    return (
        sides["left"]
        .join(sides["right"], [*keys, *salt_cols.values()], how)
        .drop(*salt_cols.values())
    )


@dataclass(frozen=True)
class StaticJoinSide:
    """A materialized join side reused across batches. It is profiled, shuffled and sorted at most once."""

    rows: DataFrame
    keys: list[str]

    def join(self, batch: DataFrame) -> DataFrame:
        """Join a batch to the static side. Equivalent to ``join_on_key(batch, rows, keys)``."""
        if fits_broadcast(self.rows) or fits_broadcast(batch):
            return join_on_key(batch, self.rows, self.keys)
        key_stats = [profile_join_keys(batch, self.keys), self._census]
        hot_keys = {key for stats in key_stats for key in stats.large_keys}
        if not hot_keys:
            return batch.join(self._dealt, self.keys)
        (regular_df, hot_df), (_, static_hot_df) = (
            split_by_keys(side, self.keys, hot_keys) for side in (batch, self.rows)
        )
        salted_df = join_on_key(hot_df, static_hot_df, self.keys, censuses=key_stats)
        return regular_df.join(self._dealt, self.keys).unionByName(salted_df)

    @cached_property
    def _census(self) -> KeyStats:
        return profile_join_keys(self.rows, self.keys)

    @cached_property
    def _dealt(self) -> DataFrame:
        """The rows partitioned and sorted for a sort-merge join. Lost partitions are recomputed from ``rows``."""
        partitioned_df = self.rows.repartition(
            get_shuffle_partitions(self.rows.sparkSession), *self.keys
        ).sortWithinPartitions(self.keys)
        partitioned_df.persist(StorageLevel.DISK_ONLY).count()
        return partitioned_df


def profile_join_keys(
    rows: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    parts: Sequence[str] = (),
) -> KeyStats:
    """Compute key statistics for a join side. Joins multiply rows, so the hot key threshold is much lower."""
    return take_census(rows, keys, hot_key_threshold(rows.sparkSession), weight, parts)


def hot_key_threshold(spark: SparkSession) -> float:
    """Return the row count on one side at which a join key is considered hot."""
    return _MIN_SALT_BUCKETS * _min_salt_bucket_rows(spark)


def join_sample_rate(spark: SparkSession) -> float:
    """Return the sampling fraction needed to represent a join side in ``profile_join_keys``."""
    return sample_rate(hot_key_threshold(spark))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark will broadcast these rows in a join, by ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize the rows unless they are already known to be small enough to broadcast.

    The planner cannot predict how many rows a filter or aggregation removes. Materializing such a join
    side exposes its actual size, which can avoid a shuffle of the other side.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def ensure_deterministic_order(rows: DataFrame) -> DataFrame:
    """Materialize the rows unless a retried task is guaranteed to read the same rows in the same order."""
    return (
        rows
        if _has_deterministic_order(rows._jdf.queryExecution().optimizedPlan())
        else materialize(rows)
    )


def _repartition_high_fan_out(
    streamed_df: DataFrame, broadcast_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Repartition streamed keys with too much join output for one task. Skip the count if no key fans out."""
    spark = streamed_df.sparkSession
    hashed_key = key_hash(keys).alias("key")
    # Both collected lists contain only broadcast-side keys, so their size is bounded.
    fan_out_counts = (
        broadcast_df.groupBy(hashed_key)
        .count()
        .filter(F.col("count") >= _MIN_FAN_OUT)
        .collect()
    )
    if not fan_out_counts:
        return streamed_df
    match_counts = F.broadcast(
        literal_table(spark, fan_out_counts, "key bigint, n_partners bigint")
    )
    output_counts = (
        streamed_df.select(hashed_key)
        .join(match_counts, "key")
        .groupBy("key")
        .agg(F.sum("n_partners").alias("n"))
    )
    hot_keys = [
        row.key
        for row in output_counts.filter(
            F.col("n") > get_hot_key_threshold(spark)
        ).collect()
    ]
    if not hot_keys:
        return streamed_df
    regular_df, hot_df = split_by_keys(streamed_df, keys, hot_keys)
    return regular_df.unionByName(hot_df.repartition(get_shuffle_partitions(spark)))


def _min_salt_bucket_rows(spark: SparkSession) -> float:
    """Return the bucket size at which joining two buckets reaches a task's row limit for one key."""
    return math.sqrt(get_hot_key_threshold(spark))


def _compute_salt_counts(
    spark: SparkSession,
    own_rows: Mapping[int, float],
    partner_rows: Mapping[int, float],
) -> DataFrame:
    """Compute the salt bucket count per hot key. The number of hot keys is bounded, so this is safe to broadcast.

    More grid cells than needed to occupy all tasks would only add replication, and square cells minimise it.
    """
    min_bucket_rows = _min_salt_bucket_rows(spark)
    max_cells = _CELLS_PER_TASK * get_shuffle_partitions(spark)

    def count_buckets(n_rows: float, n_matches: float) -> int:
        return math.ceil(
            min(
                n_rows / min_bucket_rows,
                math.sqrt(max_cells * n_rows / n_matches),
                max_cells,
            )
        )

    salt_counts = [
        (key, count_buckets(n_rows, partner_rows.get(key, 1)))
        for key, n_rows in own_rows.items()
    ]
    return F.broadcast(
        literal_table(spark, salt_counts, "_key_hash bigint, _n_pieces int")
    )


def _with_salt_counts(
    rows: DataFrame, keys: list[str], salt_counts: DataFrame
) -> DataFrame:
    """Add the salt bucket count ``_n_pieces``, which is null unless the key is hot."""
    return rows.join(salt_counts, key_hash(keys) == F.col("_key_hash"), "left")


def _salt_hot_keys(
    rows: DataFrame, keys: list[str], salt_counts: DataFrame, salt_col: str
) -> DataFrame:
    """Assign salts to hot key rows round-robin, which also spreads large groups of duplicate rows.

    A task retried after executor loss must assign the same salts, or rows would be lost or duplicated.
    Rows read directly from files have a deterministic order; otherwise hot key rows are sorted first.
    """
    n_buckets = F.col("_n_pieces")
    annotated_df = _with_salt_counts(rows, keys, salt_counts)
    if not _has_deterministic_order(rows._jdf.queryExecution().optimizedPlan()):
        hot_df = annotated_df.filter(n_buckets.isNotNull()).sortWithinPartitions(
            F.xxhash64(*rows.columns)
        )
        annotated_df = annotated_df.filter(n_buckets.isNull()).unionByName(hot_df)
    round_robin_index = F.hash(F.spark_partition_id()) + F.monotonically_increasing_id()
    return annotated_df.select(
        *rows.columns,
        F.coalesce(F.pmod(round_robin_index, n_buckets), F.lit(0))
        .cast("int")
        .alias(salt_col),
    )


def _has_deterministic_order(plan: JavaObject) -> bool:
    children = plan.children()
    return plan.nodeName() in _ORDER_PRESERVING_NODES and all(
        map(_has_deterministic_order, map(children.apply, range(children.size())))
    )


def _replicate_for_salts(
    rows: DataFrame, keys: list[str], salt_counts: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate the rows that match a hot key once per salt bucket."""
    all_salts = F.sequence(F.lit(0), F.coalesce("_n_pieces", F.lit(1)) - 1)
    return _with_salt_counts(rows, keys, salt_counts).select(
        *rows.columns, F.explode(all_salts).alias(salt_col)
    )
