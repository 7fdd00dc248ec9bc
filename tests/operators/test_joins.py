import random

import pytest
from pyspark.sql import functions as F

from skyledger.operators import skew
from skyledger.operators.joins import (
    fits_broadcast,
    profile_join_keys,
    join_on_key,
    materialize_unless_small,
)
from skyledger.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    KeyStats,
    KeyedRows,
    take_census,
)
from skyledger.sinks.scratch import materialize
from skyledger.sources.tables import literal_table
from tests.support.compare import (
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
)
from tests.support.settings import settings

LEFT = (
    [("both", n % 7) for n in range(90)]
    + [("left", 0)] * 60
    + [("right", 1), ("lonely", 1), ("", 1), (None, 1)]
)
RIGHT = (
    [("both", n) for n in range(40)]
    + [("right", 0)] * 40
    + [("left", 5), ("other", 1), ("", 2), (None, 2)]
)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = literal_table(spark, LEFT, "key string, a int")
    right = literal_table(spark, RIGHT, "key string, b int")
    salted_df = join_on_key(left, right, "key", how)
    unsalted_df = left.join(right, "key", how)
    assert "_left_salt" in get_physical_plan(salted_df)
    assert ("_right_salt" in get_physical_plan(salted_df)) == (how == "inner")
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(salted_df, unsalted_df.collect())


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("rows", [LEFT, LEFT[-4:]], ids=["hot keys", "no hot key"])
def test_hash_join_avoids_sorting(spark, rows):
    left = materialize(literal_table(spark, rows, "key string, a int"))
    right = literal_table(spark, RIGHT, "key string, b int")
    joined_df = join_on_key(left, right, "key", "left", hash_right=True)
    assert "Sort" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left.join(right, "key", "left").collect())


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "equal rows"])
@pytest.mark.parametrize("n_splits", [1, 40])
def test_hot_key_is_distributed_across_partitions(spark, payload, n_splits):
    left = spark.range(30_000, numPartitions=n_splits).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", f"{payload} AS a"
    )
    right = spark.range(30_000).selectExpr("id AS key")
    with settings(
        spark, {"spark.sql.shuffle.partitions": "16", HOT_KEY_ROWS_SETTING: "1000"}
    ):
        assert max_partition_fraction(left.join(right, "key")) > 1 / 3
        assert max_partition_fraction(join_on_key(left, right, "key")) < 1 / 6


@pytest.mark.usefixtures("as_if_huge")
def test_task_retry_assigns_same_partitions_regardless_of_row_order(spark):
    right = literal_table(spark, [("both",), ("left",)], "key string")
    # A retry reruns only the task; the key statistics used for planning are not recomputed.
    key_stats = [
        profile_join_keys(side, ["key"])
        for side in (literal_table(spark, LEFT, "key string, a int"), right)
    ]

    def get_partition_assignments(rows):
        left = literal_table(spark, rows, "key string, a int").coalesce(1)
        return (
            join_on_key(left, right, "key", censuses=key_stats)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )

    assert_same_rows(
        get_partition_assignments(LEFT),
        get_partition_assignments(random.Random(1).sample(LEFT, len(LEFT))),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_high_fanout_key_is_distributed_across_partitions(spark):
    left, right = (
        spark.range(50_000).selectExpr("IF(id < 2000, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": "16", HOT_KEY_ROWS_SETTING: "10000"}
    ):
        joined_df = join_on_key(left, right, "key")
        assert joined_df.count() == 2000 * 2000 + 48_000
        assert max_partition_fraction(joined_df) < 1 / 6


@pytest.mark.parametrize("small_side", ["left", "right"])
def test_high_fanout_key_is_distributed_in_broadcast_join(spark, small_side):
    large_df = spark.range(2_000_000, numPartitions=8).selectExpr(
        "IF(id < 4000, 0, id) AS key", "id AS a"
    )
    small_df = spark.range(1001).selectExpr("IF(id < 1000, 0, 5000L) AS key", "id AS b")
    joined_df = join_on_key(
        *((small_df, large_df) if small_side == "left" else (large_df, small_df)), "key"
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert joined_df.count() == 4000 * 1000 + 1
    assert max_partition_fraction(joined_df) < 1 / 6


@pytest.mark.usefixtures("as_if_huge")
def test_file_backed_inputs_are_not_sorted_before_shuffle(spark):
    left = materialize(literal_table(spark, LEFT, "key string, a int"))
    right = materialize(literal_table(spark, RIGHT, "key string, b int"))
    plan = get_physical_plan(join_on_key(left, right, "key"))
    assert "_left_salt" in plan and plan.count("Sort [") == plan.count("Sort [key") == 2


@pytest.mark.parametrize(("limit", "n_hot"), [(50_000, 1), (500_000, 0)])
def test_key_near_threshold_is_hot_if_larger_than_average_partition(
    spark, limit, n_hot
):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(limit)}):
        assert len(KeyedRows.of(df, "key").hot_keys) == n_hot


def test_key_stats_count_all_rows_and_list_only_large_keys(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    key_stats = take_census(df, ["key"], least_rows=3000)
    assert key_stats.n_rows == 300_000
    assert list(key_stats.large_keys.values()) == [pytest.approx(100_000, rel=0.2)]
    assert take_census(df.limit(0), ["key"], least_rows=3000) == KeyStats(0, {})


def test_key_stats_sum_weights_overall_and_per_subset(spark):
    rows = [
        ("a", 4000, True),
        ("a", 1, False),
        ("b", 2000, True),
        ("b", 2000, False),
        ("c", 5, None),
    ]
    counts_df = literal_table(spark, rows, "key string, n bigint, marked boolean")
    key_stats = take_census(
        counts_df, ["key"], least_rows=3000, weight="n", parts=["marked"]
    )
    hash_a, hash_b = spark.sql("SELECT xxhash64('a'), xxhash64('b')").first()
    assert key_stats == KeyStats(
        8006, {hash_a: 4001, hash_b: 4000}, {"marked": KeyStats(6000, {hash_a: 4000})}
    )
    assert take_census(counts_df.limit(0), ["key"], 3000, "n", ["marked"]) == KeyStats(
        0, {}, {"marked": KeyStats(0, {})}
    )


def test_broadcasts_only_inputs_within_threshold(spark):
    small_df = spark.range(10)
    large_df = spark.range(3_000_000)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_on_key(large_df, small_df, "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        join_on_key(large_df, large_df, "id")
    )


def test_materializing_filtered_input_corrects_size_estimate(spark):
    filtered_df = spark.range(3_000_000).filter("id % 100000 = 0")
    assert not fits_broadcast(filtered_df) and fits_broadcast(
        materialize_unless_small(filtered_df)
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        join_on_key(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_rejects_unsupported_join_types(spark):
    with pytest.raises(ValueError):
        join_on_key(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("listed", "ordinary_keys"), [(10, {"right", "lonely", "", None}), (2, set())]
)
def test_hot_keys_use_skew_path_even_above_max_listed_keys(
    spark, monkeypatch, listed, ordinary_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed)
    routed_df = KeyedRows.of(
        literal_table(spark, LEFT, "key string, a int"), "key"
    ).per_key(
        lambda df: df.withColumn("hot", F.lit(False)),
        lambda df: df.withColumn("hot", F.lit(True)),
    )
    assert_same_rows(routed_df, [(key, a, key not in ordinary_keys) for key, a in LEFT])
