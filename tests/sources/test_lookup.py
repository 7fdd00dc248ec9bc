import pytest
from pyspark.sql import functions as F

from skyledger.plans.photometry.incremental import union_join_inputs, get_join_history
from skyledger.sinks.scratch import write_and_read_back
from skyledger.sources.lookup import (
    MAX_LOOKUP_KEYS,
    key_index_options,
    prefilter_by_keys,
)
from skyledger.sources.tables import literal_table
from tests.support.compare import assert_same_rows
from tests.support.settings import settings

EDGE_CASE_KEYS = ["", " 1", "it's", "back\\", "é", "${key}", "\U0001f52d", "\uffee"]


def make_keys_table(spark, keys):
    return literal_table(spark, [(key,) for key in keys], "key string")


def make_delivery(file_path, keys):
    line = F.format_string("%d;1;2", "id").alias("line_text")
    delivered_at = F.lit("2024-03-01").cast("timestamp_ntz").alias("delivered_at")
    return keys.select(
        F.lit(file_path).alias("file_path"),
        F.col("id").alias("line_no"),
        line,
        delivered_at,
    )


def count_scanned_rows(executed_df):
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


@pytest.fixture
def stored(spark, output):
    keys = [None, *EDGE_CASE_KEYS, *EDGE_CASE_KEYS, *map(str, range(50))]
    return write_and_read_back(
        make_keys_table(spark, keys), output, key_index_options("key")
    )


@pytest.mark.parametrize("n_plain", [0, 20])
def test_prefilter_returns_exactly_the_matching_rows(spark, stored, n_plain):
    plain_keys = [str(number) for number in range(n_plain)]
    result_df = prefilter_by_keys(
        stored,
        make_keys_table(spark, [None, "absent", *EDGE_CASE_KEYS, *plain_keys]),
        "key",
    )
    assert_same_rows(
        result_df, [(key,) for key in [*EDGE_CASE_KEYS, *EDGE_CASE_KEYS, *plain_keys]]
    )


def test_prefilter_finds_max_lookup_keys_across_pages_and_files(spark, output):
    keys_df = spark.range(40 * MAX_LOOKUP_KEYS, numPartitions=2).selectExpr(
        "string(id) AS key"
    )
    stored_df = write_and_read_back(
        keys_df.sortWithinPartitions("key"), output, key_index_options("key")
    )
    lookup_df = keys_df.filter("bigint(key) % 40 = 7")
    assert_same_rows(
        prefilter_by_keys(stored_df, lookup_df, "key"), lookup_df.collect()
    )


def test_prefilter_with_no_keys_returns_no_rows(spark, stored):
    assert prefilter_by_keys(stored, make_keys_table(spark, []), "key").isEmpty()


def test_prefilter_keeps_all_rows_for_too_many_or_malformed_keys(spark, stored):
    # Synthetic key containing invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'31FF') AS key")
    for lookup_df in (make_keys_table(spark, "1234"), malformed_df):
        assert (
            prefilter_by_keys(stored, lookup_df, "key", max_keys=3).count()
            == stored.count()
        )


def test_incremental_join_skips_most_history_for_small_batch(spark, output):
    history = get_join_history(spark, output)
    old_keys = spark.range(100_000, 180_000, numPartitions=8)
    # Keys are compared as strings, so 0 and 9 make the batch's min/max range span the entire history.
    new_keys = spark.range(140_000, 140_050).union(spark.range(0, 10, 9)).coalesce(1)
    for step, keys in enumerate([old_keys, new_keys], 1):
        history.add(
            step,
            union_join_inputs(
                make_delivery(f"forced-{step}", keys),
                make_delivery(f"object-{step}", keys),
            ),
        )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "150k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        pairs_df = history.new_pairs(2).select("joined_line")
        expected_keys = [0, 9] + [*range(140_000, 140_050)] * 3
        assert_same_rows(
            pairs_df.collect(), [(f"{key};2;1;2",) for key in expected_keys]
        )
        assert 0 < count_scanned_rows(pairs_df) < 2 * old_keys.count() / 4
