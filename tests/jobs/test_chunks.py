"""Tests for the chunk export's scan count, join strategy and handling of malformed lines."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from skyledger.operators.skew import HOT_KEY_ROWS_SETTING
from skyledger.plans.sky import chunks
from skyledger.plans.sky.chunks import read_chunked_lines, export_chunks
from skyledger.sources.tables import read_join_inputs
from tests.support.compare import (
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
)
from tests.support.settings import LARGE_DATA_SETTINGS, settings
from tests.support.tables import (
    make_file_rows,
    make_line_table,
    make_single_file_table,
    march_datetime,
    write_tables,
)


@pytest.fixture
def writer(monkeypatch):
    monkeypatch.setattr(
        chunks,
        "write_line_folders",
        writer_spy := Mock(wraps=chunks.write_line_folders),
    )
    return writer_spy


@pytest.mark.usefixtures("as_if_huge")
def test_scans_measurements_once_to_count_and_once_to_write(spark, output):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    forced_df = make_single_file_table(spark, ["a;1;1", "b;1;2", "short"])
    export_chunks(
        forced_df.mapInArrow(count_rows, forced_df.schema),
        make_single_file_table(spark, ["a;0;0"]),
        output,
    )
    assert n_rows_read.value == 2 * 3


@pytest.mark.usefixtures("as_if_huge")
def test_splits_hot_key_without_sorting_or_materializing_lines(
    spark, tmp_path, output, writer
):
    forced_rows = make_file_rows(
        "f", [f"{n if n % 3 else 'hot'};1;1" for n in range(9000)]
    )
    data_dir = write_tables(
        tmp_path,
        forced_lines=forced_rows,
        object_lines=make_file_rows("o", ["hot;0;0"]),
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": "16", HOT_KEY_ROWS_SETTING: "1000"}
    ):
        manifest_df = export_chunks(*read_join_inputs(spark, data_dir), output)
        chunked_df = writer.call_args.args[0]
        assert {Path(file).stem for file in chunked_df.inputFiles()} > {
            "forced_lines",
            "object_lines",
        }
        assert "Sort" not in get_physical_plan(chunked_df)
        assert max_partition_fraction(chunked_df) < 1 / 6
    assert_same_rows(manifest_df, [(-1, 6000, 0, 0), (324, 3000, 1, 3000)])


@pytest.mark.usefixtures("as_if_huge")
def test_avoids_hash_join_when_keys_exceed_task_limit(
    spark, output, monkeypatch, writer
):
    monkeypatch.setattr(chunks, "_MOST_HASHED_KEYS", 1)
    monkeypatch.setattr(
        chunks, "join_on_key", join_spy := Mock(wraps=chunks.join_on_key)
    )
    lines = [f"{key};0;0" for key in range(10)]
    export_chunks(
        make_single_file_table(spark, lines),
        make_single_file_table(spark, lines),
        output,
    )
    assert not join_spy.call_args.kwargs["hash_right"]
    assert "Join" not in get_physical_plan(writer.call_args.args[0])
    expected = [
        (f"{side}_lines", 324, line) for side in ("forced", "object") for line in lines
    ]
    assert_same_rows(read_chunked_lines(spark, output), expected)


@pytest.mark.parametrize(
    "overrides", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_routes_malformed_and_duplicate_lines_to_chunk_or_quarantine(
    spark, output, overrides
):
    # The malformed lines are synthetic test data.
    forced_rows = (
        make_file_rows(
            "f", ["a;1;1", ";;", "lonely;1;1", None, "", "a;2"], march_datetime(1)
        )
        * 2
    )
    object_rows = (
        make_file_rows("o", ["a;355;80", "a;0;0", "a;x;0", ";15;-85", "b;360;0", None])
        + [(None, None, "a", None)] * 3
    )
    with settings(spark, overrides):
        manifest_df = export_chunks(
            make_line_table(spark, forced_rows),
            make_line_table(spark, object_rows),
            output,
        )

    expected_forced = [(324, "a;1;1"), (1, ";;"), (-1, "lonely;1;1")] * 2
    expected_objects = [
        (324, "a;355;80"),
        (324, "a;0;0"),
        (324, "a;x;0"),
        (1, ";15;-85"),
        (-1, "b;360;0"),
    ]
    expected = [("forced_lines", *row) for row in expected_forced] + [
        ("object_lines", *row) for row in expected_objects
    ]
    assert_same_rows(read_chunked_lines(spark, output), expected)
    assert_same_rows(manifest_df, [(-1, 2, 1, 0), (1, 2, 1, 2), (324, 2, 3, 6)])
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert quarantine_df.columns == [
        "source_table",
        "file_path",
        "line_no",
        "line_text",
        "delivered_at",
    ]
    rejected = [
        ("forced_lines", "f", 5, "", march_datetime(1)),
        ("forced_lines", "f", 6, "a;2", march_datetime(1)),
    ] * 2
    assert_same_rows(
        quarantine_df, rejected + [("object_lines", None, None, "a", None)] * 3
    )


def test_quarantine_preserves_bytes_when_all_lines_are_rejected(spark, output):
    # The invalid UTF-8 strings are synthetic test data.
    forced_df = make_single_file_table(spark, ["31FF", "31FE"]).withColumn(
        "line_text", F.unhex("line_text").cast("string")
    )
    assert export_chunks(forced_df, make_line_table(spark), output).isEmpty()
    assert read_chunked_lines(spark, output).isEmpty()
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select(F.hex("line_text")),
        [("31FF",), ("31FE",)],
    )
