"""Tests for jobs that are rerun with the same output path as their input tables grow."""

import re
from datetime import timedelta

import pytest

from skyledger.operators.joins import StaticJoinSide
from skyledger.plans.photometry.incremental import union_join_inputs, get_join_history
from skyledger.registry import QUERIES
from skyledger.sinks.scratch import materialize
from tests.support.awkward import ID_BOUND
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)
from tests.support.settings import settings
from tests.support.sql import SQL_BY_NAME
from tests.support.stops import stopped_after_write
from tests.support.tables import (
    make_catalog_line,
    make_file_rows,
    make_line_table,
    march_datetime,
    write_tables,
)


def deliveries(*days):
    return {
        "catalog_lines": [
            (f"c{day}", line_no, make_catalog_line(ID_BOUND + day), march_datetime(day))
            for day in days
            for line_no in (1, 2)
        ],
        "forced_lines": [
            row
            for day in days
            for row in make_file_rows(
                f"f{day}", [f"a;{day};{day}", f"b;1;{day}"], march_datetime(day)
            )
        ],
        "object_lines": [
            row
            for day in days
            if day < 3
            for row in make_file_rows(
                f"o{day}", ["a;5;5", "b;6;6"], march_datetime(day)
            )
        ],
        "csv_files": [
            (f"{day}{name}", f"x,{day}\n", None) for day in days for name in "ab"
        ],
    }


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_processes_files_added_between_runs(spark, tmp_path, output, name):
    input_dir = tmp_path / "growing"
    for new_days in ([1], [2], [3, 4]):
        for day in new_days:
            write_tables(tmp_path, **deliveries(day))
            for table_file in tmp_path.glob("*.parquet"):
                (input_dir / table_file.name).mkdir(parents=True, exist_ok=True)
                (input_dir / table_file.name / f"{day}.parquet").write_bytes(
                    table_file.read_bytes()
                )
        reference_dir = write_tables(
            tmp_path, **deliveries(*range(1, new_days[-1] + 1))
        )
        assert_matches_sql(
            QUERIES[name](spark, str(input_dir), output),
            SQL_BY_NAME[name],
            reference_dir,
        )


def test_joins_late_objects_exactly_once_across_restarts_and_rejects_deletions(
    spark, tmp_path, output
):
    def run_join(*object_lines):
        write_tables(tmp_path, object_lines=make_file_rows("o", object_lines))
        (data_dir / "object_lines.parquet").write_bytes(
            (tmp_path / "object_lines.parquet").read_bytes()
        )
        return QUERIES["stream_join_export"](spark, str(data_dir), output)

    (data_dir := tmp_path / "tables").mkdir()
    write_tables(
        data_dir, forced_lines=make_file_rows("f", ["a;1;1", "a;2;2", "a;3;3"])
    )
    # The first interruption leaves a batch stored but not joined; the second does the same to an object increment.
    with stopped_after_write(6):
        run_join("a;5;5")
    with stopped_after_write(2):
        run_join("a;5;5", "a;5;5")
    expected = [
        (f"a;{flux};{position}",)
        for flux in "123"
        for position in ("5;5", "5;5", "6;6")
    ]
    assert_same_rows(run_join("a;5;5", "a;5;5", "a;6;6"), expected)
    with pytest.raises(ValueError, match="are gone"):
        run_join("a;5;5", "a;6;6")


def test_incremental_join_appends_pairs_for_new_deliveries(spark, tmp_path, output):
    QUERIES["join_incremental_append"](
        spark, write_tables(tmp_path, **deliveries(1)), output
    )
    pairs_df = QUERIES["join_incremental_append"](
        spark, write_tables(tmp_path, **deliveries(1, 20)), output
    )
    assert_same_rows(
        pairs_df, [("a;1;5;5", 1), ("b;1;6;6", 1), ("a;20;5;5", 3), ("b;20;6;6", 3)]
    )


@pytest.mark.parametrize("name", ["catalog_typed_load", "photometry_table_load"])
def test_rejects_load_name_reused_with_different_input(spark, tmp_path, output, name):
    QUERIES[name](spark, write_tables(tmp_path, **deliveries(1)), output)
    with pytest.raises(ValueError, match="other input"):
        QUERIES[name](spark, write_tables(tmp_path, **deliveries(1, 2)), output)
    assert (
        QUERIES[name](
            spark, write_tables(tmp_path, **deliveries(2)), output, "second"
        ).count()
        == 4
    )


@pytest.mark.parametrize(("n_copies", "n_batches"), [(1, 3), (2, 2), (2, 4), (3, 2)])
def test_duplicate_change_events_do_not_affect_sums(
    spark, tmp_path, output, n_copies, n_batches
):
    change_events = [(1, "a", "x,100\n"), (2, "b", None)] * n_copies
    data_dir = write_tables(
        tmp_path,
        csv_files=[(name, "x,9\n", None) for name in "ab"],
        csv_file_changes=change_events,
    )
    assert_same_rows(
        QUERIES["file_sum_refresh"](spark, data_dir, output, n_batches), [("a", 100, 1)]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_incremental_join_prunes_partitions_and_joins_on_period(spark, output):
    history = get_join_history(spark, output, timedelta(hours=72))
    object_files = [
        make_file_rows(f"o{day}", [f"a;{day};0"], march_datetime(day))
        for day in (1, 15, 30)
    ]
    history.add(
        0,
        union_join_inputs(
            make_line_table(spark), make_line_table(spark, *object_files)
        ),
    )
    forced_files = [
        make_file_rows(f"f{day}", [f"a;1;{day}"], march_datetime(day))
        for day in (2, 29)
    ]
    history.add(
        1,
        union_join_inputs(
            make_line_table(spark, *forced_files), make_line_table(spark)
        ),
    )
    pairs_df = history.new_pairs(1).select("joined_line")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(pairs_df)
    assert re.search(r"PartitionFilters: .*period#\d+ IN \(\d+(,\d+){5}\)", plan)
    assert re.search(r"Join \[deep_source_id#\d+, period#\d+\]", plan)
    assert_same_rows(pairs_df, [("a;2;1;0",), ("a;29;30;0",)])


@pytest.mark.usefixtures("as_if_huge")
def test_static_join_side_is_not_reshuffled_per_batch(spark):
    static_side = StaticJoinSide(
        materialize(spark.range(100).selectExpr("id AS key", "-id AS partner")), ["key"]
    )
    joined_df = static_side.join(spark.range(98, 102).selectExpr("id AS key"))
    assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
    assert_same_rows(joined_df, [(98, -98), (99, -99)])
    skewed_df = spark.range(300).selectExpr("IF(id < 2, id, 7) AS key")
    assert_same_rows(static_side.join(skewed_df), [(0, 0), (1, -1), *[(7, -7)] * 298])
