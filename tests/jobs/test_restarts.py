"""Jobs produce the same result after a restart or when their input arrives out of order."""

import pytest

from skyledger.plans.folders.refresh import FileSumTable
from skyledger.plans.photometry.incremental import (
    append_new_pairs,
    read_appended_pairs,
    get_join_history,
)
from skyledger.plans.sky.objects import ObjectTable
from skyledger.registry import QUERIES
from skyledger.sources.tables import SCHEMAS, literal_table
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.files import snapshot_folder
from tests.support.sql import SQL_BY_NAME
from tests.support.stops import stopped_after_write
from tests.support.tables import (
    make_file_rows,
    make_line_table,
    march_datetime,
    write_tables,
)

# Number of writes before each injected failure, per query. The count resets on every restart.
FAILURE_POINTS = {
    "catalog_typed_load": [1],
    "photometry_table_load": [1],
    "file_sum_refresh": [2, 2],
    "object_table_upsert": [2],
    "join_incremental_append": [2, 2, 2],
    "stream_cut_report": [1, 3, 3],
    "stream_file_sums": [3, 2],
    "stream_join_export": [4, 2],
    "stream_two_sided_join": [4, 2],
    "stream_daily_deliveries": [3],
    "stream_object_flux_totals": [3],
}


@pytest.mark.parametrize(("name", "stops"), FAILURE_POINTS.items())
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    spark, datasets, output, name, stops
):
    data_dir = datasets["awkward"]
    for n_writes in stops:
        with stopped_after_write(n_writes):
            QUERIES[name](spark, data_dir, output)
    assert_matches_sql(
        QUERIES[name](spark, data_dir, output), SQL_BY_NAME[name], data_dir
    )
    completed_snapshot = snapshot_folder(output)
    QUERIES[name](spark, data_dir, output)
    assert snapshot_folder(output) == completed_snapshot


def test_changes_added_to_backlog_are_merged_on_next_run(spark, tmp_path, output):
    files, changes = [("a", "x,9\n", None)], []
    for change_id in (1, 2):
        changes.append((change_id, "a", f"x,{change_id}0\n"))
        data_dir = write_tables(tmp_path, csv_files=files, csv_file_changes=changes)
        refreshed_df = QUERIES["file_sum_refresh"](spark, data_dir, output, n_batches=1)
        assert_same_rows(refreshed_df, [("a", 10 * change_id, change_id)])


def test_incremental_join_appends_only_new_pairs(spark, output):
    old_forced = make_file_rows("f1", ["a;1;1", "b;1;2"], march_datetime(1))
    old_objects = make_file_rows("o1", ["a;5;5"])
    assert (
        append_new_pairs(
            make_line_table(spark, old_forced),
            make_line_table(spark, old_objects),
            output,
        )
        == 1
    )
    first_run_snapshot = snapshot_folder(f"{output}/pairs")
    resent = make_file_rows("f2", ["a;1;1"], march_datetime(2))
    late_object = make_file_rows("o2", ["b;6;6"], march_datetime(2))
    cumulative_inputs = make_line_table(spark, old_forced, resent), make_line_table(
        spark, old_objects, late_object
    )
    assert append_new_pairs(*cumulative_inputs, output) == 2
    assert (
        append_new_pairs(
            make_line_table(spark),
            make_line_table(spark, make_file_rows("o3", ["a;7;7"])),
            output,
        )
        == 3
    )

    expected = [
        ("a;1;5;5", 1),
        ("a;1;5;5", 2),
        ("b;2;6;6", 2),
        ("a;1;7;7", 3),
        ("a;1;7;7", 3),
    ]
    assert_same_rows(read_appended_pairs(spark, output), expected)
    assert first_run_snapshot.items() <= snapshot_folder(f"{output}/pairs").items()
    processed_files_df = (
        get_join_history(spark, output).deliveries().select("file_path", "step")
    )
    assert_same_rows(
        processed_files_df, [("f1", 1), ("o1", 1), ("f2", 2), ("o2", 2), ("o3", 3)]
    )
    with pytest.raises(ValueError, match="out of turn"):
        append_new_pairs(
            make_line_table(spark), make_line_table(spark), output, run_no=5
        )


@pytest.mark.parametrize("order", [("older", "newer"), ("newer", "older")])
def test_stale_change_does_not_restore_deleted_file(spark, output, order):
    changes = {
        "older": [(1, "a", "x,1\n"), (2, "b", None)],
        "newer": [(3, "a", None), (4, "b", "x,4\n")],
    }
    table = FileSumTable(spark, output)
    table.load(
        literal_table(
            spark, [(name, "x,9\n", None) for name in "abc"], SCHEMAS["csv_files"]
        )
    )
    for batch_id, name in enumerate([*order, order[0]]):
        table.apply(
            str(batch_id),
            literal_table(spark, changes[name], SCHEMAS["csv_file_changes"]),
        )
    assert_same_rows(table.current(), [("b", 4, 4), ("c", 9, None)])


@pytest.mark.parametrize("order", [("older", "newer"), ("newer", "older")])
def test_stale_line_does_not_overwrite_newer_position(spark, output, order):
    files = {
        "older": make_file_rows("z", ["a;1;1", "b;1;1"]),
        "newer": make_file_rows("y", ["a;2;2", "b;360;0"], march_datetime(1)),
    }
    table = ObjectTable(spark, output)
    for batch_id, name in enumerate([*order, order[0]]):
        table.apply(str(batch_id), make_line_table(spark, files[name]))
    assert_same_rows(
        table.current(), [("a", 2.0, 2.0, "y", 1), ("b", 1.0, 1.0, "z", 2)]
    )
