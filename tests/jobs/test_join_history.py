"""The incremental join detects hot keys from per-step key samples, which never affect the join result."""

import shutil
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from skyledger.operators import joins
from skyledger.operators.skew import HOT_KEY_ROWS_SETTING
from skyledger.plans.photometry import incremental
from skyledger.plans.photometry.incremental import (
    append_new_pairs,
    read_appended_pairs,
    union_join_inputs,
    get_join_history,
)
from skyledger.registry import QUERIES
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.settings import LARGE_DATA_SETTINGS, settings
from tests.support.stops import stopped_after_write
from tests.support.tables import (
    make_file_rows,
    make_line_table,
    march_datetime,
    write_tables,
)


def make_exports(spark, day, forced=(), objects=()):
    return [
        make_line_table(spark, make_file_rows(f"day-{day}", lines, march_datetime(day)))
        for lines in (forced, objects)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_detection_runs_once_per_step_and_reads_only_samples(
    spark, output, monkeypatch
):
    history = get_join_history(spark, output)
    monkeypatch.setattr(
        joins, "take_census", census_spy := Mock(wraps=joins.take_census)
    )
    for step in (1, 2):
        history.add(
            step, union_join_inputs(*make_exports(spark, step, ["a;1;1"], ["a;5;5"]))
        )
        history.new_pairs(step)
    scanned_dirs = [
        {Path(file).parent.name for file in call.args[0].inputFiles()}
        for call in census_spy.call_args_list
    ]
    assert scanned_dirs == [{"_sample"}, {"_sample"}]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("within", [None, timedelta(hours=72)])
def test_full_samples_detect_hot_keys_on_each_join_side(
    spark, output, monkeypatch, within
):
    history = get_join_history(spark, output, within)
    monkeypatch.setattr(
        incremental, "join_on_key", join_spy := Mock(wraps=joins.join_on_key)
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: "9"}):
        assert joins.join_sample_rate(spark) == 1
        # The hot key threshold is 24 rows, so the key "slow" only reaches it over multiple steps.
        for step, day in enumerate((1, 19, 20, 21)):
            forced, objects = (
                [f"{side}{day};1;1"] * 30 + ["slow;1;1"] * 15 for side in "fo"
            )
            history.add(
                step, union_join_inputs(*make_exports(spark, day, forced, objects))
            )
        history.new_pairs(3)
        assert join_spy.call_count == 2
        for (*sides, join_keys), kwargs in join_spy.call_args_list:
            sampled_hot_keys = [profile.large_keys for profile in kwargs["censuses"]]
            assert all(sampled_hot_keys) and sampled_hot_keys == [
                joins.profile_join_keys(side, join_keys).large_keys for side in sides
            ]


@pytest.mark.usefixtures("as_if_huge")
def test_history_created_without_samples_still_salts_hot_keys(spark, tmp_path, output):
    append_new_pairs(
        *make_exports(spark, 1, forced=["a;1;1"] * 200), f"{tmp_path}/begun"
    )
    shutil.copytree(
        tmp_path / "begun", output, ignore=shutil.ignore_patterns("_sample")
    )
    append_new_pairs(*make_exports(spark, 2, objects=["a;5;5"]), output)
    assert "_left_salt" in get_physical_plan(
        get_join_history(spark, output).new_pairs(2)
    )
    assert_same_rows(read_appended_pairs(spark, output), [("a;1;5;5", 2)] * 200)


@pytest.mark.usefixtures("as_if_huge")
def test_run_recovers_from_interruption_after_any_write(spark, output):
    append_new_pairs(*make_exports(spark, 1, ["a;1;1"], ["a;5;5"]), output)
    second_batch = make_exports(spark, 2, ["a;2;2"], ["a;6;6"])
    for n_writes in (1, 2, 3, 4):
        with stopped_after_write(n_writes):
            append_new_pairs(*second_batch, output)
    append_new_pairs(*second_batch, output)
    assert_same_rows(
        read_appended_pairs(spark, output),
        [("a;1;5;5", 1), ("a;1;6;6", 2), ("a;2;5;5", 2), ("a;2;6;6", 2)],
    )


@pytest.mark.parametrize(
    "overrides", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_joins_edge_case_lines_and_records_every_delivery(
    spark, tmp_path, output, overrides
):
    # The malformed lines are synthetic test data.
    forced = make_file_rows(
        "f1", ["a;1;1", None, "", "a;2", ";;"], march_datetime(1)
    ) * 2 + make_file_rows(None, ["a;3;3"])
    objects = (
        make_file_rows(None, ["a;5;5", None], march_datetime(1))
        + make_file_rows("o2", [";;"])
        + make_file_rows("o3", ["a"], march_datetime(20))
    )
    data_dir = write_tables(tmp_path, forced_lines=forced, object_lines=objects)
    with settings(spark, overrides):
        pairs_df = QUERIES["join_incremental_append"](spark, data_dir, output)
    assert_same_rows(pairs_df, [("a;1;5;5", 1), (";;;", 2)] * 2 + [("a;3;5;5", 2)])
    assert_same_rows(
        get_join_history(spark, output)
        .deliveries()
        .select("side", "file_path", "step"),
        [
            ("forced", "f1", 1),
            ("object", None, 1),
            ("forced", None, 2),
            ("object", "o2", 2),
        ],
    )
