"""Tests on small synthetic tables with injected faults and signals, using hand-computed expected results."""

import pytest

from skyledger.cli import main
from skyledger.plans.photometry.join import run_join_job
from skyledger.registry import QUERIES
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.files import lines_to_text, write_files
from tests.support.tables import (
    make_catalog_line,
    make_file_rows,
    march_datetime,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_daily_file_rows(**files):
    return [
        row
        for day, (path, lines) in enumerate(files.items(), 1)
        for row in make_file_rows(path, lines, march_datetime(day))
    ]


def test_detects_full_and_partial_duplicate_files_ignoring_shared_headers(run):
    header_lines = ["deepSourceId;exposure;psfFlux", ""]
    forced = make_daily_file_rows(
        original=[*header_lines, "a;1;1", "b;1;2"],
        copy=[*header_lines, "a;1;1", "b;1;2"],
        part=[*header_lines, "b;1;2", "c;1;3", "d;1;4", "e;1;5"],
        fresh=[*header_lines, "f;1;6"],
    )
    expected = [
        ("forced_lines", "copy", "original", 2, 2, 1.0),
        ("forced_lines", "part", "original", 1, 4, 0.25),
    ]
    assert_same_rows(run("resent_line_counts", forced_lines=forced), expected)


def test_flux_offset_detects_shifted_file_and_is_null_without_shared_objects(run):
    fluxes = {"low": 99, "usual": 100, "shifted": 103}
    files = {path: [f"a;1;{flux}"] * 4 for path, flux in fluxes.items()}
    forced = make_daily_file_rows(**files, alone=[f"b;1;{n}" for n in range(10)])
    expected = [
        (path, 4, 0, 0, (flux - 100) / 1.4826, 0) for path, flux in fluxes.items()
    ]
    assert_same_rows(
        run("file_flux_offsets", forced_lines=forced),
        [*expected, ("alone", 0, 0, 0, None, 10)],
    )


def test_flux_outliers_are_reported_only_for_objects_with_enough_measurements(run):
    lines = [f"a;1;{flux}" for flux in [200, 100, *[99] * 5, *[101] * 4]] + [
        "b;1;1",
        "b;1;2",
        "b;1;900",
    ]
    outliers_df = run("flux_outlier_lines", forced_lines=make_daily_file_rows(f=lines))
    assert_same_rows(outliers_df, [("f", 1, "a", 200.0, 100.0, 100 / 1.4826)])


def test_magnitudes_are_counted_by_bin_and_label(run):
    missing_magnitudes = dict.fromkeys(range(10, 15), "")
    cases = [(20.1, 0), (20.4, 1), (20.5, ""), (99, 0)]
    catalog = make_daily_file_rows(
        c=[
            make_catalog_line(others=missing_magnitudes | {9: u, 56: label})
            for u, label in cases
        ]
    )
    assert_same_rows(
        run("magnitude_counts", catalog_lines=catalog),
        [("u", 20.0, 2, 1, 1, 0), ("u", 20.5, 1, 0, 0, 2)],
    )


def test_position_shift_is_reported_only_for_moved_objects(run):
    objects = make_daily_file_rows(
        first=["a;10;20", "b;1;1"], refit=["a;10;20.5", "b;1;1", "b;NaN;5"]
    )
    assert_same_rows(
        run("position_refit_shifts", object_lines=objects), [("a", 2, 1800.0)]
    )


def test_current_join_uses_latest_flux_and_latest_valid_position(run):
    forced = make_daily_file_rows(first=["a;1;5", "a;2;6"], again=["a;01;7"])
    objects = make_daily_file_rows(first=["a;1;1"], refit=["a;2;2"], broken=["a;400;2"])
    joined_df = run("current_join_export", forced_lines=forced, object_lines=objects)
    assert_same_rows(joined_df, [("a;7;2;2",), ("a;6;2;2",)])


def test_recovers_only_pairs_missed_due_to_join_key_formatting(run):
    forced = make_daily_file_rows(f=["07;1;5", "7;1;6", "8;1;1"])
    objects = make_daily_file_rows(o=["7;1;2", "8;3;4"])
    assert_same_rows(
        run("respelt_key_pairs", forced_lines=forced, object_lines=objects),
        [(7, "7", "07;5;1;2")],
    )


def test_calibration_corrects_attenuated_exposure(spark, tmp_path, output):
    gains = [1.0, 1.0, 0.5, 1.0, 1.0]
    lines = [
        f"{true_flux};{n};{true_flux * gain};1"
        for true_flux in (4, 100, 800)
        for n, gain in enumerate(gains)
    ]
    main(
        [
            "calibrate",
            write_files(
                tmp_path / "in", {"night.csv": lines_to_text([*lines, "4;9;4;1"])}
            ),
            output,
        ]
    )
    assert_same_rows(spark.read.parquet(f"{output}/gains"), enumerate(gains))
    calibrated_df = spark.read.parquet(f"{output}/measurements").select(
        "calibrated_flux"
    )
    assert_same_rows(calibrated_df, [(4.0,), (100.0,), (800.0,)] * 5 + [(None,)])


def test_chunked_join_matches_reference_join(spark, tmp_path, output):
    forced = ["a;1;5", "a;2;6", "lonely;1;7", "short"]
    objects = ["a;355;80", "a;15;-85", "b;0;0"]
    folder = write_files(
        tmp_path / "in",
        {"f.csv": lines_to_text(forced), "o.csv": lines_to_text(objects)},
    )
    main(["chunks", f"{folder}/f.csv", f"{folder}/o.csv", output])
    assert_same_rows(
        spark.read.parquet(f"{output}/manifest"),
        [(-1, 1, 0, 0), (1, 2, 2, 4), (324, 0, 1, 0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("line_text"), [("short",)]
    )
    joined_lines = []
    for chunk in (-1, 1, 324):
        inputs = [
            f"{output}/chunks/chunk_id={chunk}/source_table={side}_lines"
            for side in ("forced", "object")
        ]
        joined_lines += [
            row.joined_line
            for row in run_join_job(
                spark, *inputs, f"{tmp_path}/{chunk}"
            ).lines.collect()
        ]
    assert sorted(joined_lines) == plain.reference_join(forced, objects)
