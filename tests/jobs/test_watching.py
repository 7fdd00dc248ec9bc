"""The continuous jobs on folders that grow between runs."""

import os
from datetime import UTC, date

import pytest

from skyledger.streaming import watch
from tests.support.awkward import ID_BOUND
from tests.support.compare import assert_same_rows
from tests.support.files import read_sorted_lines, lines_to_text, write_files
from tests.support.tables import make_catalog_line, march_datetime


def deliver_file(folder, name, lines, at=march_datetime(1)):
    write_files(folder, {name: lines_to_text(lines)})
    os.utime(folder / name, (0, at.replace(tzinfo=UTC).timestamp()))
    return str(folder)


def catch_up(job_and_stream):
    job, stream = job_and_stream
    return job.catch_up(stream)


def test_cut_counts_follow_the_arriving_files(spark, tmp_path, output):
    folder = deliver_file(
        tmp_path / "in", "a.csv", [make_catalog_line(ID_BOUND + 1), "header"]
    )
    assert_same_rows(catch_up(watch.cuts(spark, folder, output)), [(2, 1, 1, 0, 0, 1)])
    deliver_file(
        tmp_path / "in",
        "deep/b.csv.gz",
        [make_catalog_line(ID_BOUND + 1, "91", "0.175")],
    )
    deliver_file(tmp_path / "in", "_hidden.csv", [make_catalog_line(ID_BOUND + 2)])
    assert_same_rows(catch_up(watch.cuts(spark, folder, output)), [(3, 1, 2, 1, 1, 2)])
    assert read_sorted_lines(f"{output}/ids") == [str(ID_BOUND + 1)] * 2


@pytest.mark.usefixtures("tiny_splits")
def test_each_file_is_reported_once_whatever_its_size_and_name(spark, tmp_path, output):
    arrivals = {
        "a b.csv": ["x,1,r", "x,2,r"] * 20,
        "b/empty.csv": [],
        "c[1]{a,b}*%20+é.csv.gz": ["x,-4,r"],
    }
    expected = []
    for (name, lines), total in zip(arrivals.items(), [60, 0, -4]):
        folder = deliver_file(tmp_path / "in", name, lines)
        catch_up(watch.file_sums(spark, folder, output))
        expected.append(f"file:{folder}/{name}: sum of values 2d field = {total}")
        assert read_sorted_lines(f"{output}/report") == expected


def test_measurements_are_joined_as_they_arrive(spark, tmp_path, output):
    objects = deliver_file(tmp_path / "objects", "o.csv", ["a;1;2"])
    folder = deliver_file(tmp_path / "in", "f1.csv", ["a;1;5", "b;1;6"])
    catch_up(watch.join(spark, folder, objects, output))
    deliver_file(tmp_path / "in", "f2.csv", ["a;1;5"])
    assert_same_rows(
        catch_up(watch.join(spark, folder, objects, output)), [("a;5;1;2",)] * 2
    )


def test_a_late_file_still_finds_partners_up_to_72_hours_away(spark, tmp_path, output):
    forced = deliver_file(tmp_path / "forced", "f1.csv", ["a;1;5"], march_datetime(4))
    objects = deliver_file(
        tmp_path / "objects", "newest.csv", ["a;9;9"], march_datetime(29)
    )
    assert catch_up(watch.two_sided_join(spark, forced, objects, output)).isEmpty()
    for name, at in {
        "1": march_datetime(1),
        "4": march_datetime(4),
        "7": march_datetime(7),
        "8": march_datetime(7, 1),
    }.items():
        deliver_file(tmp_path / "objects", f"{name}.csv", [f"a;{name};0"], at)
    pairs = catch_up(watch.two_sided_join(spark, forced, objects, output))
    assert_same_rows(pairs, [("a;5;1;0", True), ("a;5;4;0", True), ("a;5;7;0", False)])


def test_late_lines_update_their_own_day_and_keep_the_newest_flux(spark, tmp_path):
    def results():
        jobs = watch.daily_deliveries, watch.flux_totals
        return [
            catch_up(job(spark, str(tmp_path / "in"), str(tmp_path / job.__name__)))
            for job in jobs
        ]

    deliver_file(tmp_path / "in", "early.csv", ["a;1;1"], march_datetime(1))
    deliver_file(tmp_path / "in", "newest.csv", ["a;9;8"], march_datetime(30))
    results()
    deliver_file(
        tmp_path / "in", "late.csv", ["a;2;3", "a;2", "a;3;NaN"], march_datetime(1, 23)
    )
    days, totals = results()
    assert_same_rows(
        days, [(date(2024, 3, 1), 4, 1, 2, 2.0), (date(2024, 3, 30), 1, 0, 1, 8.0)]
    )
    assert_same_rows(totals, [("a", 3, 4.0, 9, 8.0)])


def test_a_watch_refuses_a_tree_of_which_it_would_miss_files(spark, tmp_path, output):
    with pytest.raises(ValueError, match="cannot see"):
        watch.cuts(
            spark,
            deliver_file(tmp_path / "in", "_seen/a.csv", [make_catalog_line()]),
            output,
        )
