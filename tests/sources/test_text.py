import os

import pytest
from pyspark.sql import functions as F

from skyledger.functions.paths import file_name
from skyledger.plans.folders.inventory import (
    count_lines,
    run_line_count_job,
    split_text_lines,
)
from skyledger.sources.archive import archive_files
from skyledger.sources.listing import parse_paths
from skyledger.sources.tables import SCHEMAS, literal_table, read_table
from skyledger.sources.text import read_lines
from tests.support.awkward import CSV_FILES
from tests.support.compare import assert_same_rows
from tests.support.files import lines_to_text, write_files
from tests.support.settings import settings
from tests.support.tables import march_datetime

FILES = {
    "a.csv": "a1\n\na2",
    "b.csv.gz": "b1\r\nb2\rb3\n",
    "deep/c.txt": "c1\n",
    "_SUCCESS": "x\n",
    ".a.csv": "x\n",
}
# Spark itself does not treat this name as a hidden file.
FILES["_day=1"] = "x\n"
A = ["a1", "", "a2"]
B = ["b1", "b2", "b3"]
C = ["c1"]


@pytest.mark.parametrize(
    ("paths", "expected"),
    [
        ("{0}/a.csv", A),
        ("{0}", A + B + C),
        ("{0}/*.csv*", A + B),
        ("{0}/*", A + B + C),
        ("{0}/a.csv,{0}/deep", A + C),
        ("{0}/{{a.csv,deep}},{0}/b.csv.gz", A + B + C),
    ],
)
def test_read_lines_accepts_files_folders_globs_and_lists(
    spark, tmp_path, paths, expected
):
    lines_df = read_lines(spark, paths.format(write_files(tmp_path, FILES)))
    assert sorted(row.line_text for row in lines_df.collect()) == sorted(expected)


def test_rejects_empty_path_list():
    with pytest.raises(ValueError):
        parse_paths(",")


@pytest.mark.parametrize("ending", ["", ".gz"])
def test_line_counts_match_for_raw_and_archived_files(spark, tmp_path, ending):
    texts = {
        f"{n} +%20'é.csv{ending}": text for n, text in enumerate(CSV_FILES.values())
    }
    archived_df = literal_table(
        spark,
        [(name, text, None) for name, text in texts.items()],
        SCHEMAS["csv_files"],
    )
    counts_df = run_line_count_job(spark, write_files(tmp_path, texts))
    assert_same_rows(
        counts_df.withColumn("file_path", file_name(F.col("file_path"))),
        count_lines(split_text_lines(archived_df)).collect(),
    )


def test_archiving_numbers_lines_across_file_splits(spark, tmp_path, output):
    lines_by_file = {
        "long one.csv": [f"{n};x" * (n % 3) for n in range(90)],
        "packed.csv.gz": ["p", "", "q"],
    }
    folder = write_files(
        tmp_path / "in",
        {name: lines_to_text(lines) for name, lines in lines_by_file.items()},
    )
    for name in lines_by_file:
        os.utime(
            f"{folder}/{name}",
            (
                0,
                (
                    march_datetime(5) - march_datetime(1).replace(1970, 1)
                ).total_seconds(),
            ),
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        archive_files(spark, output, {"forced_lines": folder})
    expected = [
        (f"file:{folder}/{name}", line_no, line, march_datetime(5))
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(read_table(spark, output, "forced_lines"), expected)


def test_archiving_preserves_whole_and_empty_files_and_rejects_existing_table(
    spark, tmp_path, output
):
    texts = {"a/b c.csv": "1,2\r\n3", "empty.csv": ""}
    folder = write_files(tmp_path / "in", {**texts, "_hidden": "x"})
    archive_files(spark, output, {"csv_files": folder})
    archived_df = read_table(spark, output, "csv_files").drop("delivered_at")
    assert_same_rows(
        archived_df, [(f"file:{folder}/{name}", text) for name, text in texts.items()]
    )
    with pytest.raises(FileExistsError):
        archive_files(spark, output, {"csv_files": folder})
