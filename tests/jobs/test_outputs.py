"""Tests for the files that queries write to their output folders."""

from pathlib import Path

import pytest

from skyledger.plans.catalog.load import read_quarantined_catalog
from skyledger.plans.photometry.load import read_loaded_photometry
from skyledger.plans.quality.deliveries import quarantine_lines
from skyledger.registry import QUERIES
from skyledger.sources.tables import read_exports, read_table
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.files import read_sorted_lines, snapshot_folder, write_files
from tests.support.tables import make_catalog_line, make_single_file_table

SAVED_COLUMNS = {
    "catalog_id_export": "id_line",
    "catalog_interval_export": "line_text",
    "catalog_column_export": "object_line",
    "forced_object_join_export": "joined_line",
    "selected_object_photometry": "joined_line",
    "sky_box_photometry": "joined_line",
    "file_sum_report": "report_line",
    "latest_measurement_export": "line_text",
}
OTHER_EXPORTS = [
    "catalog_cut_report",
    "join_key_sample",
    "unmatched_line_export",
    "file_line_table",
    "export_line_quarantine",
    "sky_chunk_export",
    "calibrated_flux_export",
]
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.mark.parametrize(("name", "column"), SAVED_COLUMNS.items())
def test_text_output_matches_returned_lines(spark, datasets, output, name, column):
    returned = sorted(
        row[column]
        for row in QUERIES[name](spark, datasets["awkward"], output).collect()
    )
    saved = [
        line.replace(BYTE_ORDER_MARK * 2, BYTE_ORDER_MARK)
        for line in read_sorted_lines(output)
    ]
    assert returned and sorted(saved) == returned


@pytest.mark.parametrize("name", [*SAVED_COLUMNS, *OTHER_EXPORTS])
def test_existing_output_folder_is_rejected_and_unchanged(
    spark, datasets, output, name
):
    before = snapshot_folder(write_files(Path(output), {"precious.txt": "keep\n"}))
    with pytest.raises(FileExistsError):
        QUERIES[name](spark, datasets["awkward"], output)
    assert snapshot_folder(output) == before


def test_every_line_is_either_loaded_or_quarantined(spark, datasets, output):
    loaded = QUERIES["catalog_typed_load"](spark, datasets["awkward"], output).collect()
    quarantined = read_quarantined_catalog(spark, output).collect()
    source_lines = {
        row[:2]: row.line_text
        for row in read_table(spark, datasets["awkward"], "catalog_lines").collect()
    }
    assert_same_rows([row[:2] for row in loaded + quarantined], source_lines)
    assert quarantined and all(
        row.line_text == source_lines[row[:2]] and row.reason for row in quarantined
    )


def test_declination_zone_filter_prunes_partitions(spark, datasets, output):
    QUERIES["photometry_table_load"](spark, datasets["awkward"], output)
    zone_df = read_loaded_photometry(spark, output).filter("decl_zone = -20")
    assert (
        "(decl_zone"
        in get_physical_plan(zone_df).split("PartitionFilters")[1].split("]")[0]
    )
    assert {row.decl for row in zone_df.collect()} == {-19.0}


def test_unmatched_lines_are_partitioned_by_source_table(spark, datasets, output):
    unmatched_df = QUERIES["unmatched_line_export"](spark, datasets["awkward"], output)
    for side in ("forced_lines", "object_lines"):
        partition_df = spark.read.parquet(f"{output}/source_table={side}")
        assert_same_rows(
            partition_df,
            unmatched_df.filter(unmatched_df.source_table == side)
            .drop("source_table")
            .collect(),
        )


def test_small_files_are_compacted(spark, datasets, output):
    assert (
        len(
            QUERIES["file_line_table"](spark, datasets["ordinary"], output).inputFiles()
        )
        == 1
    )


def test_quarantine_reports_whether_strict_run_would_pass(spark, datasets, tmp_path):
    dirty_report = quarantine_lines(
        read_exports(spark, datasets["awkward"]), f"{tmp_path}/dirty"
    )
    assert (
        not dirty_report.strict_run_would_pass
        and sum(dirty_report.n_rejected.values()) == dirty_report.lines.count()
    )
    clean_exports = {
        "catalog_lines": make_single_file_table(spark, [make_catalog_line()]),
        "forced_lines": make_single_file_table(spark, ["1;2;3"]),
    }
    assert quarantine_lines(clean_exports, f"{tmp_path}/clean").strict_run_would_pass
