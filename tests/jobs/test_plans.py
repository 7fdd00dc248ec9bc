"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from skyledger.plans.catalog.cuts import STANDARD_CUTS
from skyledger.registry import QUERIES
from tests.support.compare import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.mark.parametrize(
    ("name", "columns_read", "n_shuffles"),
    [
        ("catalog_equal_cut", ["file_path,line_no,line_text"], 0),
        ("cut_overlap_counts", ["line_text"], 1),
        ("catalog_field_profile", ["line_text"], 1),
        ("file_sum_all_lines", ["file_path,file_text"], 0),
        ("forced_file_sums", ["file_path,line_text"], 1),
        ("join_line_counts", ["line_text", "line_text"], 2),
        (
            "object_flux_summary",
            ["file_path,line_no,line_text,delivered_at", "line_text"],
            2,
        ),
    ],
)
def test_tables_are_scanned_once_with_column_pruning_and_no_python_udfs(
    spark, datasets, name, columns_read, n_shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, datasets["ordinary"]))
    assert (
        re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\w+", "", plan))
        == columns_read
    )
    assert plan.count("Exchange") == n_shuffles
    assert "Python" not in plan


def test_typed_catalog_filter_is_pushed_down_to_scan(spark, datasets, output):
    typed_df = QUERIES["catalog_typed_load"](spark, datasets["awkward"], output)
    assert f"GreaterThan(object_id,{STANDARD_CUTS.id_above})" in get_physical_plan(
        typed_df.filter(STANDARD_CUTS.high_id())
    )


def test_brightest_objects_query_applies_partial_limit_before_shuffle(spark, datasets):
    plan = get_physical_plan(
        QUERIES["brightest_objects_per_cell"](spark, datasets["ordinary"])
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
