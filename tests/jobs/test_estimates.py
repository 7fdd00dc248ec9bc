"""Check estimates, samples and previews against exact results computed outside Spark."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from skyledger.plans.catalog.sql import CATALOG_CUT_REPORT
from skyledger.plans.estimates.samples import estimate_join_size
from skyledger.plans.photometry.join import preview_pairs
from skyledger.plans.photometry.sql import ALL_PAIRS
from skyledger.registry import QUERIES
from skyledger.sources.tables import table_path
from tests.support import plain
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.files import read_sorted_lines
from tests.support.tables import make_single_file_table

DELIMITERS = {"catalog_lines": ",", "forced_lines": ";", "object_lines": ";"}


@pytest.fixture(params=["ordinary", "awkward", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


def lines(data_dir: str, table: str) -> list[str]:
    return pq.read_table(table_path(data_dir, table))["line_text"].to_pylist()


def keys(data_dir: str, table: str) -> list[str]:
    return [
        fields[0]
        for fields in plain.parse_records(lines(data_dir, table), DELIMITERS[table])
    ]


def test_approx_cut_counts_are_within_tolerance(spark, data_dir):
    exact = dict(
        zip(
            ["high_id", "high_ra", "narrow_shape"],
            fetch_sql_rows(CATALOG_CUT_REPORT, data_dir)[0][2:],
        )
    )
    estimates = QUERIES["approx_cut_counts"](spark, data_dir).collect()
    assert sorted(row.cut_name for row in estimates) == sorted(exact)
    for name, n_sampled, estimate, std_error in estimates:
        assert n_sampled <= exact[name] and abs(
            estimate - exact[name]
        ) <= 30 + 15 * math.sqrt(exact[name])
        assert (estimate, std_error) == (
            10 * n_sampled,
            pytest.approx(math.sqrt(90 * n_sampled)),
        )


def test_size_estimate_is_exact_for_small_join(spark, data_dir):
    joined_lines = [row[-1] for row in fetch_sql_rows(ALL_PAIRS, data_dir)]
    exact = len(joined_lines), sum(len(line.encode()) + 1 for line in joined_lines)
    assert_same_rows(QUERIES["approx_join_size"](spark, data_dir), [exact])


def test_size_estimate_is_exact_for_large_join_with_hot_key(spark):
    def make_export(n_lines, line_expr):
        return spark.range(n_lines).selectExpr(
            "'f' AS file_path", "id AS line_no", f"{line_expr} AS line_text"
        )

    forced_df = make_export(
        600_003, "IF(id < 3, 'heavy;1;1.5', format_string('%05d;1;1.5', id % 5000))"
    )
    objects_df = make_export(
        125_000,
        "IF(id < 100000, 'heavy;10;20', format_string('%05d;10;20', id % 5000))",
    )
    n_pairs = 3 * 100_000 + 600_000 * 5
    assert_same_rows(
        estimate_join_size(forced_df, objects_df),
        [(n_pairs, n_pairs * len("heavy;1.5;10;20\n"))],
    )


def test_key_sample_includes_all_rows_for_sampled_keys(spark, data_dir, output):
    pairs = [(row[0], row[-1]) for row in fetch_sql_rows(ALL_PAIRS, data_dir)]
    sampled_pairs = QUERIES["join_key_sample"](spark, data_dir, output).collect()
    sampled_keys = {key for key, _ in sampled_pairs}
    n_keys = len(dict(pairs))
    assert_same_rows(sampled_pairs, [pair for pair in pairs if pair[0] in sampled_keys])
    assert abs(len(sampled_keys) - n_keys / 10) <= 3 + 1.5 * math.sqrt(n_keys)
    for folder, table in (("forced", "forced_lines"), ("objects", "object_lines")):
        written_lines = read_sorted_lines(f"{output}/{folder}")
        expected_keys = sampled_keys | {
            fields[0] for fields in plain.parse_records(written_lines)
        }
        source_records = plain.parse_records(lines(data_dir, table))
        assert written_lines == sorted(
            ";".join(fields) for fields in source_records if fields[0] in expected_keys
        )


def test_preview_returns_subset_of_full_join(spark, data_dir):
    pair_counts = Counter(fetch_sql_rows(ALL_PAIRS, data_dir))
    preview_counts = Counter(
        map(tuple, QUERIES["join_preview"](spark, data_dir).collect())
    )
    assert preview_counts <= pair_counts and preview_counts.total() == min(
        3, pair_counts.total()
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("n_lonely", [0, 500])
def test_large_join_preview_finds_matches_regardless_of_row_position(spark, n_lonely):
    forced_lines = [
        *[f"lonely{n};1;1" for n in range(n_lonely)],
        "a;1;1",
        "a;1;2",
        "b;1;3",
    ]
    object_lines = ["a;5;5", "b;6;6"]
    preview_rows = preview_pairs(
        make_single_file_table(spark, forced_lines),
        make_single_file_table(spark, object_lines),
    ).collect()
    assert sorted(row.joined_line for row in preview_rows) == plain.reference_join(
        forced_lines, object_lines
    )
