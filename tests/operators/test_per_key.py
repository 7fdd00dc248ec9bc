"""Compare per-key operators with pure Python references, on both the regular and hot-key code paths."""

import random
import statistics
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from skyledger.operators.aggregates import exact_sum, latest_per_key
from skyledger.operators.clipping import clipped_mean
from skyledger.operators.medians import median_and_mad
from skyledger.operators.ordering import with_row_number_and_lag, with_running_total
from skyledger.operators.scatter import find_excess_scatter
from skyledger.operators.skew import KeyedRows, take_census
from skyledger.sources.tables import literal_table
from tests.support.compare import assert_same_rows, max_partition_fraction

rng = random.Random(3)
VALUES = {
    "long even": [rng.gauss(100, 5) for _ in range(2396)] + [900.0, -700.0, 130.0, 1e6],
    "long odd ties": [float(rng.randrange(4)) for _ in range(1501)],
    "two halves": [1.0] * 600 + [3.0] * 600,
    "equal": [0.1] * 50,
    "slowly clipped": [0.0] * 30 + [4.0**n for n in range(14)],
    "pair": [-1.0, 2.0],
    "": [7.0],
}

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture(params=["ordinary", "hot"])
def keyed(request, spark):
    df = literal_table(
        spark,
        [(key, value) for key in VALUES for value in VALUES[key]],
        "key string, value double",
    )
    all_keys = take_census(df, ["key"], least_rows=1).large_keys
    return KeyedRows(df, "key", frozenset(all_keys if request.param == "hot" else ()))


def test_median_and_mad(keyed):
    def compute_expected_stats(values):
        median = statistics.median(values)
        return (
            len(values),
            median,
            statistics.median(abs(value - median) for value in values),
        )

    assert_same_rows(
        median_and_mad(keyed, "value"),
        [(key, *compute_expected_stats(values)) for key, values in VALUES.items()],
    )


def test_clipped_mean_stops_after_max_passes(keyed):
    def compute_expected_stats(inliers):
        for _ in range(4 if len(inliers) > 1 else 0):
            mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
            inliers = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        return (
            len(inliers),
            statistics.mean(inliers),
            statistics.stdev(inliers) if len(inliers) > 1 else None,
        )

    expected = [
        (key, len(values), *compute_expected_stats(values))
        for key, values in VALUES.items()
    ]
    assert_same_rows(clipped_mean(keyed, "value", sigmas=3, max_passes=4), expected)


def test_row_numbers_are_consecutive(keyed):
    expected = [
        (key, value, row_number, previous)
        for key, values in VALUES.items()
        for row_number, (previous, value) in enumerate(
            zip([None, *sorted(values)], sorted(values)), start=1
        )
    ]
    assert_same_rows(with_row_number_and_lag(keyed, [], "value"), expected)


def test_row_numbering_distributes_hot_key_with_identical_rows(spark):
    df = spark.range(20_000, numPartitions=20).selectExpr(
        "'star' AS key", "1.0D AS value"
    )
    assert (
        max_partition_fraction(
            with_row_number_and_lag(KeyedRows.of(df, "key"), [], "value")
        )
        < 0.7
    )


def test_running_total(spark):
    amounts = {"long": list(range(300)), "short": [5]}
    rows = [
        (key, position, amount)
        for key in amounts
        for position, amount in enumerate(amounts[key])
    ]
    totals = [total for key in amounts for total in accumulate(amounts[key])]
    result_df = with_running_total(
        literal_table(spark, rows, "key string, place int, amount int"),
        "key",
        "place",
        "amount",
    )
    assert_same_rows(result_df, [(*row, total) for row, total in zip(rows, totals)])


def test_excess_scatter_avoids_cancellation_and_overflow(spark):
    curves = {
        "variable": [(100.0 * n, 1.0 + n) for n in range(6)],
        "steady": [(50.0 + n % 2, 1.0) for n in range(6)],
        "too few": [(0.0, 1.0), (900.0, 1.0)],
        "bright variable": [(2.0**40 + n, 0.25) for n in range(6)],
        "bright steady": [(2.0**40 + n / 8, 0.25) for n in range(6)],
        "tiny errors": [(n * 1e-170, 1e-171) for n in range(6)],
    }

    def compute_expected_stats(curve):
        samples = [(Fraction(value), Fraction(error) ** -2) for value, error in curve]
        mean = sum(value * weight for value, weight in samples) / sum(
            weight for _, weight in samples
        )
        return (
            len(curve),
            float(mean),
            float(sum((v - mean) ** 2 * w for v, w in samples) / (len(curve) - 1)),
        )

    df = literal_table(
        spark,
        [(key, *point) for key in curves for point in curves[key]],
        "key string, v double, e double",
    )
    expected = [
        (key, *compute_expected_stats(curves[key]))
        for key in ("variable", "bright variable", "tiny errors")
    ]
    assert_same_rows(
        find_excess_scatter(df, "key", "v", "e", min_values=5, reduced_chi2_above=5),
        expected,
    )


def test_latest_per_key_ranks_nulls_lowest(spark):
    rows = [("a", None, "z"), ("a", -5, "x"), ("a", -9, "y"), ("b", None, "only")]
    latest_df = latest_per_key(
        literal_table(spark, rows, "key string, at int, text string"), ["key"], ["at"]
    )
    assert_same_rows(latest_df, [("a", -5, "x"), ("b", None, "only")])


def test_sums_are_exact_beyond_64_bits(spark):
    terms = {
        "high": [2**63 - 1] * 5,
        "low": [-(2**63)] * 5,
        "mixed": [-1, 65535, -65536, 2**48],
        "none": [None],
    }
    df = literal_table(
        spark,
        [(key, term) for key in terms for term in terms[key]],
        "key string, term bigint",
    )
    totals_df = df.groupBy("key").agg(exact_sum(F.col("term")))
    assert_same_rows(totals_df, [(key, sum(filter(None, terms[key]))) for key in terms])
