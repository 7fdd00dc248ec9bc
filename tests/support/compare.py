import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.tables import SCHEMAS, table_path

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL on the tables in ``data_dir`` and return the schema (as in ``DataFrame.dtypes``) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(
                    result.columns,
                    [_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in dtypes],
                )
            ),
            result.fetchall(),
        )


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for doubles."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is not None, "" if isinstance(value, float) else str(value))
        for value in row
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
