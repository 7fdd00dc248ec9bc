"""Schemas, readers and helpers for the Parquet tables that archive delivered files."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.operators.aggregates import exact_sum

LINE_SCHEMA = (
    "file_path string, line_no bigint, line_text string, delivered_at timestamp_ntz"
)
EXPORT_TABLES = ("catalog_lines", "forced_lines", "object_lines")
SCHEMAS = {
    **dict.fromkeys(EXPORT_TABLES, LINE_SCHEMA),
    "exposure_lines": LINE_SCHEMA,
    "csv_files": "file_path string, file_text string, delivered_at timestamp_ntz",
    "csv_file_changes": "change_id bigint, file_path string, file_text string",
    "selection_cuts": (
        "cut_id bigint, cut_name string, field_no int, comparison string, "
        "threshold double, upper_threshold double, empty_as double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three export tables, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in EXPORT_TABLES}


def read_join_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the measurement and object line tables."""
    return read_table(spark, data_dir, "forced_lines"), read_table(
        spark, data_dir, "object_lines"
    )


def union_tables(
    tables: Mapping[str, DataFrame], source_col: str = "source_table"
) -> DataFrame:
    """Union tables by column name, recording each row's source table in ``source_col``."""
    labelled_dfs = [
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def split_into_batches(
    df: DataFrame, key_cols: Sequence[str], n_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split a backlog into named batches so that an interrupted merge can resume at the unfinished batch.

    Batches are ranges of the last column in ``key_cols``, an integer, so that scans can skip other batches.
    Each name includes a fingerprint of the batch's keys, so a batch that gains a row is treated as new.
    """
    range_col = F.col(key_cols[-1])
    min_value, max_value = df.agg(F.min(range_col), F.max(range_col)).first()
    if min_value is None:
        return
    bounds = [
        min_value + (max_value - min_value + 1) * i // n_batches
        for i in range(n_batches + 1)
    ]
    for start, end in pairwise(sorted(set(bounds))):
        batch_df = df.where(range_col.between(start, end - 1))
        yield f"backlog-{start}-{fingerprint(batch_df.select(*key_cols))}", batch_df


def fingerprint(rows: DataFrame) -> str:
    """Compute an order-independent fingerprint of the rows. Hashes are summed so duplicates do not cancel out."""
    return "{}-{}".format(
        *rows.agg(F.count("*"), exact_sum(F.xxhash64(*rows.columns))).first()
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
