from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import LINE_SCHEMA, SCHEMAS, literal_table, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def march_datetime(day: int, hour: int = 0, microsecond: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, microsecond=microsecond)


def make_file_rows(
    path: str, lines: Iterable[str], timestamp: datetime | None = None
) -> list[tuple]:
    """Build the line-table rows for one file."""
    return [
        (path, line_no, line, timestamp) for line_no, line in enumerate(lines, start=1)
    ]


def make_line_table(spark: SparkSession, *files: Sequence[tuple]) -> DataFrame:
    return literal_table(spark, [row for rows in files for row in rows], LINE_SCHEMA)


def make_single_file_table(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return make_line_table(spark, make_file_rows("lines.csv", lines, march_datetime(1)))


def make_catalog_line(
    object_id="1",
    ra="10",
    shape="0.5",
    others: dict[int, object] | None = None,
    width: int = 56,
) -> str:
    """Build a catalogue line with the given fields at their 1-based positions; all others default to ``7``."""
    values_by_position = {1: object_id, 3: ra, 55: shape, **(others or {})}
    return ",".join(
        str(values_by_position.get(position, 7)) for position in range(1, width + 1)
    )


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write all tables to the folder as Parquet; unspecified tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(folder), name)
        )
    return str(folder)
