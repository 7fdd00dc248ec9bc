"""Text output with one line per row, written in parallel by all tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.sinks.filesystem import list_child_names, require_absent

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


def write_lines(rows: DataFrame, column: str, folder: str) -> int:
    """Write one column as text to a new folder and return the number of lines written.

    Raises ``FileExistsError`` without modifying the folder if it already exists.
    """
    require_absent(rows.sparkSession, folder)
    observation = Observation()
    lines_df = rows.select(
        _escape_leading_bom(F.col(column).cast("string")).alias(column)
    )
    lines_df.observe(observation, F.count("*").alias("n_lines")).write.text(folder)
    return observation.get["n_lines"]


def write_line_folders(
    rows: DataFrame, column: str, folder: str, by: Sequence[str]
) -> None:
    """Write one column as text to a new folder, partitioned by the ``by`` columns.

    Small partitions get one file each, while skewed ones are split across tasks. Lines starting with a
    byte order mark (BOM) are sorted last because readers strip a BOM at the start of a file.
    """
    require_absent(rows.sparkSession, folder)
    lines_df = rows.select(*by, column).hint("rebalance", *by)
    lines_df.sortWithinPartitions(
        *by, F.col(column).startswith(_BYTE_ORDER_MARK)
    ).write.partitionBy(*by).text(folder)


def read_saved_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read text output from a folder. ``schema`` lists the line column followed by any partition columns."""
    reader = spark.read.schema(schema)
    return reader.text(folder) if list_child_names(spark, folder) else reader.parquet()


def export_lines(rows: DataFrame, column: str, folder: str) -> DataFrame:
    """Write one column as text to a new folder and read the saved lines back."""
    write_lines(rows, column, folder)
    return read_saved_lines(rows.sparkSession, folder, f"{column} string")


def _escape_leading_bom(line: Column) -> Column:
    """Double a leading BOM on each partition's first line, since readers strip one at the start of a file."""
    is_first_line = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    needs_escape = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    return F.when(needs_escape, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line)
