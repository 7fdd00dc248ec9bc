"""Load the catalogue into a typed Parquet table, so repeated queries avoid parsing and can use data skipping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sinks.loads import publish_load
from skyledger.sources.exports import CATALOG
from skyledger.sources.layout import Field, Kind, parse_lines

TYPED_CATALOG = CATALOG.extended(
    Field(2, "designation"), Field(5, "decl_ps", Kind.NUMBER, required=False)
)

_ORIGIN_SCHEMA = "file_path string, line_no bigint"
_LOADED_SCHEMA = f"{_ORIGIN_SCHEMA}, object_id bigint, designation string, ra_ps double, decl_ps double, ue1_sg double"
_QUARANTINE_SCHEMA = f"{_ORIGIN_SCHEMA}, reason string, line_text string"


def load_catalog(lines: DataFrame, table_path: str, load_name: str = "initial") -> bool:
    """Append valid lines to the table and quarantine invalid lines unmodified, in a single scan.

    Both are published atomically. Loads are idempotent per ``load_name``, and reusing a name for
    different input is rejected. Return whether this call performed the load.
    """
    is_valid = F.col("reason").isNull()
    parsed = parse_lines(lines, TYPED_CATALOG).select(
        "file_path",
        "line_no",
        *TYPED_CATALOG.names,
        "reason",
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        F.when(is_valid, "loaded").otherwise("quarantined").alias("status"),
    )
    return publish_load(
        [lines], table_path, load_name, parsed.write.partitionBy("status").parquet
    )


def read_loaded_catalog(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the typed rows from all loads."""
    return _read_by_status(spark, table_path, "loaded", _LOADED_SCHEMA)


def read_quarantined_catalog(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the quarantined lines from all loads, with their source location and rejection reason."""
    return _read_by_status(spark, table_path, "quarantined", _QUARANTINE_SCHEMA)


def _read_by_status(
    spark: SparkSession, table_path: str, status: str, schema: str
) -> DataFrame:
    df = spark.read.schema(f"{schema}, load string, status string").parquet(table_path)
    return df.filter(F.col("status") == status).drop("load", "status")
