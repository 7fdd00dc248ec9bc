"""Ingestion of delivered text files into the Parquet tables that the queries read."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from skyledger.sinks.filesystem import publish_once, require_absent
from skyledger.sources.listing import Paths
from skyledger.sources.tables import EXPORT_TABLES, table_path
from skyledger.sources.text import read_file_table, read_line_table

READERS = {
    **dict.fromkeys((*EXPORT_TABLES, "exposure_lines"), read_line_table),
    "csv_files": read_file_table,
}


def archive_files(
    spark: SparkSession, data_dir: str, paths_by_table: Mapping[str, Paths]
) -> None:
    """Ingest the files for each entry of ``paths_by_table`` into a new table of that name in ``data_dir``."""
    for name in paths_by_table:
        if name not in READERS:
            raise ValueError(
                f"no table {name!r} is made from files; choose from {list(READERS)}"
            )
        require_absent(spark, table_path(data_dir, name))
    for name, paths in paths_by_table.items():
        publish_once(
            spark, table_path(data_dir, name), READERS[name](spark, paths).write.parquet
        )
