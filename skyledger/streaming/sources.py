"""Streaming sources for incoming text files and for replaying archived tables in a backfill."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skyledger.sinks.filesystem import (
    list_child_names,
    make_folder,
    publish_once,
    get_size_bytes,
)
from skyledger.sources.listing import count_listed_files, find_hidden_folders
from skyledger.sources.tables import read_table, table_path
from skyledger.sources.text import (
    VISIBLE_FILES,
    scan_to_lines,
    scan_text_files,
    scanned_file_path,
)

# Each batch is split into one file per core, unless the files would have fewer rows than this.
_MIN_TASK_ROWS = 25_000
_MAX_SPOOLED_BYTES = 1 << 30
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the lines of new files under ``folder``, using file modification time as ``delivered_at``."""
    _require_no_hidden_folders(spark, folder)
    return scan_to_lines(
        _file_stream_reader(spark, files_per_batch).load(
            folder, "text", **VISIBLE_FILES
        )
    )


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``file_path`` of new files under ``folder``. An empty file triggers a batch but yields no row."""
    _require_no_hidden_folders(spark, folder)
    files_df = _file_stream_reader(spark, files_per_batch).load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **VISIBLE_FILES
    )
    return files_df.select(scanned_file_path())


def replay_table(
    spark: SparkSession, data_dir: str, table: str, spool_dir: str, n_batches: int = 3
) -> DataFrame:
    """Replay all rows of an archived table, unchanged, as a stream of about ``n_batches`` micro-batches.

    Files may be added to the table between runs, but not modified. The file source reads whole files,
    so if a small table starts with fewer files than batches, only those initial files are split, once,
    into smaller files under ``spool_dir``. The stream always monitors both locations and takes each
    source file's rows from exactly one of them.
    """
    table_df = read_table(spark, data_dir, table)
    spool_path = f"{spool_dir}/{table}"
    path_hash = F.xxhash64(scanned_file_path())
    n_files = count_listed_files(table_df)

    def write_spool(target_path: str) -> None:
        if (
            n_files >= n_batches
            or get_size_bytes(spark, table_path(data_dir, table)) > _MAX_SPOOLED_BYTES
        ):
            make_folder(spark, target_path)
            return
        rows_per_batch = math.ceil(table_df.count() / n_batches)
        rows_per_task = max(
            rows_per_batch // spark.sparkContext.defaultParallelism, _MIN_TASK_ROWS
        )
        writer = table_df.withColumn("origin", path_hash).write.option(
            "maxRecordsPerFile", min(rows_per_batch, rows_per_task)
        )
        writer.partitionBy("origin").parquet(target_path)

    def read_parquet_stream(path: str, n_existing_files: int) -> DataFrame:
        return (
            _file_stream_reader(spark, max(1, math.ceil(n_existing_files / n_batches)))
            .schema(table_df.schema)
            .parquet(path)
        )

    publish_once(spark, spool_path, write_spool)
    spooled_hashes = [
        int(folder.removeprefix("origin="))
        for folder in list_child_names(spark, spool_path)
    ]
    # Use a glob so that the table path can be either a single file or a folder.
    unspooled_df = read_parquet_stream(
        table_path(data_dir, f"{{{table}}}"), n_files
    ).filter(~path_hash.isin(spooled_hashes))
    n_spool_files = count_listed_files(
        spark.read.schema(table_df.schema).parquet(spool_path)
    )
    return unspooled_df.unionByName(
        read_parquet_stream(f"{spool_path}/*/part-*", n_spool_files)
    )


def _require_no_hidden_folders(spark: SparkSession, folder: str) -> None:
    """Raise if hidden folders contain input files: Spark skips them, and a stream can have only one root path."""
    hidden_folders = list(find_hidden_folders(spark, folder))
    if hidden_folders and count_listed_files(scan_text_files(spark, hidden_folders)):
        raise ValueError(
            f"a watch cannot see the files in {hidden_folders}; rename folders that start with '_' or '.'"
        )


def _file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default Spark ignores new files that are over a week older than the latest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
