"""Text file readers. Large files are split across tasks; compressed files are decompressed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.paths import normalize_uri
from skyledger.sinks.scratch import materialize
from skyledger.sources.listing import Paths, list_files, resolve_scan_roots

# Reader options that list files recursively and exclude hidden files.
VISIBLE_FILES = {"recursiveFileLookup": True, "pathGlobFilter": "[^_.]*"}


def scan_text_files(
    spark: SparkSession, paths: Paths, **options: str | int
) -> DataFrame:
    """Scan all non-hidden files under ``paths`` with Spark's text source."""
    return (
        spark.read.options(**VISIBLE_FILES | options)
        .format("text")
        .load(resolve_scan_roots(spark, paths))
    )


def scanned_file_path() -> Column:
    """Return the scanned file's ``file_path``, normalized to match ``list_files``."""
    return normalize_uri(F.col("_metadata.file_path")).alias("file_path")


def modified_at() -> Column:
    """Return the scanned file's modification time as a TIMESTAMP_NTZ in UTC."""
    since_epoch = F.unix_micros(F.col("_metadata.file_modification_time")) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def scan_to_lines(scan_df: DataFrame) -> DataFrame:
    """Project a batch or streaming text scan to ``file_path`` (a URI), ``line_text`` and ``delivered_at``."""
    return scan_df.select(
        "_metadata.file_path",
        F.col("value").alias("line_text"),
        modified_at().alias("delivered_at"),
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one row per line, including blank lines. Line endings may be LF, CR or CRLF."""
    return scan_to_lines(scan_text_files(spark, paths))


def read_line_table(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files into the line table schema, using their modification time as ``delivered_at``.

    Lines are numbered within each file split, then offset by the line counts of the preceding
    splits, so no file has to be processed by a single task.
    """
    split_keys = ["file_path", "file_block_start"]
    lines_df = materialize(
        scan_text_files(spark, paths).select(
            *[f"_metadata.{name}" for name in split_keys],
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line_text"),
            modified_at().alias("delivered_at"),
        )
    )
    running_line_count = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = (
        lines_df.groupBy(split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("row_id").alias("last_row_id"))
        .select(
            *split_keys,
            normalize_uri(F.col("file_path")).alias("readable"),
            (running_line_count - F.col("last_row_id")).alias("shift"),
        )
    )
    return lines_df.join(materialize(offsets_df), split_keys).select(
        F.col("readable").alias("file_path"),
        (F.col("row_id") + F.col("shift")).alias("line_no"),
        "line_text",
        "delivered_at",
    )


def read_file_table(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each small file as one row with its full ``file_text``. Empty files have a null ``delivered_at``."""
    non_empty_df = scan_text_files(spark, paths, wholetext=True).select(
        scanned_file_path(),
        F.col("value").alias("file_text"),
        modified_at().alias("delivered_at"),
    )
    return non_empty_df.unionByName(
        list_empty_files(spark, paths).withColumn("file_text", F.lit("")),
        allowMissingColumns=True,
    )


def list_empty_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the ``file_path`` of zero-byte files, which Spark scans skip. No file is opened."""
    scan_df = (
        spark.read.options(**VISIBLE_FILES)
        .format("binaryFile")
        .load(resolve_scan_roots(spark, paths))
    )
    return list_files(scan_df).join(
        scan_df.select(scanned_file_path()), "file_path", "left_anti"
    )
