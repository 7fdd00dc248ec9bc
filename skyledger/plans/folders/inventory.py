"""File, byte and line counts for a folder tree of small files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.fields import has_fields
from skyledger.functions.paths import parent_folder, is_hidden, normalize_uri
from skyledger.operators.aggregates import conditional_counts
from skyledger.plans.folders.sums import (
    DELIMITER,
    filter_visible_files,
    with_second_value,
)
from skyledger.sinks.scratch import write_and_read_back
from skyledger.sources.listing import Paths
from skyledger.sources.text import read_lines

_MIN_FIELDS = 3


def count_files(files: DataFrame) -> DataFrame:
    """Count visible and hidden files per folder, plus bytes, empty files and unterminated files among the visible."""
    text = F.col("file_text")
    is_visible = ~is_hidden(F.col("file_path"))
    conditions = {
        "files": is_visible,
        "empty": is_visible & (text == ""),
        "unterminated": is_visible & (text != "") & ~text.endswith("\n"),
        "hidden": ~is_visible,
    }
    n_bytes = F.sum(F.when(is_visible, F.octet_length(text)).otherwise(0)).alias(
        "n_bytes"
    )
    return files.groupBy(parent_folder(F.col("file_path")).alias("folder")).agg(
        *conditional_counts(conditions), n_bytes
    )


def write_line_table(files: DataFrame, table_path: str) -> DataFrame:
    """Split all visible files on line feeds and write the numbered lines to a new Parquet table.

    The rebalance hint controls output file size. Applying it before exploding into lines shuffles
    less data and keeps each file's lines together.
    """
    lines = _explode_lines(
        filter_visible_files(files).select("file_path", "file_text").hint("rebalance"),
        F.col("file_text"),
    )
    return write_and_read_back(
        with_second_value(lines, F.col("line_text"), "second_value"), table_path
    )


def split_text_lines(files: DataFrame) -> DataFrame:
    """Split all visible files into lines on LF, CRLF or CR, matching Spark's text reader."""
    line_feed = F.lit("\n")
    return _explode_lines(
        filter_visible_files(files),
        F.replace(
            F.replace("file_text", F.lit("\r\n"), line_feed), F.lit("\r"), line_feed
        ),
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """Count total lines, blank lines and lines with fewer than three fields per file."""
    line = F.col("line_text")
    conditions = {
        "blank": line == "",
        "short": ~has_fields(line, _MIN_FIELDS, DELIMITER),
    }
    return lines.groupBy("file_path").agg(
        F.count("*").alias("n_lines"), *conditional_counts(conditions)
    )


def run_line_count_job(spark: SparkSession, paths: Paths) -> DataFrame:
    """Run ``count_lines`` on text files."""
    return count_lines(read_lines(spark, paths)).withColumn(
        "file_path", normalize_uri(F.col("file_path"))
    )


def _explode_lines(files: DataFrame, text: Column) -> DataFrame:
    """Explode ``text`` into numbered lines, keeping the segment after the last line feed only if non-empty."""
    split_files = files.select("file_path", F.split(text, "\n").alias("pieces"))
    line_no = (F.col("index") + 1).cast("bigint")
    return (
        split_files.withColumn("n_pieces", F.size("pieces"))
        .select(
            "file_path",
            "n_pieces",
            F.posexplode_outer("pieces").alias("index", "line_text"),
        )
        .filter((line_no < F.col("n_pieces")) | (F.col("line_text") != ""))
        .select("file_path", line_no.alias("line_no"), "line_text")
    )
