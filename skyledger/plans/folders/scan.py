"""Sum the second field of each file, reading line by line to support files of any size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.paths import normalize_uri
from skyledger.operators.aggregates import exact_sum
from skyledger.plans.folders.sums import DELIMITER, with_second_value
from skyledger.sinks.scratch import materialize
from skyledger.sources.listing import Paths, list_files, literal_path
from skyledger.sources.text import scan_text_files, scanned_file_path

# File extensions that Spark recognises as compressed.
_COMPRESSED_EXTENSIONS = (
    "gz",
    "gzip",
    "bz2",
    "deflate",
    "lz4",
    "snappy",
    "zst",
    "zstd",
)
_BYTE_ORDER_MARK_BYTES = 3
# Splitting a file on the delimiter merges lines that lack one, so only do it if they total at most this many bytes.
_MAX_UNDELIMITED_BYTES = 8 << 20
# Hadoop's reader skips lines whose byte length, including the line feed, is at or above this setting.
_MAX_LINE_LENGTH_SETTING = "mapreduce.input.linerecordreader.line.maxlength"


def sum_text_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Compute the result of ``sums.sum_files`` directly from plain or compressed files, including empty ones.

    Large files are split across tasks, each emitting one partial aggregate. The text reader does not
    report whether the last line ended in a line feed, so this is inferred from the byte count: assuming
    one line feed per line exceeds the file size by one byte if and only if the last one is missing.
    """
    lines = scan_text_files(spark, paths, lineSep="\n")
    file_stats = materialize(_aggregate_per_file(lines))
    file_stats = file_stats.join(
        _detect_truncated_compressed_files(file_stats, paths), "file_path", "left"
    )
    extra_bytes = F.col("n_bytes") - F.col("file_size")
    is_unterminated = F.coalesce(
        "is_cut_off",
        ~_is_compressed() & extra_bytes.isin(1, 1 - _BYTE_ORDER_MARK_BYTES),
    )
    tail_value = F.when(is_unterminated, F.col("last_value"))
    sums = file_stats.select(
        "file_path",
        (F.col("n_values") - tail_value.isNotNull().cast("int")).alias("n_values"),
        (F.col("total") - F.coalesce(tail_value, F.lit(0))).alias("total"),
        (
            F.col("n_rejected") - (is_unterminated & F.col("last_rejected")).cast("int")
        ).alias("n_rejected"),
        tail_value.alias("tail_value"),
    )
    return (
        list_files(lines)
        .join(sums, "file_path", "left")
        .fillna(0, ["n_values", "total", "n_rejected"])
    )


def _aggregate_per_file(lines: DataFrame) -> DataFrame:
    """Compute per-file totals, along with the last line's byte length, value and rejection status."""
    line, amount = F.col("value"), F.col("amount")
    is_rejected = amount.isNull() & ~line.isin("", "\r")
    lines_with_metadata = lines.select(
        F.col("_metadata.file_path").alias("uri"),
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row_id"),
        line,
    )
    split_stats = (
        with_second_value(lines_with_metadata, line, "amount")
        .groupBy("uri", "file_size", "file_block_start")
        .agg(
            F.sum(F.octet_length(line) + 1).alias("n_bytes"),
            F.sum(F.when(~line.contains(DELIMITER), F.octet_length(line) + 1)).alias(
                "n_undelimited"
            ),
            F.max_by(F.octet_length(line), "row_id").alias("last_bytes"),
            F.count(amount).alias("n_values"),
            exact_sum(amount).alias("total"),
            F.count_if(is_rejected).alias("n_rejected"),
            F.max_by(amount, "row_id").alias("last_value"),
            F.max_by(is_rejected, "row_id").alias("last_rejected"),
        )
    )
    return split_stats.groupBy(
        normalize_uri(F.col("uri")).alias("file_path"), "file_size"
    ).agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_bytes", "n_undelimited", "n_values", "total", "n_rejected")
        ],
        *[
            F.max_by(name, "file_block_start").alias(name)
            for name in ("last_bytes", "last_value", "last_rejected")
        ],
    )


def _is_compressed() -> Column:
    return F.substring_index("file_path", ".", -1).isin(*_COMPRESSED_EXTENSIONS)


def _detect_truncated_compressed_files(
    file_stats: DataFrame, paths: Paths
) -> DataFrame:
    """Flag compressed files that lack a trailing line feed (``is_cut_off``).

    Listings do not report uncompressed size, so the files are rescanned. Splitting on the delimiter
    counts one byte more than splitting on line feeds if and only if the file ends in a line feed.

    Rare files with long undelimited runs would not fit in memory that way. They are instead read with
    a maximum line length that admits a line as long as their last only if it has no line feed.
    """
    undelimited_files = file_stats.filter(
        _is_compressed() & (F.col("n_undelimited") > _MAX_UNDELIMITED_BYTES)
    )
    files_by_last_line_length = (
        undelimited_files.groupBy("last_bytes")
        .agg(F.collect_list("file_path"))
        .collect()
    )
    segments = scan_text_files(
        file_stats.sparkSession,
        paths,
        lineSep=DELIMITER,
        pathGlobFilter=f"*.{{{','.join(_COMPRESSED_EXTENSIONS)}}}",
    )
    truncation_flags = (
        segments.filter(
            ~scanned_file_path().isin(
                [path for _, files in files_by_last_line_length for path in files]
            )
        )
        .groupBy("_metadata.file_path")
        .agg(F.sum(F.octet_length("value") + 1).alias("n_bytes_by_delimiter"))
        .withColumn("file_path", normalize_uri(F.col("file_path")))
        .join(file_stats, "file_path")
        .select(
            "file_path",
            (F.col("n_bytes") >= F.col("n_bytes_by_delimiter")).alias("is_cut_off"),
        )
    )
    for n_bytes, files in files_by_last_line_length:
        read_options = {_MAX_LINE_LENGTH_SETTING: n_bytes + 1}
        short_lines = scan_text_files(
            file_stats.sparkSession,
            list(map(literal_path, files)),
            lineSep="\n",
            **read_options,
        )
        truncation_flags = truncation_flags.union(
            short_lines.filter(F.octet_length("value") == n_bytes).select(
                scanned_file_path(), F.lit(True)
            )
        )
    return truncation_flags
