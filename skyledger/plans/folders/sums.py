"""Sum the second field of every line per file, for files stored as one row each.

Only line feeds terminate a line. Text after the last line feed may have been truncated in transfer,
so it is not summed. Blank lines are skipped; lines with a non-integer second field are rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.fields import extract_field, integer
from skyledger.functions.paths import ancestor_folders, parent_folder, is_hidden
from skyledger.operators.aggregates import EXACT_SUM_TYPE

DELIMITER = ","

# Matches each non-blank terminated line and captures its second field if it is an integer.
_SECOND_VALUE_PATTERN = r"(?dm)^(?!\r?\n)[^,\n]*+(?:,([+-]?[0-9]++)(?=[,\n]))?[^\n]*+\n"


def filter_visible_files(files: DataFrame) -> DataFrame:
    """Filter out rows whose ``file_path`` refers to a hidden file."""
    return files.filter(~is_hidden(F.col("file_path")))


def with_second_value(df: DataFrame, line: Column, output_col: str) -> DataFrame:
    """Add the line's second field as an integer column, or null if it cannot be parsed.

    Extraction and parsing are separate steps so that the field is extracted only once.
    """
    return df.withColumn(output_col, extract_field(line, 2, DELIMITER)).withColumn(
        output_col, integer(F.col(output_col))
    )


def sum_files(files: DataFrame) -> DataFrame:
    """Replace each visible file's ``file_text`` with its aggregates, without a shuffle.

    ``n_values``, the exact ``total`` and ``n_rejected`` cover terminated lines only.
    ``tail_value`` is the value of an unterminated last line. Null text yields null aggregates.
    """
    digits = F.regexp_extract_all("file_text", F.lit(_SECOND_VALUE_PATTERN))
    values = F.array_compact(
        F.transform("digits", lambda text: F.when(text != "", text.try_cast("bigint")))
    )
    return (
        with_second_value(
            filter_visible_files(files),
            F.substring_index("file_text", "\n", -1),
            "tail_value",
        )
        .withColumn("digits", digits)
        .withColumn("values", values)
        .select(
            *files.drop("file_text").columns,
            F.array_size("values").cast("bigint").alias("n_values"),
            F.aggregate(
                "values", F.lit(0).cast(EXACT_SUM_TYPE), lambda acc, value: acc + value
            ).alias("total"),
            (F.array_size("digits") - F.array_size("values"))
            .cast("bigint")
            .alias("n_rejected"),
            "tail_value",
        )
    )


def include_unterminated_lines(file_sums: DataFrame) -> DataFrame:
    """Include the value of each file's unterminated last line in ``n_values`` and ``total``."""
    tail_value = F.col("tail_value")
    return file_sums.withColumns(
        {
            "n_values": F.col("n_values") + tail_value.isNotNull().cast("int"),
            "total": F.col("total") + F.coalesce(tail_value, F.lit(0)),
        }
    )


def roll_up_by_folder(file_sums: DataFrame) -> DataFrame:
    """Return each folder's file count and total, including subfolders. The empty path is the root."""
    direct_totals = file_sums.groupBy(
        parent_folder(F.col("file_path")).alias("folder")
    ).agg(F.count("*").alias("n_files"), F.sum("total").alias("total"))
    return (
        direct_totals.withColumn("folder", F.explode(ancestor_folders(F.col("folder"))))
        .groupBy("folder")
        .agg(F.sum("n_files").alias("n_files"), F.sum("total").alias("total"))
    )
