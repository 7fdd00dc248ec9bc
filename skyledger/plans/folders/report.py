"""The folder job: write one report line per file with the sum of its second field."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.folders.scan import sum_text_files
from skyledger.plans.folders.sums import include_unterminated_lines
from skyledger.sinks.filesystem import require_absent
from skyledger.sinks.scratch import materialize
from skyledger.sinks.text import write_lines
from skyledger.sources.listing import Paths

log = logging.getLogger(__name__)

# Separates the file path from its sum in a report line.
REPORT_SEPARATOR = ": sum of values 2d field = "


@dataclass(frozen=True)
class FolderReport:
    """Folder job result: the file count and each file's ``total``, ``n_rejected`` and written ``report_line``."""

    n_files: int
    sums: DataFrame


def report_line() -> Column:
    """Format a file's path and total as a report line."""
    return F.concat("file_path", F.lit(REPORT_SEPARATOR), F.col("total").cast("string"))


def run_folder_job(
    spark: SparkSession,
    paths: Paths,
    output: str,
    strict: bool = False,
    count_unterminated: bool = False,
) -> FolderReport:
    """Run ``save_report`` on text files. Set ``count_unterminated`` to include last lines without a line feed."""
    sums = sum_text_files(spark, paths)
    return save_report(
        include_unterminated_lines(sums) if count_unterminated else sums, output, strict
    )


def save_report(sums: DataFrame, output: str, strict: bool = False) -> FolderReport:
    """Write one report line per file to the new folder ``output``, computing the sums only once.

    With ``strict``, a rejected line or a sum that overflows 64 bits fails the job before the report is written.
    """
    require_absent(sums.sparkSession, output)
    report = materialize(sums.select("file_path", "total", "n_rejected")).withColumn(
        "report_line", report_line()
    )
    if strict:
        invalid_row = report.filter(
            (F.col("n_rejected") > 0) | F.col("total").try_cast("bigint").isNull()
        ).first()
        if invalid_row:
            reason = (
                f"{invalid_row.n_rejected} rejected line(s)"
                if invalid_row.n_rejected
                else "a sum beyond 64 bits"
            )
            raise ValueError(f"{invalid_row.file_path} has {reason}")
    n_files = write_lines(report, "report_line", output)
    log.info("saved the sums of %d files to %s", n_files, output)
    return FolderReport(n_files, report)
