"""Queries on the ``csv_files`` table. Writes go to scratch space unless ``output`` is given."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.folders import inventory, report, sums
from skyledger.plans.folders.refresh import FileSumTable
from skyledger.sinks.scratch import new_scratch_path
from skyledger.sources.tables import split_into_batches, read_table


def file_sum_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum the second field of every file and write one report line per file."""
    file_sums = sums.sum_files(_read_files(spark, data_dir))
    return report.save_report(
        file_sums, output or new_scratch_path(spark, "file-sums")
    ).sums


def file_sum_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every file, including any unterminated last line, and report that line's contribution."""
    file_sums = sums.include_unterminated_lines(
        sums.sum_files(_read_files(spark, data_dir))
    )
    return file_sums.select("file_path", "n_values", "total", "tail_value")


def folder_sum_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the per-file sums to every level of the folder tree."""
    return sums.roll_up_by_folder(sums.sum_files(_read_files(spark, data_dir)))


def file_sum_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Load the per-file sums and update them incrementally from the ``csv_file_changes`` table."""
    table = FileSumTable(spark, output or new_scratch_path(spark, "current-sums"))
    table.load(_read_files(spark, data_dir))
    for batch_name, changes in split_into_batches(
        read_table(spark, data_dir, "csv_file_changes"), ["change_id"], n_batches
    ):
        table.apply(batch_name, changes)
    return table.current()


def file_line_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the small files into a single table of numbered lines."""
    return inventory.write_line_table(
        _read_files(spark, data_dir), output or new_scratch_path(spark, "file-lines")
    )


def folder_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes per folder, along with empty, unterminated and hidden files."""
    return inventory.count_files(_read_files(spark, data_dir))


def text_scan_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines as the catalogue job and the join job would read them."""
    return inventory.count_lines(
        inventory.split_text_lines(_read_files(spark, data_dir))
    )


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_files")
