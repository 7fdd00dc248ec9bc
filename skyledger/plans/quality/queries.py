"""Data quality queries on all three line tables. Writes use a scratch path when ``output`` is omitted."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.quality import deliveries
from skyledger.sinks.scratch import new_scratch_path
from skyledger.sources.tables import read_exports, read_table


def export_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every line that the catalogue job or the join job would reject, with the rejection reason."""
    table_path = output or new_scratch_path(spark, "quarantine")
    return deliveries.quarantine_lines(read_exports(spark, data_dir), table_path).lines


def export_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivered file for blank, ragged, duplicate and overlong lines."""
    return deliveries.profile_files(read_exports(spark, data_dir))


def resent_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were fully or partially resent under a new name and are therefore double-counted."""
    return deliveries.count_resent_lines(read_exports(spark, data_dir))


def forced_file_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for each measurement file, of any size, to reconcile against the sender's."""
    return deliveries.compute_control_totals(
        read_table(spark, data_dir, "forced_lines")
    )
