"""Run the streaming jobs to completion over archived tables.

When called again with the same ``output``, each job resumes from its checkpoint. If ``output`` is
omitted, the job writes to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.catalog.cuts import STANDARD_CUTS, CatalogCuts
from skyledger.plans.photometry.incremental import union_join_inputs
from skyledger.sinks.scratch import new_scratch_path
from skyledger.sources.tables import read_table
from skyledger.streaming import jobs
from skyledger.streaming.sources import replay_table


def stream_cut_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: CatalogCuts = STANDARD_CUTS,
) -> DataFrame:
    """Update the catalogue cut counts and append the high IDs as lines arrive."""
    job = jobs.CutReportStream(
        spark, output or new_scratch_path(spark, "cut-stream"), cuts
    )
    return job.catch_up(_replay(job, data_dir, "catalog_lines"))


def stream_file_sums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append a report line with the sum of each file as it arrives."""
    job = jobs.FileSumStream(spark, output or new_scratch_path(spark, "sum-stream"))
    return job.catch_up(_replay(job, data_dir, "csv_files"))


def stream_join_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich incoming measurements with positions from the complete object export."""
    object_lines = read_table(spark, data_dir, "object_lines")
    job = jobs.JoinExportStream(
        spark, output or new_scratch_path(spark, "join-stream"), object_lines
    )
    return job.catch_up(_replay(job, data_dir, "forced_lines"))


def stream_two_sided_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the measurement and object streams, matching lines delivered within three days of each other."""
    job = jobs.TwoSidedJoinStream(
        spark, output or new_scratch_path(spark, "two-sided-stream")
    )
    return job.catch_up(
        union_join_inputs(
            _replay(job, data_dir, "forced_lines"),
            _replay(job, data_dir, "object_lines"),
        )
    )


def stream_daily_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the line count, blank or short line count and mean flux of measurements per delivery day."""
    job = jobs.DailyDeliveryStream(
        spark, output or new_scratch_path(spark, "delivery-stream")
    )
    return job.catch_up(_replay(job, data_dir, "forced_lines"))


def stream_object_flux_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each object's running measurement count, mean flux and latest flux."""
    job = jobs.FluxTotalStream(spark, output or new_scratch_path(spark, "flux-stream"))
    return job.catch_up(_replay(job, data_dir, "forced_lines"))


def _replay(job: jobs.StreamJob, data_dir: str, table: str) -> DataFrame:
    return replay_table(job.spark, data_dir, table, f"{job.output}/spool")
