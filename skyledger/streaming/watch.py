"""Streaming jobs that watch landing folders for new text files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.catalog.cuts import STANDARD_CUTS, CatalogCuts
from skyledger.plans.photometry.incremental import union_join_inputs
from skyledger.sources.listing import Paths
from skyledger.sources.text import read_lines
from skyledger.streaming import jobs
from skyledger.streaming.sources import stream_lines, stream_file_paths

# A job and its input stream.
Watch = tuple[jobs.StreamJob, DataFrame]


def cuts(
    spark: SparkSession, catalog: str, output: str, bounds: CatalogCuts = STANDARD_CUTS
) -> Watch:
    """Update the catalogue cut counts and append the high IDs."""
    return jobs.CutReportStream(spark, output, bounds), stream_lines(spark, catalog)


def file_sums(spark: SparkSession, folder: str, output: str) -> Watch:
    """Append a report line with the sum of each file."""
    return jobs.FolderSumStream(spark, output, folder), stream_file_paths(spark, folder)


def join(spark: SparkSession, measurements: str, objects: Paths, output: str) -> Watch:
    """Join incoming measurements with a complete, static object export."""
    return jobs.JoinExportStream(
        spark, output, read_lines(spark, objects)
    ), stream_lines(spark, measurements)


def two_sided_join(
    spark: SparkSession, measurements: str, objects: str, output: str
) -> Watch:
    """Join measurements and objects that arrive within three days of each other."""
    stream_df = union_join_inputs(
        stream_lines(spark, measurements), stream_lines(spark, objects)
    )
    return jobs.TwoSidedJoinStream(spark, output), stream_df


def daily_deliveries(spark: SparkSession, measurements: str, output: str) -> Watch:
    """Track the line count, blank or short line count and mean flux per delivery day."""
    return jobs.DailyDeliveryStream(spark, output), stream_lines(spark, measurements)


def flux_totals(spark: SparkSession, measurements: str, output: str) -> Watch:
    """Maintain each object's running measurement count, mean flux and latest flux."""
    return jobs.FluxTotalStream(spark, output), stream_lines(spark, measurements)


WATCHES: tuple[Callable[..., Watch], ...] = (
    cuts,
    file_sums,
    join,
    two_sided_join,
    daily_deliveries,
    flux_totals,
)
