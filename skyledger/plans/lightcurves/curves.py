"""Build light curves and deduplicate measurements by object and exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.aggregates import latest_per_key
from skyledger.operators.ordering import with_row_number_and_lag
from skyledger.sinks.filesystem import require_absent
from skyledger.sinks.scratch import materialize
from skyledger.sinks.text import write_lines
from skyledger.sources.exports import (
    DELIVERY_ORDER,
    EXPOSURE_ID,
    FORCED_TEXT,
    KEY,
    measurements_by_object,
)
from skyledger.sources.layout import parse_valid_lines


def build_light_curves(forced_lines: DataFrame) -> DataFrame:
    """Number each object's measurements by exposure, then flux, and add the flux change from the previous row."""
    steps = with_row_number_and_lag(
        measurements_by_object(forced_lines, EXPOSURE_ID), ["exposure_id"], "flux"
    )
    return steps.select(
        KEY,
        "step_no",
        "exposure_id",
        "flux",
        (F.col("flux") - F.col("previous")).alias("flux_change"),
    )


def get_latest_lines(
    forced_lines: DataFrame, value_col: str = "line_text"
) -> DataFrame:
    """Return ``value_col`` from the latest line for each object and exposure.

    ``n_versions`` is the number of lines before deduplication.
    """
    # The aggregation is sort-based, and sorting is much faster with the integer key first.
    dedup_keys = ["exposure_id", KEY]
    versions = parse_valid_lines(
        forced_lines, FORCED_TEXT.extended(EXPOSURE_ID)
    ).select(*dedup_keys, *DELIVERY_ORDER, value_col)
    latest = latest_per_key(
        versions, dedup_keys, DELIVERY_ORDER, F.count("*").alias("n_versions")
    )
    return latest.select(KEY, "exposure_id", value_col, "n_versions")


def export_latest(forced_lines: DataFrame, output: str) -> DataFrame:
    """Write the lines from ``get_latest_lines`` unchanged to a new measurement export and return them."""
    require_absent(forced_lines.sparkSession, output)
    latest_lines = materialize(get_latest_lines(forced_lines))
    write_lines(latest_lines, "line_text", output)
    return latest_lines
