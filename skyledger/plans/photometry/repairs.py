"""Joins that fix two limitations of the plain join: fan-out from duplicates and mismatched key formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.aggregates import latest_per_key
from skyledger.operators.joins import join_on_key, materialize_unless_small
from skyledger.plans.lightcurves.curves import get_latest_lines
from skyledger.plans.photometry.audit import find_key_format_conflicts, parse_key_as_id
from skyledger.plans.photometry.join import (
    forced_records,
    joined_line,
    object_records,
    join_records,
)
from skyledger.sinks.filesystem import require_absent
from skyledger.sinks.text import export_lines
from skyledger.sources.exports import DELIVERY_ORDER, KEY, positions


def export_current_join(
    forced_lines: DataFrame, object_lines: DataFrame, output: str
) -> DataFrame:
    """Export one joined line per object and exposure, using the latest flux and latest valid position."""
    require_absent(forced_lines.sparkSession, output)
    position_lines = positions(object_lines).select(KEY, *DELIVERY_ORDER, "line_text")
    objects = materialize_unless_small(
        object_records(latest_per_key(position_lines, [KEY], DELIVERY_ORDER))
    )
    forced = materialize_unless_small(
        get_latest_lines(forced_lines, "psf_flux").select(KEY, "psf_flux")
    )
    return export_lines(join_records(forced, objects), "joined_line", output)


def join_key_variants(forced_lines: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Return ``object_id``, ``object_key`` and ``joined_line`` for pairs whose keys format the same id differently.

    The joined line uses the measurement's key. Only objects whose id has several key formats are joined.
    There are usually few of them, in which case the measurements are not shuffled.
    """
    forced, objects = (
        records.withColumn("object_id", parse_key_as_id()).filter(
            F.col("object_id").isNotNull()
        )
        for records in (forced_records(forced_lines), object_records(object_lines))
    )
    conflicting_ids = materialize_unless_small(
        find_key_format_conflicts(forced_lines, object_lines)
        .select("object_id")
        .distinct()
    )
    candidate_objects = materialize_unless_small(
        join_on_key(
            objects.withColumnRenamed(KEY, "object_key"),
            conflicting_ids,
            "object_id",
            "left_semi",
        )
    )
    pairs = join_on_key(forced, candidate_objects, "object_id").filter(
        F.col(KEY) != F.col("object_key")
    )
    return pairs.select("object_id", "object_key", joined_line().alias("joined_line"))
