"""Flux statistics by object and by sky region.

Measurements are aggregated to one row per key before being joined to objects, so no join here is skewed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.sphere import grid_floor, angular_separation
from skyledger.operators.joins import fits_broadcast, materialize_unless_small
from skyledger.plans.sky.objects import get_latest_objects
from skyledger.sources.exports import KEY, line_key, measurements, positions


def with_flux_summary(objects: DataFrame, forced_lines: DataFrame) -> DataFrame:
    """Add flux count, mean, standard deviation, min and max to each object, keeping those with no measurements."""
    summary = (
        measurements(forced_lines)
        .groupBy(KEY)
        .agg(
            F.count("*").alias("n_measurements"),
            F.avg("flux").alias("mean_flux"),
            F.stddev_samp("flux").alias("stddev_flux"),
            F.min("flux").alias("min_flux"),
            F.max("flux").alias("max_flux"),
        )
    )
    return objects.join(summary, KEY, "left").fillna(0, ["n_measurements"])


def search_cone(
    object_lines: DataFrame,
    forced_lines: DataFrame,
    ra: float,
    decl: float,
    radius: float,
) -> DataFrame:
    """Return the objects within ``radius`` degrees of a point, with their distance and measurement count.

    Only keys with at least one position in the cone can have their latest position there. If these keys
    are few enough to broadcast, a semi join filters both exports to them before any parsing or shuffle.
    """
    distance = angular_separation(F.col("ra"), F.col("decl"), F.lit(ra), F.lit(decl))
    candidate_keys = materialize_unless_small(
        positions(object_lines).filter(distance <= radius).select(KEY).distinct()
    )
    if fits_broadcast(candidate_keys):
        object_lines, forced_lines = (
            lines.join(candidate_keys, line_key() == F.col(KEY), "left_semi")
            for lines in (object_lines, forced_lines)
        )
    objects_in_cone = (
        get_latest_objects(object_lines)
        .withColumn("distance_deg", distance)
        .filter(F.col("distance_deg") <= radius)
    )
    return with_flux_summary(objects_in_cone, forced_lines).select(
        *objects_in_cone.columns, "n_measurements"
    )


def build_density_map(
    objects: DataFrame, forced_lines: DataFrame, cell_degrees: int
) -> DataFrame:
    """Return the object count, measurement count and mean measurement flux for each non-empty grid cell."""
    n_measurements = F.sum("n_measurements")
    return (
        _with_cell(with_flux_summary(objects, forced_lines), cell_degrees)
        .groupBy("ra_cell", "decl_cell")
        .agg(
            F.count("*").alias("n_objects"),
            n_measurements.alias("n_measurements"),
            F.try_divide(
                F.sum(F.col("mean_flux") * F.col("n_measurements")), n_measurements
            ).alias("mean_flux"),
        )
    )


def find_brightest_per_cell(
    objects: DataFrame, forced_lines: DataFrame, cell_degrees: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` measured objects by peak flux in each grid cell, breaking ties by ascending key.

    Spark applies the rank limit within each task before the shuffle, so a dense cell shuffles
    only a few rows per task.
    """
    peak_fluxes = (
        measurements(forced_lines).groupBy(KEY).agg(F.max("flux").alias("peak_flux"))
    )
    rank_window = Window.partitionBy("ra_cell", "decl_cell").orderBy(
        F.desc("peak_flux"), KEY
    )
    return (
        _with_cell(objects.join(peak_fluxes, KEY), cell_degrees)
        .select(
            "ra_cell",
            "decl_cell",
            F.row_number().over(rank_window).alias("place"),
            KEY,
            "peak_flux",
        )
        .filter(F.col("place") <= top_n)
    )


def _with_cell(objects: DataFrame, cell_degrees: int) -> DataFrame:
    return objects.withColumns(
        {
            f"{axis}_cell": grid_floor(F.col(axis), cell_degrees)
            for axis in ("ra", "decl")
        }
    )
