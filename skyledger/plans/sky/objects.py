"""Objects deduplicated to one position per key, taken from the latest object line with a valid position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.sphere import (
    ARCSECONDS_PER_DEGREE,
    ra_difference,
    angular_separation,
    is_valid_ra,
)
from skyledger.operators.aggregates import latest_per_key
from skyledger.operators.joins import join_on_key
from skyledger.sinks.keyed_table import KeyedTable
from skyledger.sinks.scratch import materialize
from skyledger.sources.exports import CATALOG, DELIVERY_ORDER, KEY, positions
from skyledger.sources.layout import parse_valid_lines

_SCHEMA = f"{KEY} string, ra double, decl double, delivered_at timestamp_ntz, file_path string, line_no bigint"


def get_latest_objects(object_lines: DataFrame) -> DataFrame:
    """Return the key and the latest valid ``ra`` and ``decl`` of each object."""
    return _get_latest_positions(positions(object_lines)).select(KEY, "ra", "decl")


class ObjectTable:
    """A persistent table of each object's latest position, independent of how the input is batched."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._table = KeyedTable(spark, table_path, _SCHEMA, _get_latest_positions)

    def apply(self, batch_name: str, object_lines: DataFrame) -> bool:
        """Upsert the lines with a valid position. Return False if the batch was already applied."""
        return self._table.upsert(batch_name, positions(object_lines))

    def current(self) -> DataFrame:
        """Return each object's current position with its source file and line number."""
        return self._table.read().select(KEY, "ra", "decl", "file_path", "line_no")


def reconcile(catalog_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Report whether each id is in the catalogue, the objects or both, and its maximum RA difference."""
    objects = materialize(objects.select(KEY, "ra"))
    catalog = parse_valid_lines(catalog_lines, CATALOG).select(
        F.col("object_id").cast("string").alias(KEY), "ra_ps"
    )
    combined = join_on_key(catalog, objects, KEY, "left").unionByName(
        objects, allowMissingColumns=True
    )
    ra, ra_ps = F.col("ra"), F.col("ra_ps")
    found_in = (
        F.when(F.count(ra) == 0, "catalog")
        .when(F.count(ra_ps) == 0, "object")
        .otherwise("both")
    )
    return combined.groupBy(KEY).agg(
        found_in.alias("found_in"),
        F.count(ra_ps).alias("n_catalog_lines"),
        F.max(F.when(is_valid_ra(ra_ps), ra_difference(ra, ra_ps))).alias("ra_gap"),
    )


def compute_refit_shifts(object_lines: DataFrame) -> DataFrame:
    """For each object moved by a refit, return its valid position count and maximum offset from the latest position."""
    valid_positions = materialize(positions(object_lines).drop("line_text"))
    latest_positions = _get_latest_positions(valid_positions).select(
        KEY, F.col("ra").alias("latest_ra"), F.col("decl").alias("latest_decl")
    )
    shift_arcsec = (
        angular_separation(*map(F.col, ("ra", "decl", "latest_ra", "latest_decl")))
        * ARCSECONDS_PER_DEGREE
    )
    return (
        join_on_key(
            valid_positions.select(KEY, "ra", "decl"), latest_positions, KEY, "left"
        )
        .groupBy(KEY)
        .agg(
            F.count("*").alias("n_positions"),
            F.max(shift_arcsec).alias("largest_shift_arcsec"),
        )
        .filter(F.col("largest_shift_arcsec") > 0)
    )


def _get_latest_positions(located: DataFrame) -> DataFrame:
    return latest_per_key(
        located.select(KEY, "ra", "decl", *DELIVERY_ORDER), [KEY], DELIVERY_ORDER
    )
