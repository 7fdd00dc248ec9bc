"""Queries on the objects in ``object_lines``. Writes use a scratch path when ``output`` is omitted."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.spatial.tiles import build_quadtree_tiles
from skyledger.plans.sky import chunks, maps, matching
from skyledger.plans.sky.objects import (
    ObjectTable,
    get_latest_objects,
    reconcile,
    compute_refit_shifts,
)
from skyledger.sinks.scratch import new_scratch_path
from skyledger.sources.exports import LINE_ORIGIN
from skyledger.sources.tables import split_into_batches, read_join_inputs, read_table

# Objects within this separation may have blended fluxes.
BLEND_ARCSECONDS = 5.0


def sky_chunk_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition both exports into a pair of folders per sky chunk, so each pair can be joined independently."""
    output = output or new_scratch_path(spark, "chunks")
    chunks.export_chunks(*read_join_inputs(spark, data_dir), output)
    return chunks.read_chunked_lines(spark, output)


def object_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert the object lines in batches into a persistent table of latest positions."""
    table = ObjectTable(spark, output or new_scratch_path(spark, "objects"))
    for batch_name, lines in split_into_batches(
        read_table(spark, data_dir, "object_lines"), LINE_ORIGIN, n_batches
    ):
        table.apply(batch_name, lines)
    return table.current()


def catalog_object_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue with the objects by id, reporting ids missing from either side and RA differences."""
    return reconcile(
        read_table(spark, data_dir, "catalog_lines"), _objects(spark, data_dir)
    )


def position_refit_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects with conflicting positions, all of which the join would attach to their measurements."""
    return compute_refit_shifts(read_table(spark, data_dir, "object_lines"))


def object_flux_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's position and its flux count, mean, standard deviation, min and max."""
    return maps.with_flux_summary(
        _objects(spark, data_dir), read_table(spark, data_dir, "forced_lines")
    )


def cone_search(
    spark: SparkSession,
    data_dir: str,
    ra: float = 0.4,
    decl: float = -5.0,
    radius: float = 1.0,
) -> DataFrame:
    """Find the objects near a point (by default the centre of the dense field), with their measurement counts."""
    forced_lines, object_lines = read_join_inputs(spark, data_dir)
    return maps.search_cone(object_lines, forced_lines, ra, decl, radius)


def sky_density_map(
    spark: SparkSession, data_dir: str, cell_degrees: int = 1
) -> DataFrame:
    """Compute the object count, measurement count and mean flux per sky grid cell."""
    return maps.build_density_map(
        _objects(spark, data_dir),
        read_table(spark, data_dir, "forced_lines"),
        cell_degrees,
    )


def brightest_objects_per_cell(
    spark: SparkSession, data_dir: str, cell_degrees: int = 10, places: int = 3
) -> DataFrame:
    """Return the top ``places`` objects by peak flux in each grid cell."""
    forced_lines = read_table(spark, data_dir, "forced_lines")
    return maps.find_brightest_per_cell(
        _objects(spark, data_dir), forced_lines, cell_degrees, places
    )


def adaptive_sky_tiles(
    spark: SparkSession, data_dir: str, capacity: int = 50, max_depth: int = 20
) -> DataFrame:
    """Partition the sky into quadtree tiles with a limited number of objects, as a layout for evenly sized files."""
    tiles = build_quadtree_tiles(_objects(spark, data_dir), capacity, max_depth)
    return tiles.withColumnRenamed("n_points", "n_objects")


def neighbour_pairs(
    spark: SparkSession, data_dir: str, arcseconds: float = BLEND_ARCSECONDS
) -> DataFrame:
    """Find pairs of objects close enough that their fluxes may be blended."""
    return matching.find_blended_pairs(_objects(spark, data_dir), arcseconds)


def neighbour_groups(
    spark: SparkSession, data_dir: str, arcseconds: float = BLEND_ARCSECONDS
) -> DataFrame:
    """Group objects with the friends-of-friends algorithm to find clusters and trails."""
    return matching.friends_of_friends(_objects(spark, data_dir), arcseconds)


def catalog_cross_match(
    spark: SparkSession, data_dir: str, arcseconds: float = 1.0
) -> DataFrame:
    """Match each catalogue line to the nearest object within the search radius, ignoring ids."""
    catalog_lines = read_table(spark, data_dir, "catalog_lines")
    return matching.cross_match(catalog_lines, _objects(spark, data_dir), arcseconds)


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_objects(read_table(spark, data_dir, "object_lines"))
