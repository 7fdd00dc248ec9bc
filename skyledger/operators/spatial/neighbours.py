"""Fixed-radius pair search and nearest-neighbour search."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.cubes import (
    AXES,
    BoundingBox,
    Grid,
    euclidean_distance,
    vector_columns,
)
from skyledger.functions.sphere import angular_separation
from skyledger.operators.joins import join_on_key
from skyledger.operators.spatial.proximity import (
    DENSE_CELL_THRESHOLD,
    HALVINGS_PER_PASS,
    RESOLUTION,
    DensitySplit,
    SearchGrids,
    subdivide_cells,
    split_by_density,
    join_on_coarse_cell,
    find_candidate_pairs,
)
from skyledger.sinks.scratch import materialize, materialize_and_count

_NEIGHBOUR_COLUMNS = ("other_id", "other_ra", "other_decl")

# In dense cells, targets that share a cell of this grid are treated as equidistant from any probe.
_POSITION_GRID = Grid(RESOLUTION / 10)


def find_close_pairs(points: DataFrame, id_column: str, radius: float) -> DataFrame:
    """Return each pair of points within ``radius`` once, as ``lesser`` id, ``greater`` id and ``distance``."""
    grids = SearchGrids.within(radius)
    indexed = grids.locate(_select_id_and_position(points, id_column))
    pairs = _filter_within_radius(
        find_candidate_pairs(indexed, grids, by="id", carry=["ra", "decl"]), radius
    )
    ids = ("id", "other_id")
    return pairs.select(
        F.least(*ids).alias("lesser"), F.greatest(*ids).alias("greater"), "distance"
    )


def find_nearest_within(
    probes: DataFrame,
    probe_ids: Sequence[str],
    targets: DataFrame,
    target_id: str,
    radius: float,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return each probe's ``nearest`` target id within ``radius`` and its ``distance``, or nulls if there is none.

    Ties are broken by the smallest id. A probe is compared with all nearby targets in sparse cells, whose
    number is bounded, but in dense cells only with the targets that could be the nearest.
    """
    grids = SearchGrids.within(radius)
    probe_columns = [*probe_ids, "ra", "decl"]
    probes = grids.locate(probes.select(probe_columns)).select(*probe_columns, *AXES)
    density_split = split_by_density(
        grids.locate(_select_id_and_position(targets, target_id)), dense_threshold
    )
    probe_cells = grids.visits(probes, BoundingBox.of_point(vector_columns()))
    candidates = [
        join_on_coarse_cell(
            probe_cells.drop(*AXES), _as_neighbours(density_split.sparse, "cube")
        )
    ]
    if density_split.crowds is not None:
        candidates += _search_dense_cells(
            probe_cells, probe_ids, density_split, grids, leaf_size=dense_threshold
        )
    pairs = _filter_within_radius(
        reduce(
            DataFrame.union,
            [df.select(*probe_columns, *_NEIGHBOUR_COLUMNS) for df in candidates],
        ),
        radius,
    )
    matches = pairs.select(
        *probe_ids,
        F.struct("distance", F.col("other_id").alias("nearest")).alias("offer"),
    )
    return (
        matches.unionByName(probes.select(*probe_ids), allowMissingColumns=True)
        .groupBy(*probe_ids)
        .agg(F.min("offer").alias("offer"))
        .select(*probe_ids, "offer.nearest", "offer.distance")
    )


def _search_dense_cells(
    probe_cells: DataFrame,
    probe_ids: Sequence[str],
    density_split: DensitySplit,
    grids: SearchGrids,
    leaf_size: int,
) -> Iterator[DataFrame]:
    """Yield candidate pairs that include each probe's nearest target in dense cells, using branch and bound.

    Each pass prunes the bounding boxes that are farther from a probe than its closest representative point
    so far. The probe is joined to all targets in leaf boxes, and the other boxes are subdivided for the next pass.
    """
    min_id_target = F.min(F.struct("id", "ra", "decl", *AXES)).alias("site")
    unique_targets = materialize(
        density_split.crowded.groupBy(*_POSITION_GRID.indexes(vector_columns()))
        .agg(min_id_target)
        .select("site.*")
    )
    probe_columns = [*probe_ids, "ra", "decl", *AXES]
    box = BoundingBox.in_column("box")
    bound = F.col("bound")
    best_distance = F.min("to_member").over(Window.partitionBy(*probe_ids)) + RESOLUTION
    within_bound = F.col("gap") <= bound
    is_leaf = F.col("is_leaf")

    grid = grids.knots
    candidates = join_on_coarse_cell(probe_cells, density_split.crowds).withColumns(
        {"bound": F.lit(grids.reach + RESOLUTION), "is_leaf": F.lit(False)}
    )
    while True:
        distances = candidates.select(
            *probe_columns,
            bound,
            is_leaf,
            grid.cell(box.member).alias("cell"),
            box.gap(BoundingBox.of_point(vector_columns())).alias("gap"),
            euclidean_distance(box.member, vector_columns()).alias("to_member"),
        )
        remaining = (
            distances.filter(within_bound)
            .withColumn("bound", F.least(bound, best_distance))
            .filter(within_bound)
        )
        remaining, n_to_split = materialize_and_count(
            remaining.drop("gap", "to_member"), ~is_leaf
        )
        if grid != grids.knots:
            neighbours = _as_neighbours(
                unique_targets.withColumn("cell", grid.cell(vector_columns())), "cell"
            )
            yield join_on_key(remaining.filter(is_leaf), neighbours, "cell")
        if not n_to_split:
            return
        candidates = join_on_key(
            remaining.filter(~is_leaf), subdivide_cells(unique_targets, grid), "cell"
        )
        candidates = candidates.withColumn("is_leaf", F.col("size") <= leaf_size)
        grid = grid.scaled(-HALVINGS_PER_PASS)


def _select_id_and_position(points: DataFrame, id_column: str) -> DataFrame:
    return points.select(F.col(id_column).alias("id"), "ra", "decl")


def _as_neighbours(targets: DataFrame, join_key: str) -> DataFrame:
    return targets.select(join_key, "id", "ra", "decl").toDF(
        join_key, *_NEIGHBOUR_COLUMNS
    )


def _filter_within_radius(pairs: DataFrame, radius: float) -> DataFrame:
    """Add ``distance`` and keep the pairs within ``radius``. A cheap declination prefilter avoids most trigonometry."""
    ra, decl, other_ra, other_decl = map(
        F.col, ("ra", "decl", "other_ra", "other_decl")
    )
    in_decl_band = F.abs(decl - other_decl) <= radius + RESOLUTION
    distances = pairs.filter(in_decl_band).withColumn(
        "distance", angular_separation(ra, decl, other_ra, other_decl)
    )
    return distances.filter(F.col("distance") <= radius)
