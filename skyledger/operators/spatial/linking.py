"""Friends-of-friends clustering: group points that are connected by chains of close neighbours.

All points in a fine cell (``knot``) are within the linking radius of each other, so the graph's nodes are fine
cells. Each has a bounded number of neighbours, so a dense cluster needs a few edges instead of one per pair of points.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.cubes import (
    AXES,
    MIN_SIDE_WITH_IDS,
    BoundingBox,
    euclidean_distance,
    vector_columns,
)
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_on_key, materialize_unless_small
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

_FINE_CELL_COLUMNS = ["knot", "other_knot"]


def cluster_points(
    points: DataFrame,
    id_column: str,
    radius: float,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return each point's id with a ``group`` number, shared by points connected by hops of at most ``radius``."""
    grids = SearchGrids.within(radius)
    if grids.knots.side <= MIN_SIDE_WITH_IDS:
        raise ValueError(
            f"a linking radius of {radius} degrees is too small; the least is 0.0001"
        )
    indexed = grids.locate(points.select(id_column, "ra", "decl"))
    density_split = split_by_density(indexed, dense_threshold)
    candidates = find_candidate_pairs(
        density_split.sparse, grids, by="knot", carry=list(AXES)
    )
    edges = [
        candidates.filter(
            euclidean_distance(vector_columns(), vector_columns("other_"))
            <= grids.reach
        ).select(_FINE_CELL_COLUMNS)
    ]
    if density_split.crowds is not None:
        edges += _link_dense_cells(indexed, density_split, grids)
    components = connected_components(
        reduce(DataFrame.union, edges).toDF("source", "target").distinct()
    )
    labelled = join_on_key(
        indexed.select(id_column, F.col("knot").alias("node")),
        components,
        "node",
        "left",
    )
    return labelled.select(id_column, F.coalesce("component", "node").alias("group"))


def _link_dense_cells(
    indexed: DataFrame, density_split: DensitySplit, grids: SearchGrids
) -> Iterator[DataFrame]:
    """Yield the edges that involve a dense fine cell, comparing bounding boxes instead of points.

    A pair of boxes links its fine cells if their representative points are within the radius, and is pruned
    if the gap between them exceeds it. Otherwise both boxes are subdivided for the next pass, unless their
    fine cells are already linked.
    """
    box = BoundingBox.in_column("box")
    other_box = BoundingBox.in_column("other_box")
    is_linked = euclidean_distance(box.member, other_box.member) <= grids.reach
    is_candidate = box.gap(other_box) <= grids.reach - RESOLUTION
    is_resolved = F.col("cell").isNull()

    grid, pairs = grids.knots, _pair_dense_cell_neighbours(density_split, grids)
    while True:
        # Null out the cells of resolved pairs so that they deduplicate to one row per pair of fine cells.
        cells = [
            F.when(~is_linked, grid.cell(side.member)) for side in (box, other_box)
        ]
        cell_pairs = (
            pairs.filter(is_linked | is_candidate)
            .select(*_FINE_CELL_COLUMNS, *cells)
            .toDF(*_FINE_CELL_COLUMNS, "cell", "other_cell")
        )
        cell_pairs = materialize(cell_pairs.distinct())
        edges = cell_pairs.filter(is_resolved).select(_FINE_CELL_COLUMNS)
        yield edges
        unresolved, n_unresolved = materialize_and_count(
            join_on_key(
                cell_pairs.filter(~is_resolved), edges, _FINE_CELL_COLUMNS, "left_anti"
            )
        )
        if not n_unresolved:
            return
        cells_to_split = materialize_unless_small(
            unresolved.select(
                F.explode(F.array("cell", "other_cell")).alias("cell")
            ).distinct()
        )
        points = indexed.select(*AXES, grid.cell(vector_columns()).alias("cell"))
        subcells = subdivide_cells(
            join_on_key(points, cells_to_split, "cell", "left_semi"), grid
        ).select("cell", "box")
        pairs = join_on_key(
            join_on_key(unresolved, subcells, "cell"),
            subcells.toDF("other_cell", "other_box"),
            "other_cell",
        )
        grid = grid.scaled(-HALVINGS_PER_PASS)


def _pair_dense_cell_neighbours(
    density_split: DensitySplit, grids: SearchGrids
) -> DataFrame:
    """Pair each dense cell's bounding box with those of nearby sparse points and, once per pair, dense cells."""
    point_boxes = density_split.sparse.select(
        "knot",
        "cube",
        BoundingBox.of_point(vector_columns()).as_column("box"),
        F.lit(True),
    )
    all_boxes = point_boxes.union(
        density_split.crowds.select("knot", "cube", "box", F.lit(False))
    )
    pairs = join_on_coarse_cell(
        grids.visits(density_split.crowds.drop("cube"), BoundingBox.in_column("box")),
        all_boxes.toDF("other_knot", "cube", "other_box", "is_single"),
    )
    return pairs.filter(F.col("is_single") | (F.col("knot") < F.col("other_knot")))
