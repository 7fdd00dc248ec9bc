"""Shared helpers for distance searches: grid indexing, candidate joins and splitting points by density.

Positions are converted to unit vectors and indexed on a 3D grid, so an equi-join on the cell id finds the
candidates, and neither the wraparound at ra 0 nor the poles need special handling.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.cubes import (
    AXES,
    MIN_SIDE_WITH_IDS,
    BoundingBox,
    Grid,
    cube_id,
    vector_columns,
)
from skyledger.functions.sphere import angle_to_chord, unit_vector
from skyledger.operators.joins import fits_broadcast, join_on_key
from skyledger.sinks.scratch import materialize, materialize_and_count

# A fine cell with more points than this is searched by bounding box instead of point by point.
DENSE_CELL_THRESHOLD = 32

# Distance tolerance: well above the floating-point error, yet only 2e-7 arcseconds.
RESOLUTION = 1e-12

# A coarse cell is 2**3 fine cells wide, so that a point is replicated to three coarse cells on average.
_COARSE_CELL_DOUBLINGS = 3
# Each pass over the dense cells uses a grid that is 2**2 times finer.
HALVINGS_PER_PASS = 2


@dataclass(frozen=True)
class DensitySplit:
    """Indexed points, split into those in dense fine cells (``crowded``) and the rest, whose density is bounded.

    ``crowds`` has one row per dense fine cell, with columns ``knot``, ``cube`` and ``box``.
    """

    sparse: DataFrame
    crowded: DataFrame | None = None
    crowds: DataFrame | None = None


@dataclass(frozen=True)
class SearchGrids:
    """The grids for a search within chord distance ``reach``: a fine grid (``knots``) and a coarse grid for joins."""

    reach: float
    knots: Grid

    @classmethod
    def within(cls, radius: float) -> Self:
        """Build the grids for an angular radius.

        A fine cell's diagonal equals the radius as a chord, unless such cells would be too small to have ids.
        """
        chord = angle_to_chord(radius)
        return cls(chord, Grid(max(chord / math.sqrt(3), MIN_SIDE_WITH_IDS)))

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``x``, ``y``, ``z``, the fine cell id (``knot``) and the coarse cell id (``cube``), and materialize."""
        vectors = points.withColumns(
            dict(zip(AXES, unit_vector(F.col("ra"), F.col("decl"))))
        )
        return materialize(
            vectors.withColumns(
                {
                    "knot": self.knots.cube(vector_columns()),
                    "cube": self._cubes.cube(vector_columns()),
                }
            )
        )

    def visits(self, df: DataFrame, extent: BoundingBox) -> DataFrame:
        """Replicate each row for every coarse cell within ``reach`` of its ``extent``, adding the id as ``visited``."""
        margin = self.reach + RESOLUTION
        min_indexes = self._cubes.indexes([low - margin for low in extent.low])
        max_indexes = self._cubes.indexes([high + margin for high in extent.high])
        replicated = df
        for axis, min_index, max_index in zip(AXES, min_indexes, max_indexes):
            replicated = replicated.withColumn(
                f"_{axis}", F.explode(F.sequence(min_index, max_index))
            )
        return replicated.select(
            *df.columns, cube_id(vector_columns("_")).alias("visited")
        )

    @property
    def _cubes(self) -> Grid:
        return self.knots.scaled(_COARSE_CELL_DOUBLINGS)


def join_on_coarse_cell(replicated: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each replicated row to the targets whose ``cube`` equals its ``visited`` cell."""
    return join_on_key(
        replicated, targets.withColumnRenamed("cube", "visited"), "visited"
    )


def find_candidate_pairs(
    points: DataFrame, grids: SearchGrids, by: str, carry: list[str]
) -> DataFrame:
    """Return candidates that include, once, every pair of indexed points within the radius that differ in ``by``.

    The second point's ``by`` and ``carry`` columns are named ``other_<name>``. A pair that spans two
    coarse cells is generated only from the cell with the smaller id, which halves the work.
    """
    columns = [by, *carry]
    own_cell = F.col("cube")
    search_cell = F.col("visited")
    replicated = grids.visits(points, BoundingBox.of_point(vector_columns())).filter(
        search_cell >= own_cell
    )
    pairs = join_on_coarse_cell(
        replicated.select(
            *columns, search_cell, (search_cell > own_cell).alias("is_away")
        ),
        points.select(
            "cube", *[F.col(name).alias(f"other_{name}") for name in columns]
        ),
    )
    return pairs.filter(F.col("is_away") | (F.col(by) < F.col(f"other_{by}")))


def split_by_density(points: DataFrame, dense_threshold: int) -> DensitySplit:
    """Split indexed points by whether their fine cell holds more than ``dense_threshold`` points."""
    cell_counts = points.groupBy("knot").count()
    dense_cells, n_dense = materialize_and_count(
        cell_counts.filter(F.col("count") > dense_threshold).select("knot")
    )
    if not n_dense:
        return DensitySplit(points)
    sparse = join_on_key(points, dense_cells, "knot", "left_anti")
    dense = materialize(join_on_key(points, dense_cells, "knot", "left_semi"))
    dense_boxes = materialize(
        dense.groupBy("knot", "cube").agg(
            BoundingBox.of_group(vector_columns()).as_column("box")
        )
    )
    return DensitySplit(
        sparse if fits_broadcast(dense_cells) else materialize(sparse),
        dense,
        dense_boxes,
    )


def subdivide_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Subdivide the grid for the next pass, returning each occupied subcell's parent ``cell``, ``box`` and ``size``."""
    subcells = points.groupBy(
        *grid.scaled(-HALVINGS_PER_PASS).indexes(vector_columns())
    )
    boxes = subcells.agg(
        BoundingBox.of_group(vector_columns()).as_column("box"),
        F.count("*").alias("size"),
    )
    return materialize(
        boxes.select(
            grid.cell(BoundingBox.in_column("box").member).alias("cell"), "box", "size"
        )
    )
