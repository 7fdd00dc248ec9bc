"""A quadtree over the sky whose tiles hold a limited number of points."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of tree levels processed per shuffle, in blocks of at most 4**10 cells.
_DEPTHS_PER_SHUFFLE = 10
_MAX_DEPTH = 30
_BLOCK_COLUMNS = ["ra_block", "decl_block"]
_QUADRANTS = ((0, 0), (0, 1), (1, 0), (1, 1))


def build_quadtree_tiles(points: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """Return the non-empty leaf tiles of a quadtree that splits every tile with more than ``capacity`` points.

    Counts never increase with depth, so a tile is a leaf if its parent is over capacity and it is either
    within capacity or at ``max_depth``. No top-down traversal is needed: points are counted once at the
    maximum depth, which also collapses hot spots, and the counts are rolled up towards the root.
    """
    if not 0 <= max_depth <= _MAX_DEPTH:
        raise ValueError(
            f"max_depth must lie between 0 and {_MAX_DEPTH}, got {max_depth}"
        )
    cells = points.groupBy(
        _tile_index(F.col("ra"), 0.0, 360.0, max_depth).alias("ra_index"),
        _tile_index(F.col("decl"), -90.0, 180.0, max_depth).alias("decl_index"),
    ).agg(F.count("*").alias("n_points"))

    tiles, depth = [], max_depth
    while depth > _DEPTHS_PER_SHUFFLE:
        # Deep tiles far outnumber the cells, so shuffle the cells first and build the tiles afterwards.
        cells = cells.withColumns(
            {
                f"{axis}_block": F.shiftright(f"{axis}_index", _DEPTHS_PER_SHUFFLE)
                for axis in ("ra", "decl")
            }
        )
        with_block_counts = cells.withColumn(
            "n_in_block", F.sum("n_points").over(Window.partitionBy(_BLOCK_COLUMNS))
        )
        over_capacity = with_block_counts.filter(F.col("n_in_block") > capacity)
        tiles.append(
            _roll_up_tiles(
                over_capacity,
                _BLOCK_COLUMNS,
                depth - _DEPTHS_PER_SHUFFLE + 1,
                depth,
                capacity,
            )
        )
        cells = (
            cells.groupBy(_BLOCK_COLUMNS)
            .sum("n_points")
            .toDF("ra_index", "decl_index", "n_points")
        )
        depth -= _DEPTHS_PER_SHUFFLE
    tiles.append(_roll_up_tiles(cells, [], 0, depth, capacity))

    return (
        reduce(DataFrame.unionByName, tiles)
        .filter(f"n_points > 0 AND (n_points <= {capacity} OR depth = {max_depth})")
        .selectExpr(
            "depth",
            "ra_index",
            "decl_index",
            "ra_index * 360D / pow(2, depth) AS ra_min",
            "decl_index * 180D / pow(2, depth) - 90 AS decl_min",
            "n_points",
        )
    )


def _tile_index(angle: Column, start: float, span: float, depth: int) -> Column:
    """Return the tile index on one axis. Edges are exact doubles, so comparing with one corrects rounding errors."""
    width = span / 2**depth
    estimate = F.floor((angle - start) / width)
    return F.least(
        estimate - (start + estimate * width > angle).cast("int"), F.lit(2**depth - 1)
    ).cast("int")


def _roll_up_tiles(
    cells: DataFrame,
    block_columns: list[str],
    min_depth: int,
    max_depth: int,
    capacity: int,
) -> DataFrame:
    """Roll up cells from ``max_depth`` to ``min_depth``, keeping the root and the children of over-capacity tiles."""
    quadrants_sql = ", ".join(
        f"struct(2 * i + {east} AS ra_index, 2 * j + {north} AS decl_index, "
        f"sum(IF(x % 2 = {east} AND y % 2 = {north}, n_points, 0)) AS n_points)"
        for east, north in _QUADRANTS
    )
    return (
        cells.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .selectExpr(
            "*",
            f"ra_index >> ({max_depth} - depth) AS x",
            f"decl_index >> ({max_depth} - depth) AS y",
        )
        .selectExpr("*", "x >> 1 AS i", "y >> 1 AS j")
        .groupBy(*block_columns, "depth", "i", "j")
        .agg(
            F.sum("n_points").alias("n_in_parent"),
            F.expr(f"array({quadrants_sql})").alias("quarters"),
        )
        .filter(f"n_in_parent > {capacity} OR depth = 0")
        .select("depth", F.inline("quarters"))
    )
