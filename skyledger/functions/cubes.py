"""Cubic grids and bounding boxes in unit-vector space. All lengths are Euclidean distances."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = Sequence[Column]

AXES = ("x", "y", "z")

# A cube id uses 21 bits per axis, which supports side lengths down to this value.
MIN_SIDE_WITH_IDS = 1e-6
_INDEX_BITS, _BLOCK_BITS = 21, 8


def vector_columns(prefix: str = "") -> Vector:
    """Return the ``x``, ``y`` and ``z`` columns with the given name prefix."""
    return [F.col(prefix + axis) for axis in AXES]


def euclidean_distance(a: Vector, b: Vector) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(p - q for p, q in zip(a, b))


def cube_id(indexes: Vector) -> Column:
    """Pack a cube's indexes into a 64-bit id. Ids are contiguous within each 256 x 256 x 256 block."""
    parts = []
    for axis, index in enumerate(indexes):
        block = F.shiftright(index, _BLOCK_BITS)
        parts.append(
            F.shiftleft(block, 3 * _BLOCK_BITS + axis * (_INDEX_BITS - _BLOCK_BITS))
        )
        parts.append(
            F.shiftleft(index.bitwiseAND((1 << _BLOCK_BITS) - 1), axis * _BLOCK_BITS)
        )
    return reduce(add, parts)


@dataclass(frozen=True)
class Grid:
    """A uniform grid of cubes with the given side length."""

    side: float

    def scaled(self, exponent: int) -> Self:
        """Scale the grid by ``2**exponent``. The grids nest exactly, as doubling a double has no rounding error."""
        return type(self)(self.side * 2.0**exponent)

    def indexes(self, point: Vector) -> Vector:
        """Return the per-axis indexes of the cube containing the point."""
        return [F.floor(coordinate / self.side) for coordinate in point]

    def cell(self, point: Vector) -> Column:
        """Return the point's cube as a struct of indexes. Works for any side length."""
        return F.struct(
            *[index.alias(axis) for axis, index in zip(AXES, self.indexes(point))]
        )

    def cube(self, point: Vector) -> Column:
        """Return the ``cube_id`` of the point's cube. Requires a side of at least ``MIN_SIDE_WITH_IDS``."""
        return cube_id(self.indexes(point))


@dataclass(frozen=True)
class BoundingBox:
    """An axis-aligned bounding box of a set of points, with one representative point, ``member``.

    For two boxes, the distance between their members is an upper bound on the distance between
    their closest points, and ``gap`` is a lower bound.
    """

    member: Vector
    low: Vector
    high: Vector

    @classmethod
    def of_point(cls, point: Vector) -> Self:
        """Return the bounding box of a single point."""
        return cls(point, point, point)

    @classmethod
    def of_group(cls, point: Vector) -> Self:
        """Return the bounding box of a group's points as aggregate expressions."""
        return cls(
            *[
                [aggregate(coordinate) for coordinate in point]
                for aggregate in (F.first, F.min, F.max)
            ]
        )

    @classmethod
    def in_column(cls, name: str) -> Self:
        """Read a bounding box from a struct column created by ``as_column``."""
        return cls(
            vector_columns(f"{name}.member_"),
            vector_columns(f"{name}.low_"),
            vector_columns(f"{name}.high_"),
        )

    def as_column(self, name: str) -> Column:
        """Return the bounding box as a single struct column."""
        fields = [
            col.alias(f"{attr}_{axis}")
            for attr, point in vars(self).items()
            for axis, col in zip(AXES, point)
        ]
        return F.struct(*fields).alias(name)

    def gap(self, other: Self) -> Column:
        """Return the minimum possible distance between a point in this box and one in ``other``."""
        return _euclidean_norm(
            F.greatest(low - other_high, other_low - high, F.lit(0.0))
            for low, high, other_low, other_high in zip(
                self.low, self.high, other.low, other.high
            )
        )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, [F.pow(component, 2) for component in components]))
