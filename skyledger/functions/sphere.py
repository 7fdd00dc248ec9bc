"""Geometry on the celestial sphere. All angles are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCSECONDS_PER_DEGREE = 3600.0


def is_valid_ra(ra: Column) -> Column:
    """Check whether a right ascension is in [0, 360)."""
    return (ra >= 0) & (ra < 360)


def is_valid_decl(decl: Column) -> Column:
    """Check whether a declination is in [-90, 90]."""
    return decl.between(-90, 90)


def grid_floor(angle: Column, step: int) -> Column:
    """Round the angle down to a multiple of ``step`` without floating-point division."""
    floored = F.floor(angle).cast("int")
    return floored - F.pmod(floored, step)


def ra_difference(ra_a: Column, ra_b: Column) -> Column:
    """Return the smallest difference between two valid right ascensions, accounting for wraparound."""
    delta = F.abs(ra_a - ra_b)
    return F.least(delta, 360 - delta)


def _cos_decl(decl: Column) -> Column:
    """Return the cosine of a declination, exactly 0 at the poles so that ra has no effect there."""
    return F.sin(F.radians(90 - F.abs(decl)))


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(F.radians(angle) / 2), 2)


def angular_separation(
    ra_a: Column, decl_a: Column, ra_b: Column, decl_b: Column
) -> Column:
    """Return the great-circle distance using the haversine formula, which is accurate for tiny angles."""
    ra_term = (
        _cos_decl(decl_a) * _cos_decl(decl_b) * _haversine(ra_difference(ra_a, ra_b))
    )
    return chord_to_angle(2 * F.sqrt(_haversine(decl_a - decl_b) + ra_term))


def unit_vector(ra: Column, decl: Column) -> list[Column]:
    """Convert a position to Cartesian x, y and z, which need no special handling at ra 0 or the poles."""
    cos_decl = _cos_decl(decl)
    return [
        cos_decl * F.cos(F.radians(ra)),
        cos_decl * F.sin(F.radians(ra)),
        F.sin(F.radians(decl)),
    ]


def angle_to_chord(angle: float) -> float:
    """Return the chord length between two unit vectors separated by ``angle``."""
    return 2 * math.sin(math.radians(min(angle, 180.0)) / 2)


def chord_to_angle(chord: Column) -> Column:
    """Return the angle between two unit vectors, given their chord length."""
    return F.degrees(2 * F.asin(F.least(chord / 2, F.lit(1.0))))
