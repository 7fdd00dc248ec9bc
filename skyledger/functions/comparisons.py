"""NaN-safe comparisons that never match NaN.

Spark orders NaN above every number and treats it as equal to itself, so a plain ``ra > 90`` would
select rows whose right ascension is NaN.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = Column | int | float


def greater_than(value: Column, bound: Bound) -> Column:
    """Return ``value > bound``, or false if either is NaN."""
    return (value > bound) & ~F.isnan(value)


def less_than(value: Column, bound: Bound) -> Column:
    """Return ``value < bound``, or false if either is NaN."""
    return (value < bound) & ~F.isnan(F.lit(bound))


def equal_to(value: Column, bound: Bound) -> Column:
    """Return ``value = bound``, or false if either is NaN. ``0.0`` and ``-0.0`` compare equal."""
    return (value == bound) & ~F.isnan(value)


def strictly_between(value: Column, lower: Bound, upper: Bound) -> Column:
    """Return ``lower < value < upper``. Unlike ``between``, both bounds are exclusive."""
    return (value > lower) & less_than(value, upper)
