"""Deterministic hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns.

    Unlike ``rand``, the result is independent of row order and partitioning.
    """
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _MANTISSA_BITS)
        / 2.0**_MANTISSA_BITS
    )


def is_sampled(
    probability: Column | float, seed: int, *key_cols: Column | str
) -> Column:
    """Return true with the given probability, consistently for all rows with the same ``key_cols``."""
    return deterministic_uniform(seed, *key_cols) < probability
