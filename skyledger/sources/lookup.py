"""Point lookups by string key in large Parquet tables, avoiding a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every key is tested against every row group, and far beyond this limit few row groups could be pruned.
MAX_LOOKUP_KEYS = 5_000


def key_index_options(key: str) -> dict[str, str]:
    """Return Parquet writer options for row group pruning on ``key``, by dictionary or else by Bloom filter."""
    return {
        "parquet.block.size": str(16 << 20),
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.fpp#{key}": "1e-6",
        # The writer picks the smallest sufficient Bloom filter from eight candidate sizes, halving from 4 MB.
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(4 << 20),
        f"parquet.bloom.filter.candidates.number#{key}": "8",
    }


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = MAX_LOOKUP_KEYS
) -> DataFrame:
    """Prefilter ``df`` for a join with ``keys_df``, keeping at least all rows that match on ``key``.

    Up to ``max_keys`` distinct keys are pushed down as a scan filter. Returns ``df`` unfiltered if there
    are more, or if any key is malformed UTF-8, which would be altered before reaching the Parquet reader.
    """
    distinct_df = keys_df.select(key).dropna().distinct()
    keys = distinct_df.select(
        F.hex(key).alias("digits"), F.is_valid_utf8(key).alias("is_valid")
    ).take(max_keys + 1)
    if len(keys) > max_keys or not all(row.is_valid for row in keys):
        return df
    literals = ", ".join(f"string(X'{row.digits}')" for row in keys)
    return df.filter(f"`{key}` IN ({literals})" if keys else "false")
