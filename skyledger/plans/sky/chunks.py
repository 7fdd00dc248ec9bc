"""Chunking job: partition both exports by sky region into pairs of text folders that can be joined independently.

All lines for a key are assigned to the chunk of its latest valid position, so the per-chunk joins
produce exactly the same pairs as joining the complete exports.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.sphere import grid_floor
from skyledger.operators.aggregates import conditional_counts
from skyledger.operators.joins import (
    fits_broadcast,
    profile_join_keys,
    join_on_key,
    hot_key_threshold,
)
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.plans.sky.objects import get_latest_objects
from skyledger.sinks.filesystem import make_folder, require_absent
from skyledger.sinks.scratch import (
    materialize,
    materialize_and_count,
    write_and_read_back,
)
from skyledger.sinks.text import read_saved_lines, write_line_folders
from skyledger.sources.exports import KEY, is_joinable, with_join_key, line_key
from skyledger.sources.listing import Paths
from skyledger.sources.tables import literal_table, union_tables
from skyledger.sources.text import read_line_table

CHUNK_DEGREES = 10
NO_POSITION = -1

# Maximum keys per shuffle partition for a hash join (about 70 MB), since the hash table cannot spill.
_MOST_HASHED_KEYS = 500_000


def run_chunk_job(
    spark: SparkSession, forced_paths: Paths, object_paths: Paths, output: str
) -> DataFrame:
    """Run ``export_chunks`` on text files."""
    require_absent(spark, output)
    return export_chunks(
        read_line_table(spark, forced_paths),
        read_line_table(spark, object_paths),
        output,
    )


def export_chunks(
    forced_lines: DataFrame, object_lines: DataFrame, output: str
) -> DataFrame:
    """Write the chunked exports to the new folder ``output`` and return the manifest.

    Lines are written unchanged to ``chunks/chunk_id=<id>/source_table=<table>``. Lines with fewer than
    three fields go to the ``quarantine`` table. The ``manifest`` table is written last and holds each
    chunk's line and pair counts.
    """
    spark = forced_lines.sparkSession
    exports = {"forced_lines": forced_lines, "object_lines": object_lines}
    require_absent(spark, output)
    lines = union_tables(exports)
    chunk_lookup, n_assigned_keys = _assign_chunks(object_lines)
    line_counts = _aggregate_line_counts(lines, chunk_lookup, list(exports))
    key_counts = line_counts.dropna(subset=KEY).fillna(NO_POSITION, "chunk_id")

    chunked_lines = _with_chunk_id(lines, key_counts, chunk_lookup, n_assigned_keys)
    write_line_folders(
        chunked_lines, "line_text", f"{output}/chunks", ["chunk_id", "source_table"]
    )
    rejected_lines = line_counts.dropna(subset="rejected").withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "n_lines"))
    )
    write_and_read_back(rejected_lines.select("rejected.*"), f"{output}/quarantine")

    n_lines = [F.sum(f"n_{name}").alias(f"n_{name}") for name in exports]
    n_pairs = F.sum(F.col("n_forced_lines") * F.col("n_object_lines")).alias("n_pairs")
    chunk_counts = key_counts.groupBy("chunk_id").agg(*n_lines, n_pairs)

    # Create an empty folder for any export missing from a chunk. Collecting is safe: there are under 700 chunks.
    manifest = chunk_counts.collect()
    for chunk, table in product(manifest, exports):
        if not chunk[f"n_{table}"]:
            make_folder(
                spark, f"{output}/chunks/chunk_id={chunk.chunk_id}/source_table={table}"
            )
    return write_and_read_back(
        literal_table(spark, manifest, chunk_counts.schema.toDDL()).coalesce(1),
        f"{output}/manifest",
    )


def read_chunked_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``source_table``, ``chunk_id`` and ``line_text`` of every line written by ``export_chunks``."""
    saved_lines = read_saved_lines(
        spark, f"{output}/chunks", "line_text string, chunk_id int, source_table string"
    )
    return saved_lines.select("source_table", "chunk_id", "line_text")


def _assign_chunks(object_lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the chunk id of each key with a valid position, and the number of such keys.

    Chunks are numbered eastwards within each declination band, starting at the south pole.
    """
    decl_index, ra_index = (
        grid_floor(F.col(axis), CHUNK_DEGREES) / CHUNK_DEGREES
        for axis in ("decl", "ra")
    )
    chunk_id = 360 // CHUNK_DEGREES * (decl_index + 90 // CHUNK_DEGREES) + ra_index
    return materialize_and_count(
        get_latest_objects(object_lines).select(
            KEY, chunk_id.cast("int").alias("chunk_id")
        )
    )


def _aggregate_line_counts(
    lines: DataFrame, chunk_lookup: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Compute the counts for the manifest, the quarantine and hot key detection in a single scan.

    Each key gets one row with its ``chunk_id``, total ``n_lines`` and per-table counts. A rejected line
    has a null key; its full row is stored in the ``rejected`` struct and counted with its duplicates.
    """
    key = F.when(is_joinable(), line_key()).alias(KEY)
    rejected = F.when(~is_joinable(), F.struct(*lines.columns)).alias("rejected")
    table_conditions = {name: F.col("source_table") == name for name in table_names}
    return materialize(
        lines.select("source_table", key, rejected)
        .unionByName(chunk_lookup, allowMissingColumns=True)
        .groupBy(KEY, "rejected")
        .agg(F.max("chunk_id").alias("chunk_id"), *conditional_counts(table_conditions))
        .withColumn("n_lines", sum(F.col(f"n_{name}") for name in table_names))
    )


def _with_chunk_id(
    lines: DataFrame,
    key_counts: DataFrame,
    chunk_lookup: DataFrame,
    n_assigned_keys: int,
) -> DataFrame:
    """Return the joinable lines with the ``chunk_id`` of their key."""
    spark = lines.sparkSession
    keyed_lines = with_join_key(lines.select("source_table", "line_text"))
    hot_keys = key_counts.filter(
        F.col("n_lines") >= math.ceil(hot_key_threshold(spark))
    )
    key_profiles = (
        None
        if fits_broadcast(chunk_lookup)
        else [profile_join_keys(hot_keys, [KEY], weight="n_lines")]
    )
    can_hash_join = n_assigned_keys <= _MOST_HASHED_KEYS * get_shuffle_partitions(spark)
    chunked_lines = join_on_key(
        keyed_lines, chunk_lookup, KEY, "left", key_profiles, hash_right=can_hash_join
    ).fillna(NO_POSITION, "chunk_id")
    # Materialize after a sort-merge join so a task does not buffer its lines for both the sort and the next shuffle.
    return chunked_lines if can_hash_join else materialize(chunked_lines)
