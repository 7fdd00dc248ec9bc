"""Join and sampling utilities that minimise shuffles of corpus data."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import release_memory
from skyledger.sinks.scratch import materialize_and_count

BLOOM_FILTER_WORDS_SETTING = "spark.skyledger.llm.filterWords"
DEFAULT_BLOOM_FILTER_WORDS = 1 << 20

Batches = Iterator[pa.RecordBatch]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object together with its class definition, using cloudpickle.

    By default Spark pickles the class by reference, and executors may not be able to import it.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and rows that definitely do not.

    Each lookup key sets three bits in a Bloom filter. The filter is broadcast as at most
    ``spark.skyledger.llm.filterWords`` rows of two integers, regardless of the size of ``lookup_df``.
    Above roughly ten keys per word it stays correct, but its false positive rate rises. Join keys
    must have the same types on both sides.
    """
    n_words = int(
        df.sparkSession.conf.get(
            BLOOM_FILTER_WORDS_SETTING, str(DEFAULT_BLOOM_FILTER_WORDS)
        )
    )
    word_col = unique_column_name(df, "filter_word")
    bits_col = unique_column_name(df, "filter_bits")
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 18), n_words)
    key_mask = F.lit(0)
    for shift in (0, 6, 12):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        key_mask = key_mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )

    bloom_df = lookup_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col(word_col), "left")
    may_match = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(key_mask) == key_mask
    return probed_df.filter(may_match).drop(word_col, bits_col), probed_df.filter(
        ~may_match
    ).drop(word_col, bits_col)


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Compute ``df.join(lookup_df, keys, how)``, shuffling only the rows of ``df`` that pass a Bloom filter.

    Intended for wide rows with a low match rate. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. Both sides are read up to twice.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    joined_df = candidates_df.join(lookup_df, list(keys), how)
    passthrough_df = unmatched_df if how in ("left", "left_anti") else df.limit(0)
    return passthrough_df.unionByName(joined_df, allowMissingColumns=True)


def bloom_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` with ``lookup_df``, shuffling almost no wide rows regardless of the match rate.

    The Bloom filter's false positives are identified from the keys alone and then removed with an
    anti-join, so the key columns must be cheap to read on their own.
    """
    candidates_df, _ = split_by_bloom_filter(
        df.dropna(subset=list(keys)), lookup_df, keys
    )
    false_pos_df, n_false = materialize_and_count(
        candidates_df.select(*keys).join(lookup_df, list(keys), "left_anti")
    )
    return (
        bloom_join(candidates_df, false_pos_df, keys, "left_anti")
        if n_false
        else candidates_df
    )


def probe_cells(
    build_df: DataFrame,
    probe_df: DataFrame,
    n_cells: int,
    func: Callable[[pa.Table, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func`` in one task for each ``cell`` in ``[0, n_cells)`` that has both build and probe rows.

    Unlike a cogroup, this buffers only the build side in memory and streams the probe side, which can be any size.
    """

    def process_partition(batches: Batches) -> Batches:
        build_batches = []
        for batch in batches:
            n_build_rows = batch["is_probe"].false_count
            build_batches.append(batch[:n_build_rows])
            if n_build_rows < batch.num_rows:
                if (build_table := pa.Table.from_batches(build_batches)).num_rows:
                    yield from func(build_table, chain([batch[n_build_rows:]], batches))
                build_batches.clear()
        release_memory()

    combined_df = build_df.withColumn("is_probe", F.lit(False)).unionByName(
        probe_df.withColumn("is_probe", F.lit(True)), allowMissingColumns=True
    )
    partitioned_df = combined_df.repartitionById(n_cells, F.col("cell").cast("int"))
    return partitioned_df.sortWithinPartitions("is_probe").mapInArrow(
        process_partition, schema
    )


def bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """At most ``max_rows`` distinct rows for fitting a model, chosen and ordered by a hash of their content."""
    distinct_df, n_rows = materialize_and_count(df.distinct())
    sample_key = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    # Pre-filter so that each task does not send its own top ``max_rows`` rows.
    sampled_df = distinct_df.filter(sample_key <= 2 * max_rows / max(n_rows, 1))
    return sampled_df.orderBy(sample_key).limit(max_rows).toArrow()
