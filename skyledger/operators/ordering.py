"""Running totals and row numbers for keys with too many rows for a single window partition."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.skew import KeyedRows, key_hash
from skyledger.sinks.scratch import materialize


def with_running_total(
    rows: DataFrame, key: str, order: str, amount_col: str
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``amount_col`` per key, ordered by ``order``."""
    sliced_df = _assign_range_slices(rows, key, [order])
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced_df.groupBy(key, "_slice")
        .agg(F.sum(amount_col).alias("_amount"))
        .select(
            key,
            "_slice",
            F.coalesce(F.sum("_amount").over(prior_slices_window), F.lit(0)).alias(
                "_before"
            ),
        )
    )
    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_before") + F.sum(amount_col).over(running_window)
    return sliced_df.join(slice_offsets, [key, "_slice"]).select(
        *rows.columns, total.alias("running_total")
    )


def with_row_number_and_lag(
    keyed: KeyedRows, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``step_no``, the 1-based row number within each key, and ``previous``, the lag of ``value_col``.

    Rows are ordered by ``order`` and then by ``value_col``; ties get consecutive row numbers.
    """
    kwargs = {"key": keyed.key, "order": [*order, value_col]}
    return keyed.per_key(
        partial(_number_rows_in_window, **kwargs),
        partial(_number_rows_across_slices, **kwargs),
    )


def _number_rows_in_window(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    # Lead with the key hash: Spark sorts fastest when the 8-byte sort prefix differs, and ids share leading digits.
    window = Window.partitionBy(key_hash([key]), key).orderBy(*order)
    return rows.withColumns(
        {
            "step_no": F.row_number().over(window).cast("bigint"),
            "previous": F.lag(order[-1]).over(window),
        }
    )


def _number_rows_across_slices(
    rows: DataFrame, key: str, order: list[str]
) -> DataFrame:
    value_col = order[-1]
    # Generated ids spread duplicate rows across slices. The input is materialized, so ids are stable on task retry.
    sliced_df = _assign_range_slices(
        rows, key, order, tie_break=F.monotonically_increasing_id()
    )
    slice_window = Window.partitionBy(key).orderBy("_slice")
    slice_offsets = (
        sliced_df.groupBy(key, "_slice")
        .agg(
            F.count("*").alias("_size"),
            F.max(F.struct(*order))[value_col].alias("_last"),
        )
        .select(
            key,
            "_slice",
            (F.sum("_size").over(slice_window) - F.col("_size")).alias("_before"),
            F.lag("_last").over(slice_window).alias("_carried"),
        )
    )
    row_window = Window.partitionBy(key, "_slice").orderBy(*order)
    row_number = F.row_number().over(row_window)
    return sliced_df.join(slice_offsets, [key, "_slice"]).select(
        *rows.columns,
        (F.col("_before") + row_number).alias("step_no"),
        F.when(row_number == 1, F.col("_carried"))
        .otherwise(F.lag(value_col).over(row_window))
        .alias("previous"),
    )


def _assign_range_slices(
    rows: DataFrame, key: str, order: Sequence[str], tie_break: Column | int = 0
) -> DataFrame:
    """Range-partition the rows into evenly sized, contiguous slices and add the partition id as ``_slice``.

    A key has at most one slice per shuffle partition, so a window over its slices is small. Spark resamples
    the range bounds on every execution; materializing the result keeps them consistent for all readers.
    """
    partitioned_df = rows.withColumn("_tie_break", F.lit(tie_break)).repartitionByRange(
        key, *order, "_tie_break"
    )
    return materialize(
        partitioned_df.select(*rows.columns, F.spark_partition_id().alias("_slice"))
    )
