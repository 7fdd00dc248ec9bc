"""Streaming jobs, each storing its results and checkpoint in one output folder.

On restart, Spark replays the unfinished micro-batch with the same batch ID. Each write is
committed atomically under that ID, so reprocessing a batch is idempotent.
"""

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.aggregates import EXACT_SUM_TYPE
from skyledger.operators.joins import StaticJoinSide, join_on_key
from skyledger.plans.catalog.cuts import STANDARD_CUTS, CatalogCuts, count_and_save_ids
from skyledger.plans.folders.report import report_line
from skyledger.plans.folders.scan import sum_text_files
from skyledger.plans.folders.sums import sum_files
from skyledger.plans.photometry.incremental import get_join_history
from skyledger.plans.photometry.join import forced_records, joined_line, object_records
from skyledger.sinks.filesystem import list_child_names, exists, publish_once
from skyledger.sinks.keyed_table import KeyedTable
from skyledger.sinks.text import read_saved_lines, write_lines
from skyledger.sources.exports import EXPOSURE_ID, KEY, MEASUREMENT, measurements
from skyledger.sources.layout import parse_lines
from skyledger.sources.listing import literal_path
from skyledger.sources.tables import fingerprint
from skyledger.sources.text import list_empty_files


class StreamJob(ABC):
    """Base class for jobs that process a stream in micro-batches with exactly-once semantics."""

    # Required input columns. Spark cannot push column pruning down to the scan from inside foreachBatch.
    reads: tuple[str, ...] = ("line_text",)

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A retry of the same batch only completes the missing writes."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval such as ``"1 minute"``, stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.select(*self.reads).writeStream.option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(self.process).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class CutReportStream(StreamJob):
    """Maintains the catalogue cut counts in ``counts`` and appends the high IDs to ``ids``."""

    _COUNTS = (
        "n_lines",
        "n_rejected",
        "n_high_id",
        "n_high_ra",
        "n_narrow_shape",
        "n_saved",
    )

    def __init__(
        self, spark: SparkSession, output: str, cuts: CatalogCuts = STANDARD_CUTS
    ) -> None:
        super().__init__(spark, output)
        self._cuts = cuts
        schema = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self._totals = KeyedTable(spark, f"{output}/counts", schema, self._add_up)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_ids_and_counts(folder: str) -> None:
            counts = count_and_save_ids(batch_df, folder, self._cuts)
            counts_df = self.spark.range(1, numPartitions=1).withColumns(
                {name: F.lit(n) for name, n in counts.items()}
            )
            self._totals.upsert(str(batch_id), counts_df)

        publish_once(
            self.spark, f"{self.output}/ids/batch={batch_id}", write_ids_and_counts
        )

    def result(self) -> DataFrame:
        return self._add_up(self._totals.read())

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return counts_df.agg(*_sum_columns(*counts_df.columns)).fillna(0)


class FileSumStream(StreamJob):
    """Sums each incoming file, appending its total to ``sums`` and its report line to ``report``."""

    reads = ("file_path", "file_text")
    _SCHEMA = "file_path string, total decimal(38,0), report_line string"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_sums(folder: str) -> None:
            self._totals(batch_df).withColumn(
                "report_line", report_line()
            ).write.parquet(folder)

        sums_path = f"{self.output}/sums/batch={batch_id}"
        publish_once(self.spark, sums_path, write_sums)
        _append_lines(
            _read_stored_batches(self.spark, sums_path, self._SCHEMA),
            "report_line",
            f"{self.output}/report",
            batch_id,
        )

    def result(self) -> DataFrame:
        return _read_stored_batches(self.spark, f"{self.output}/sums", self._SCHEMA)

    def _totals(self, batch_df: DataFrame) -> DataFrame:
        return sum_files(batch_df).select("file_path", "total")


class FolderSumStream(FileSumStream):
    """A ``FileSumStream`` over ``stream_file_paths``. Files are read line by line, so they can be any size."""

    reads = ("file_path",)

    def __init__(self, spark: SparkSession, output: str, folder: str) -> None:
        super().__init__(spark, output)
        self._folder = folder

    def _totals(self, batch_df: DataFrame) -> DataFrame:
        reported_df = self.result().filter(F.col("total") == 0)
        new_empty_files_df = list_empty_files(self.spark, self._folder).join(
            reported_df, "file_path", "left_anti"
        )
        totals_df = new_empty_files_df.withColumn(
            "total", F.lit(0).cast(EXACT_SUM_TYPE)
        )
        # Safe to collect: the source limits the number of paths per batch.
        if paths := [literal_path(row.file_path) for row in batch_df.collect()]:
            totals_df = totals_df.union(
                sum_text_files(self.spark, paths).select(totals_df.columns)
            )
        return totals_df


class JoinExportStream(StreamJob):
    """Runs a stream-static join of measurement lines with an object export and appends to ``pairs``.

    The columns the join needs are stored in ``measurements`` and ``objects``. If the export has grown since
    the last run, its n-th increment is first joined with the earlier measurements and written as batch -n.
    An export with deleted lines is rejected, because appended pairs cannot be retracted.
    """

    _SCHEMAS = {
        "measurements": f"{KEY} string, psf_flux string",
        "objects": f"{KEY} string, ra string, decl string",
    }

    def __init__(
        self, spark: SparkSession, output: str, object_lines: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self._take_in(object_records(object_lines))
        self._objects = StaticJoinSide(
            self._records("objects", self._batches("objects")), [KEY]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        publish_once(
            self.spark,
            f"{self.output}/measurements/batch={batch_id}",
            forced_records(batch_df).write.parquet,
        )
        self._append(
            self._objects.join(self._records("measurements", [batch_id])), batch_id
        )

    def result(self) -> DataFrame:
        return read_saved_lines(
            self.spark, f"{self.output}/pairs", "joined_line string"
        ).drop("batch")

    def _take_in(self, objects_df: DataFrame) -> None:
        """Complete any interrupted backfill, then store new object records and backfill their pairs."""
        if increment_ids := self._batches("objects"):
            self._pair_with_earlier(max(increment_ids))
            existing_df = self._records("objects", increment_ids)
            if fingerprint(existing_df) == fingerprint(objects_df):
                return
            if not existing_df.exceptAll(objects_df).isEmpty():
                raise ValueError(
                    f"object lines that {self.output} was joined with are gone; use a new output"
                )
            objects_df = objects_df.exceptAll(existing_df)
        publish_once(
            self.spark,
            f"{self.output}/objects/batch={len(increment_ids)}",
            objects_df.write.parquet,
        )
        self._pair_with_earlier(len(increment_ids))

    def _pair_with_earlier(self, increment_id: int) -> None:
        """Join an object increment with the committed batches. An uncommitted batch joins it on retry."""
        committed_ids = self._batches("pairs")
        if increment_id and -increment_id not in committed_ids:
            committed_df = self._records(
                "measurements",
                [batch_id for batch_id in committed_ids if batch_id >= 0],
            )
            self._append(
                join_on_key(
                    committed_df, self._records("objects", [increment_id]), KEY
                ),
                -increment_id,
            )

    def _append(self, pairs_df: DataFrame, batch_id: int) -> None:
        _append_lines(
            pairs_df.withColumn("joined_line", joined_line()),
            "joined_line",
            f"{self.output}/pairs",
            batch_id,
        )

    def _batches(self, table: str) -> list[int]:
        return [
            int(name.removeprefix("batch="))
            for name in list_child_names(self.spark, f"{self.output}/{table}")
        ]

    def _records(self, table: str, batch_ids: list[int]) -> DataFrame:
        folders = [f"{self.output}/{table}/batch={batch_id}" for batch_id in batch_ids]
        return self.spark.read.schema(self._SCHEMAS[table]).parquet(*folders)


class TwoSidedJoinStream(StreamJob):
    """Runs a stream-stream join of lines delivered within ``max_time_gap`` of each other.

    The input is the union of both streams, built by ``incremental.union_join_inputs``. Each pair is
    appended to ``pairs`` as soon as both of its lines have arrived.
    """

    reads = ("*",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_time_gap: timedelta = timedelta(hours=72),
    ) -> None:
        super().__init__(spark, output)
        self._history = get_join_history(spark, output, max_time_gap)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.add(batch_id, batch_df.filter(F.col("delivered_at").isNotNull()))
        pairs_df = self._history.new_pairs(batch_id)
        output_df = pairs_df.select(
            "joined_line",
            (F.col("object_at") <= F.col("forced_at")).alias("object_first"),
        )
        publish_once(
            self.spark, f"{self.output}/pairs/batch={batch_id}", output_df.write.parquet
        )

    def result(self) -> DataFrame:
        return _read_stored_batches(
            self.spark,
            f"{self.output}/pairs",
            "joined_line string, object_first boolean",
        )


class DailyDeliveryStream(StreamJob):
    """Maintains one row per delivery day in ``days``. Late lines update the row for their delivery day."""

    reads = ("line_text", "delivered_at")
    _SCHEMA = "delivery_day date, n_lines bigint, n_short bigint, n_flux bigint, flux_sum double"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._days = KeyedTable(spark, f"{output}/days", self._SCHEMA, self._add_up)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(
            batch_df.filter(F.col("delivered_at").isNotNull()), MEASUREMENT
        )
        updates_df = parsed_df.select(
            F.col("delivered_at").cast("date").alias("delivery_day"),
            F.lit(1).alias("n_lines"),
            F.when(F.col("reason").isin("blank", "short"), 1)
            .otherwise(0)
            .alias("n_short"),
            F.col("flux").isNotNull().cast("int").alias("n_flux"),
            F.col("flux").alias("flux_sum"),
        )
        self._days.upsert(str(batch_id), updates_df)

    def result(self) -> DataFrame:
        return (
            self._days.read()
            .withColumn("mean_flux", F.try_divide("flux_sum", "n_flux"))
            .drop("flux_sum")
        )

    @staticmethod
    def _add_up(daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy("delivery_day").agg(
            *_sum_columns("n_lines", "n_short", "n_flux", "flux_sum")
        )


class FluxTotalStream(StreamJob):
    """Maintains each object's measurement count, flux sum and latest flux in ``totals``."""

    _SCHEMA = f"{KEY} string, n_measurements bigint, flux_sum double, last_exposure_id bigint, last_flux double"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._totals = KeyedTable(spark, f"{output}/totals", self._SCHEMA, self._add_up)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = measurements(batch_df, EXPOSURE_ID).selectExpr(
            KEY,
            "1 AS n_measurements",
            "flux AS flux_sum",
            "exposure_id AS last_exposure_id",
            "flux AS last_flux",
        )
        self._totals.upsert(str(batch_id), updates_df)

    def result(self) -> DataFrame:
        mean_flux = (F.col("flux_sum") / F.col("n_measurements")).alias("mean_flux")
        return self._totals.read().select(
            KEY, "n_measurements", mean_flux, "last_exposure_id", "last_flux"
        )

    @staticmethod
    def _add_up(totals_df: DataFrame) -> DataFrame:
        latest_measurement = F.max(F.struct("last_exposure_id", "last_flux")).alias(
            "newest"
        )
        aggregated_df = totals_df.groupBy(KEY).agg(
            *_sum_columns("n_measurements", "flux_sum"), latest_measurement
        )
        return aggregated_df.select("*", "newest.*").drop("newest")


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _read_stored_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all batches in a Parquet folder, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema)
        .load([folder] if exists(spark, folder) else [], "parquet")
        .drop("batch")
    )


def _append_lines(df: DataFrame, column: str, folder: str, batch_id: int) -> None:
    publish_once(
        df.sparkSession, f"{folder}/batch={batch_id}", partial(write_lines, df, column)
    )
