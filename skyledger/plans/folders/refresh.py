"""A persisted table of per-file sums, updated incrementally as files are added, rewritten or deleted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.aggregates import latest_per_key
from skyledger.plans.folders.sums import sum_files
from skyledger.sinks.keyed_table import KeyedTable

_SCHEMA = "file_path string, total decimal(38,0), change_id bigint"


class FileSumTable:
    """Tracks the total for the latest version of each file, even if change events arrive out of order.

    A deleted file is kept as a tombstone with a null total, so a late-arriving older event cannot
    restore it. Only files in the batch are summed, before the shuffle, so file contents are never shuffled.
    """

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        keep_latest = partial(latest_per_key, keys=["file_path"], order=["change_id"])
        self._table = KeyedTable(spark, table_path, _SCHEMA, keep_latest)

    def load(self, files: DataFrame) -> bool:
        """Load the sums for the initial snapshot. Return False if it was already loaded."""
        return self.apply(
            "initial", files.withColumn("change_id", F.lit(None).cast("bigint"))
        )

    def apply(self, batch_name: str, changes: DataFrame) -> bool:
        """Upsert a batch of change events, treating null ``file_text`` as a delete. Return False if already applied."""
        return self._table.upsert(batch_name, sum_files(changes))

    def current(self) -> DataFrame:
        """Return the non-deleted files with their ``total`` and latest ``change_id``."""
        return (
            self._table.read()
            .filter(F.col("total").isNotNull())
            .select("file_path", "total", "change_id")
        )
