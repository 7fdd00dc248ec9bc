"""A Parquet table with one row per key and exactly-once batch upserts."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.sinks.filesystem import list_child_names, publish_once, get_size_bytes

_FULL, _DELTA = "full", "delta"


class _Version(NamedTuple):
    number: str
    kind: str
    batch: str


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table stored as one atomically published folder per batch.

    ``merge`` reduces rows matching ``schema`` to one per key and must be commutative and associative.
    While the table is smaller than ``rewrite_below_bytes``, each batch writes a full snapshot
    (copy-on-write). After that, each batch writes a delta with only the changed keys (merge-on-read).
    Once ``max_deltas`` deltas have accumulated, the next batch compacts them into a full snapshot.

    Versions are never overwritten or deleted, so readers and restarted jobs always see a consistent table.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    rewrite_below_bytes: int = 64 << 20
    max_deltas: int = 32

    def read(self) -> DataFrame:
        """Read the current table state, merging any deltas."""
        live_versions = self._live(self._versions())
        return (
            self.merge(self._scan(live_versions))
            if len(live_versions) > 1
            else self._scan(live_versions)
        )

    def upsert(self, batch_name: str, updates_df: DataFrame) -> bool:
        """Upsert a batch and return True, or return False if a batch with this name was already applied."""
        if not re.fullmatch(r"[\w.-]+", batch_name):
            raise ValueError(
                f"a batch name takes letters, digits, '_', '.' and '-' only: {batch_name!r}"
            )
        versions = self._versions()
        if any(version.batch == batch_name for version in versions):
            return False
        live_versions = self._live(versions)
        target_df = self._scan(live_versions)
        updates_df = updates_df.select(target_df.columns)
        kind = _FULL if self._is_rewrite_due(live_versions) else _DELTA
        merged_df = self.merge(
            target_df.unionByName(updates_df) if kind == _FULL else updates_df
        ).to(target_df.schema)
        version_number = int(versions[-1].number) + 1 if versions else 1
        version = _Version(f"{version_number:08d}", kind, batch_name)
        return publish_once(self.spark, self._path(version), merged_df.write.parquet)

    def superseded_folders(self) -> list[str]:
        """Return the version folders that new readers no longer need.

        Their files can be deleted, but the folders must remain because their names track applied batches.
        """
        versions = self._versions()
        return [
            self._path(version)
            for version in versions[: len(versions) - len(self._live(versions))]
        ]

    def _is_rewrite_due(self, live_versions: list[_Version]) -> bool:
        if not live_versions or len(live_versions) > self.max_deltas:
            return True
        size_bytes = sum(
            get_size_bytes(self.spark, self._path(version)) for version in live_versions
        )
        return size_bytes < self.rewrite_below_bytes

    def _versions(self) -> list[_Version]:
        return [
            _Version(*name.split("-", 2))
            for name in list_child_names(self.spark, self.folder)
        ]

    @staticmethod
    def _live(versions: list[_Version]) -> list[_Version]:
        """Return the latest full snapshot and all subsequent deltas."""
        snapshot_index = max(
            (i for i, version in enumerate(versions) if version.kind == _FULL),
            default=0,
        )
        return versions[snapshot_index:]

    def _path(self, version: _Version) -> str:
        return f"{self.folder}/{'-'.join(version)}"

    def _scan(self, versions: list[_Version]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._path, versions))
