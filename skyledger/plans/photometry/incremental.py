"""Incremental join that appends new pairs as more lines of either export are delivered."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import (
    fits_broadcast,
    profile_join_keys,
    join_on_key,
    join_sample_rate,
    materialize_unless_small,
)
from skyledger.operators.skew import KeyStats
from skyledger.plans.photometry.join import joined_line
from skyledger.sinks.filesystem import (
    list_child_names,
    exists,
    glob_exists,
    publish_once,
)
from skyledger.sinks.scratch import write_and_read_back
from skyledger.sinks.text import read_saved_lines, write_lines
from skyledger.sources.exports import FORCED_TEXT, KEY, OBJECT_TEXT
from skyledger.sources.layout import parse_valid_lines
from skyledger.sources.lookup import key_index_options, prefilter_by_keys

_LAYOUTS = {"forced": FORCED_TEXT, "object": OBJECT_TEXT}
# A delivery is the set of lines that share a source file and delivery time.
_DELIVERY_COLUMNS = ("side", "file_path", "delivered_at")
_MANIFEST_SCHEMA = "side string, file_path string, delivered_at timestamp_ntz, step int"
_RECORD_SCHEMA = f"{KEY} string, psf_flux string, ra string, decl string, {_MANIFEST_SCHEMA}, period int"
_SAMPLE_SCHEMA = f"{KEY} string, n_records double, {_MANIFEST_SCHEMA}, period int"
_JOIN_KEYS = (KEY, "period")


def union_join_inputs(forced_lines: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Union the join and delivery columns of both exports into one batch or stream, tagged by ``side``."""
    forced, objects = (
        parse_valid_lines(lines, layout)
        .withColumn("side", F.lit(side))
        .select(*layout.names, *_DELIVERY_COLUMNS)
        for (side, layout), lines in zip(_LAYOUTS.items(), (forced_lines, object_lines))
    )
    return forced.unionByName(objects, allowMissingColumns=True)


@dataclass(frozen=True)
class JoinHistory:
    """Join state: all records ingested from both exports, in numbered steps that each have a delivery manifest.

    Storing records as Parquet avoids reparsing them and gives the planner an accurate size for each
    step, so a small step is broadcast and the history is not shuffled. Files are sorted and indexed
    by key, so a step with few keys reads only the row groups that may contain them. Each step also
    stores a small key sample, so hot keys can be detected without scanning the records.

    If ``within`` is set, lines join only when delivered at most that far apart. Records are then
    partitioned into periods of whole days, each at least ``within`` long. The period is part of the
    join key, so a line is compared only with lines in the same period and the two adjacent ones.
    """

    spark: SparkSession
    folder: str
    within: timedelta | None = None

    def add(self, step: int, records: DataFrame) -> None:
        """Store records from ``union_join_inputs`` as the given step. No-op if the step already exists."""

        def write_step(path: str) -> None:
            sorted_records = records.withColumn(
                "period", self._period()
            ).sortWithinPartitions("side", "period", KEY)
            sorted_records.write.options(**key_index_options(KEY)).partitionBy(
                "side", "period"
            ).parquet(path)
            stored_records = self.spark.read.schema(_RECORD_SCHEMA).parquet(path)
            sample = write_and_read_back(
                _sample_keys(stored_records, step), f"{path}/_sample"
            )
            sample.select(*_DELIVERY_COLUMNS, "step").distinct().write.parquet(
                f"{path}/_manifest"
            )

        publish_once(self.spark, f"{self.folder}/step={step}", write_step)

    def n_steps(self) -> int:
        """Return the number of stored steps."""
        return len(list_child_names(self.spark, self.folder))

    def deliveries(self, step: int | str = "*") -> DataFrame:
        """Return the ingested deliveries and the ``step`` of each, reading only the manifests."""
        return self._scan(
            _MANIFEST_SCHEMA, f"step={step}/_manifest", recursiveFileLookup="true"
        )

    def unseen(self, records: DataFrame) -> DataFrame:
        """Return the records whose delivery has not been ingested yet."""
        if not self.n_steps():
            return records
        # Join on a struct for null-safe equality, since the delivery time may be null.
        delivery_key = F.struct(*_DELIVERY_COLUMNS).alias("delivery")
        ingested = materialize_unless_small(self.deliveries().select(delivery_key))
        return join_on_key(
            records.select("*", delivery_key), ingested, "delivery", "left_anti"
        ).drop("delivery")

    def new_pairs(self, step: int) -> DataFrame:
        """Return the pairs whose later line arrived in this step, with ``forced_at`` and ``object_at``."""
        has_history = self.n_steps() > 1
        candidate_filters = {
            "forced": (F.col("step") < step) & self._in_reach_of("object", step),
            "object": (F.col("step") <= step) & self._in_reach_of("forced", step),
        }

        @cache
        def get_key_stats() -> Mapping[str, KeyStats]:
            return self._censuses(step, candidate_filters)

        def read_candidates(new_records: DataFrame, side: str) -> DataFrame:
            candidates = self._records(side).filter(candidate_filters[side])
            should_prefilter = (
                has_history
                and fits_broadcast(new_records)
                and not fits_broadcast(candidates)
            )
            return (
                prefilter_by_keys(candidates, new_records, KEY)
                if should_prefilter
                else candidates
            )

        def join_sides(
            forced: DataFrame, objects: DataFrame, *stats_names: str
        ) -> DataFrame:
            sides = forced.drop("step"), objects.withColumn(
                "period", F.explode(self._reach())
            ).drop("step")
            if any(map(fits_broadcast, sides)) or not self._has_samples():
                return join_on_key(*sides, _JOIN_KEYS)
            return join_on_key(
                *sides,
                _JOIN_KEYS,
                censuses=[get_key_stats()[name] for name in stats_names],
            )

        new_forced = self._records("forced", step)
        new_objects = self._records("object", step)
        pairs = join_sides(
            new_forced,
            read_candidates(new_forced, "object"),
            "new_forced",
            "object_partners",
        )
        if has_history:
            old_forced = read_candidates(new_objects, "forced")
            pairs = pairs.unionByName(
                join_sides(old_forced, new_objects, "forced_partners", "new_objects")
            )
        if self.within is not None:
            pairs = pairs.filter(
                F.abs(F.col("forced_at") - F.col("object_at")) <= F.lit(self.within)
            )
        return pairs.withColumn("joined_line", joined_line())

    def _censuses(
        self, step: int, candidate_filters: Mapping[str, Column]
    ) -> Mapping[str, KeyStats]:
        """Compute key statistics for each side of a step's two joins in a single scan of the samples."""
        is_new = F.col("step") == step
        is_object = F.col("side") == "object"
        side_filters = {
            "new_forced": ~is_object & is_new,
            "new_objects": is_object & is_new,
            "forced_partners": ~is_object & candidate_filters["forced"],
            "object_partners": is_object & candidate_filters["object"],
        }
        samples = (
            self._scan(_SAMPLE_SCHEMA, "step=*/_sample", recursiveFileLookup="true")
            .filter(F.col(KEY).isNotNull() & reduce(or_, side_filters.values()))
            .withColumns(side_filters)
            .withColumn(
                "period",
                F.explode(
                    F.when(is_object, self._reach()).otherwise(F.array("period"))
                ),
            )
        )
        return profile_join_keys(
            samples, _JOIN_KEYS, weight="n_records", parts=list(side_filters)
        ).parts

    def _has_samples(self) -> bool:
        """Return whether the history was created with key samples. If not, joins scan the records for hot keys."""
        steps = list_child_names(self.spark, self.folder)
        return bool(steps) and exists(self.spark, f"{self.folder}/{steps[0]}/_sample")

    def _in_reach_of(self, side: str, step: int) -> Column:
        """Build a partition filter for the periods that can join with the records of this side and step."""
        partition_dirs = list_child_names(
            self.spark, f"{self.folder}/step={step}/side={side}"
        )
        periods = {
            int(name.removeprefix("period=")) + offset
            for name in partition_dirs
            for offset in self._shifts()
        }
        return F.col("period").isin(*sorted(periods))

    def _reach(self) -> Column:
        return F.array(*[F.col("period") + offset for offset in self._shifts()])

    def _shifts(self) -> list[int]:
        return [0] if self.within is None else [-1, 0, 1]

    def _period(self) -> Column:
        if self.within is None:
            return F.lit(0)
        n_days = max(1, math.ceil(self.within / timedelta(days=1)))
        return F.floor(F.unix_date(F.col("delivered_at").cast("date")) / n_days).cast(
            "int"
        )

    def _records(self, side: str, step: int | str = "*") -> DataFrame:
        records = self._scan(
            _RECORD_SCHEMA, f"step={step}/side={side}", basePath=self.folder
        )
        return records.select(
            *_LAYOUTS[side].names,
            F.col("delivered_at").alias(f"{side}_at"),
            "step",
            "period",
        )

    def _scan(self, schema: str, glob: str, **options: str) -> DataFrame:
        path_glob = f"{self.folder}/{glob}"
        return self.spark.read.load(
            [path_glob] if glob_exists(self.spark, path_glob) else [],
            "parquet",
            schema,
            **options,
        )


def append_new_pairs(
    forced_lines: DataFrame,
    object_lines: DataFrame,
    output: str,
    run_no: int | None = None,
) -> int:
    """Append the pairs produced by new deliveries to ``output`` and return the run number.

    The inputs may include deliveries that were already ingested. A run first stores the new records,
    which marks their deliveries as ingested, and then publishes its pairs. Both writes are atomic,
    so retrying an interrupted run neither loses nor duplicates data. ``run_no`` defaults to the
    first unfinished run; repeating a finished run is a no-op.
    """
    spark = forced_lines.sparkSession
    next_run_no = count_finished_runs(spark, output) + 1
    run_no = next_run_no if run_no is None else run_no
    if not 1 <= run_no <= next_run_no:
        raise ValueError(
            f"run {run_no} is out of turn: run {next_run_no} is due in {output}"
        )
    history = get_join_history(spark, output)

    def write_run(path: str) -> None:
        history.add(
            run_no, history.unseen(union_join_inputs(forced_lines, object_lines))
        )
        write_lines(history.new_pairs(run_no), "joined_line", path)

    publish_once(spark, f"{output}/pairs/run_no={run_no}", write_run)
    return run_no


def count_finished_runs(spark: SparkSession, output: str) -> int:
    """Count the runs that have appended their pairs to ``output``."""
    return len(list_child_names(spark, f"{output}/pairs"))


def is_run_due(forced_lines: DataFrame, object_lines: DataFrame, output: str) -> bool:
    """Return whether a run was interrupted or the inputs contain deliveries not yet ingested."""
    history = get_join_history(forced_lines.sparkSession, output)
    was_interrupted = history.n_steps() > count_finished_runs(history.spark, output)
    return (
        was_interrupted
        or not history.unseen(union_join_inputs(forced_lines, object_lines)).isEmpty()
    )


def get_join_history(
    spark: SparkSession, output: str, within: timedelta | None = None
) -> JoinHistory:
    """Return the history of records ingested by the incremental join in ``output``."""
    return JoinHistory(spark, f"{output}/records", within)


def read_appended_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read every saved ``joined_line`` with the ``run_no`` that appended it."""
    return read_saved_lines(spark, f"{output}/pairs", "joined_line string, run_no int")


def _sample_keys(records: DataFrame, step: int) -> DataFrame:
    """Sample the join keys of each delivery and estimate each key's record count as ``n_records``.

    Unsampled records are grouped under a null key, so every delivery appears in the result. The step
    is used as the seed because a fixed seed would skip the same row positions in every step.
    """
    sample_rate = join_sample_rate(records.sparkSession)
    return (
        records.withColumn(KEY, F.when(F.rand(step) < sample_rate, F.col(KEY)))
        .groupBy(*_DELIVERY_COLUMNS, *_JOIN_KEYS)
        .agg((F.count(KEY) / sample_rate).alias("n_records"))
        .withColumn("step", F.lit(step))
    )
