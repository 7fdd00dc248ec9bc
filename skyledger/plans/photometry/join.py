"""The join job: attach its object's position to every flux measurement.

Join keys are compared as exact strings: ``01`` does not match ``1``, and empty keys match each other.
A key with m measurement lines and n object lines produces m * n pairs. No value is parsed or reformatted.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.functions.fields import join_fields
from skyledger.operators.joins import fits_broadcast, profile_join_keys, join_on_key
from skyledger.operators.skew import KeyStats
from skyledger.sinks.filesystem import require_absent
from skyledger.sinks.text import read_saved_lines, write_lines
from skyledger.sources.exports import FORCED_TEXT, KEY, OBJECT_TEXT, line_key
from skyledger.sources.layout import parse_valid_lines
from skyledger.sources.listing import Paths
from skyledger.sources.tables import literal_table
from skyledger.sources.text import read_lines

log = logging.getLogger(__name__)

# The fields of a joined line, and their delimiter.
PAIR_FIELDS = (KEY, "psf_flux", "ra", "decl")
PAIR_DELIMITER = ";"

PREVIEW_ROWS = 3
_PREVIEW_PROBES = 200


@dataclass(frozen=True)
class JoinReport:
    """Row counts for a run of the join job, and its output ``lines``, one per joined pair."""

    n_forced_lines: int
    n_object_lines: int
    n_pairs: int
    lines: DataFrame

    @cached_property
    def n_saved(self) -> int:
        """The number of output lines, which equals ``n_pairs``. Triggers a scan of the output directory."""
        return self.lines.count()

    @cached_property
    def preview_lines(self) -> list[str]:
        """Up to three arbitrary output lines."""
        return [row.joined_line for row in self.lines.take(PREVIEW_ROWS)]

    @property
    def preview_pairs(self) -> list[tuple[str, ...]]:
        """The preview lines split into fields, in ``PAIR_FIELDS`` order."""
        return [tuple(line.split(PAIR_DELIMITER)) for line in self.preview_lines]


def forced_records(forced_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Extract the join key and flux as strings from measurement lines with at least three fields."""
    return parse_valid_lines(forced_lines, FORCED_TEXT, strict).select(
        FORCED_TEXT.names
    )


def object_records(object_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Extract the join key and position as strings from object lines with at least three fields."""
    return parse_valid_lines(object_lines, OBJECT_TEXT, strict).select(
        OBJECT_TEXT.names
    )


def joined_line() -> Column:
    """Return a column that formats a joined pair as ``key;flux;ra;decl``."""
    return join_fields(PAIR_DELIMITER, *PAIR_FIELDS)


def join_records(
    forced_df: DataFrame,
    objects_df: DataFrame,
    key_stats: Sequence[KeyStats] | None = None,
) -> DataFrame:
    """Inner join measurement and object records on the key and add a ``joined_line`` column."""
    return join_on_key(forced_df, objects_df, KEY, censuses=key_stats).withColumn(
        "joined_line", joined_line()
    )


def join_lines(
    forced_lines: DataFrame,
    object_lines: DataFrame,
    key_stats: Sequence[KeyStats] | None = None,
) -> DataFrame:
    """Parse raw measurement and object lines and join them with ``join_records``."""
    return join_records(
        forced_records(forced_lines), object_records(object_lines), key_stats
    )


def run_join_job(
    spark: SparkSession,
    forced_paths: Paths,
    object_paths: Paths,
    output: str,
    strict: bool = False,
) -> JoinReport:
    """Run ``export_join`` on text files."""
    return export_join(
        read_lines(spark, forced_paths), read_lines(spark, object_paths), output, strict
    )


def export_join(
    forced_lines: DataFrame, object_lines: DataFrame, output: str, strict: bool = False
) -> JoinReport:
    """Write the joined lines to the new directory ``output``, running the join only once.

    With ``strict``, a line with fewer than three fields fails the job before anything is written.
    """
    spark = forced_lines.sparkSession
    require_absent(spark, output)
    forced_stats, object_stats = _count_inputs(forced_lines, object_lines, strict)
    n_pairs = write_lines(
        join_lines(forced_lines, object_lines, [forced_stats, object_stats]),
        "joined_line",
        output,
    )
    log.info(
        "read %d measurement and %d object lines; saved %d pairs",
        forced_stats.n_rows,
        object_stats.n_rows,
        n_pairs,
    )
    return JoinReport(
        forced_stats.n_rows,
        object_stats.n_rows,
        n_pairs,
        read_saved_lines(spark, output, "joined_line string"),
    )


def preview_pairs(
    forced_lines: DataFrame, object_lines: DataFrame, n_pairs: int = PREVIEW_ROWS
) -> DataFrame:
    """Return ``n_pairs`` arbitrary joined pairs, or all of them if there are fewer.

    A limit on a shuffle join still incurs the full shuffle. To avoid that, a small sample of
    measurements is joined to the objects first, and the full join runs only if there are too few matches.
    """
    forced_df = forced_records(forced_lines)
    objects_df = object_records(object_lines)
    if not fits_broadcast(objects_df):
        sample_df = literal_table(
            forced_df.sparkSession,
            forced_df.take(_PREVIEW_PROBES),
            forced_df.schema.toDDL(),
        )
        joined_df = join_records(sample_df, objects_df)
        if len(matched_rows := joined_df.take(n_pairs)) == n_pairs:
            return literal_table(
                forced_df.sparkSession, matched_rows, joined_df.schema.toDDL()
            )
    return join_records(forced_df, objects_df).limit(n_pairs)


def _count_inputs(
    forced_lines: DataFrame, object_lines: DataFrame, strict: bool
) -> list[KeyStats]:
    """Count and validate both inputs, detecting hot keys in the same pass if the join needs them.

    Metrics collected in the join's shuffle map stage would double-count rows whenever Spark
    reruns a task after losing an executor.
    """
    key_dfs = [
        records(lines, strict=True) if strict else lines.select(line_key().alias(KEY))
        for records, lines in (
            (forced_records, forced_lines),
            (object_records, object_lines),
        )
    ]
    if fits_broadcast(object_records(object_lines)):
        return [KeyStats(df.count(), large_keys={}) for df in key_dfs]
    return [profile_join_keys(df, [KEY]) for df in key_dfs]
