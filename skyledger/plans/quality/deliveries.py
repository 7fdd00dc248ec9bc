"""Data quality checks for the exports: quarantine, file profiling, resent line detection and control totals."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.functions.fields import field_count
from skyledger.operators.aggregates import exact_sum
from skyledger.operators.joins import join_on_key
from skyledger.sinks.scratch import materialize, write_and_read_back
from skyledger.sources.exports import (
    EXPOSURE_ID,
    JOB_LAYOUTS,
    LINE_ORIGIN,
    MEASUREMENT,
    POSITION,
)
from skyledger.sources.layout import parse_lines, parse_valid_lines
from skyledger.sources.tables import union_tables

log = logging.getLogger(__name__)

_FILE_KEYS = ("source_table", "file_path")
_DATA_LAYOUTS = JOB_LAYOUTS | {"forced_lines": MEASUREMENT, "object_lines": POSITION}


@dataclass(frozen=True)
class QuarantineResult:
    """The quarantined lines and the number of rejected lines per table."""

    lines: DataFrame
    n_rejected: dict[str, int]

    @property
    def strict_run_would_pass(self) -> bool:
        """Whether the catalogue job and the join job would accept every line."""
        return not any(self.n_rejected.values())


def quarantine_lines(
    exports: Mapping[str, DataFrame], table_path: str
) -> QuarantineResult:
    """Write every line that its job would reject to a new Parquet table, with its origin and rejection reason."""
    output_columns = [*LINE_ORIGIN, "reason", "line_text"]
    parsed_lines = union_tables(
        {
            name: parse_lines(lines, JOB_LAYOUTS[name]).select(output_columns)
            for name, lines in exports.items()
        }
    )
    observation = Observation()
    rejected = parsed_lines.filter(F.col("reason").isNotNull()).observe(
        observation,
        *[F.count_if(F.col("source_table") == name).alias(name) for name in exports],
    )
    quarantine = QuarantineResult(
        write_and_read_back(rejected, table_path), observation.get
    )
    outcome = "pass" if quarantine.strict_run_would_pass else "fail"
    log.info(
        "a strict run would %s; rejected lines: %s", outcome, quarantine.n_rejected
    )
    return quarantine


def profile_files(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each file's total, blank, ragged and duplicate line counts and its maximum line length.

    The first shuffle is keyed by file and line text, so a huge file is distributed across all tasks,
    while identical lines are combined map-side.
    """
    line = F.col("line_text")
    n_copies = F.col("count")
    stats_by_field_count = union_tables(
        {
            name: lines.groupBy("file_path", "line_text")
            .count()
            .groupBy(
                "file_path",
                field_count(line, JOB_LAYOUTS[name].delimiter).alias("n_fields"),
            )
            .agg(
                F.sum(n_copies).alias("n_lines"),
                F.sum(F.when(line == "", n_copies).otherwise(0)).alias("n_blank"),
                F.sum(n_copies - 1).alias("n_repeats"),
                F.max(F.octet_length(line)).alias("longest_bytes"),
            )
            for name, lines in exports.items()
        }
    )
    return stats_by_field_count.groupBy(*_FILE_KEYS).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_blank").alias("n_blank"),
        F.max(F.struct("n_lines", "n_fields"))["n_fields"].alias("usual_fields"),
        (F.sum("n_lines") - F.max("n_lines")).alias("n_ragged"),
        F.sum("n_repeats").alias("n_repeats"),
        F.max("longest_bytes").alias("longest_bytes"),
    )


def count_resent_lines(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count, as ``n_resent``, each file's data lines that were first delivered in another file, per ``first_path``.

    ``n_lines`` counts all the file's data lines, and ``resent_share`` is 1 for a full copy. Headers,
    blank lines and other unparseable lines are excluded because they are identical across many files.

    Lines are compared by a 128-bit digest to avoid shuffling their text. Each line is matched only to the
    first file that contained it, not to every such file. A null delivery time sorts first.
    """
    digest_columns = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "source_table", "line_text")
        for seed in (1, 2)
    }
    valid_lines_by_table = {
        name: parse_valid_lines(lines, _DATA_LAYOUTS[name]).select(lines.columns)
        for name, lines in exports.items()
    }
    lines = materialize(
        union_tables(valid_lines_by_table)
        .withColumns(digest_columns)
        .select(*_FILE_KEYS, "delivered_at", *digest_columns)
    )
    cross_file_duplicates = materialize(
        lines.groupBy(*digest_columns)
        .agg(
            F.min(F.struct("delivered_at", "file_path"))["file_path"].alias(
                "first_path"
            ),
            (F.min(F.xxhash64("file_path")) < F.max(F.xxhash64("file_path"))).alias(
                "is_shared"
            ),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    resent_lines = join_on_key(
        lines.drop("delivered_at"), cross_file_duplicates, list(digest_columns)
    ).filter("file_path != first_path")
    return (
        resent_lines.groupBy(*_FILE_KEYS, "first_path")
        .agg(F.count("*").alias("n_resent"))
        .join(
            lines.groupBy(*_FILE_KEYS).agg(F.count("*").alias("n_lines")),
            list(_FILE_KEYS),
        )
        .withColumn("resent_share", F.col("n_resent") / F.col("n_lines"))
    )


def compute_control_totals(forced_lines: DataFrame) -> DataFrame:
    """Return each measurement file's line count, plus the count and sum of its exposure ids and fluxes."""
    return (
        parse_lines(forced_lines, MEASUREMENT.extended(EXPOSURE_ID))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("exposure_id").alias("n_second"),
            exact_sum(F.col("exposure_id")).alias("second_total"),
            F.count("flux").alias("n_flux"),
            F.coalesce(F.sum("flux"), F.lit(0.0)).alias("flux_total"),
        )
    )
