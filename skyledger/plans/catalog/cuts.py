"""The catalogue job: count the lines that pass each of three selection cuts and save the ids that pass the first."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.comparisons import (
    equal_to,
    greater_than,
    strictly_between,
    less_than,
)
from skyledger.operators.aggregates import conditional_counts
from skyledger.sinks.filesystem import publish_once, require_absent
from skyledger.sinks.text import read_saved_lines, write_lines
from skyledger.sources.exports import CATALOG, NOT_MEASURED
from skyledger.sources.layout import (
    EmptyPolicy,
    Field,
    Kind,
    parse_lines,
    parse_valid_lines,
)
from skyledger.sources.listing import Paths
from skyledger.sources.tables import literal_table
from skyledger.sources.text import read_lines


@dataclass(frozen=True)
class CatalogCuts:
    """The bounds of the three selection cuts. All bounds are exclusive."""

    id_above: int = 433327840000000
    ra_above: float = 90.0
    shape_above: float = 0.17
    shape_below: float = 0.18

    def high_id(self) -> Column:
        """Return the predicate on ``object_id``, using integer comparison."""
        return F.col("object_id") > self.id_above

    def high_ra(self) -> Column:
        """Return the predicate on the right ascension ``ra_ps``."""
        return greater_than(F.col("ra_ps"), self.ra_above)

    def narrow_shape(self) -> Column:
        """Return the predicate on the ellipticity ``ue1_sg``."""
        return strictly_between(F.col("ue1_sg"), self.shape_above, self.shape_below)

    def by_name(self) -> dict[str, Column]:
        """Return all three predicates, keyed by cut name."""
        return {
            "high_id": self.high_id(),
            "high_ra": self.high_ra(),
            "narrow_shape": self.narrow_shape(),
        }


STANDARD_CUTS = CatalogCuts()


def run_catalog_job(
    spark: SparkSession,
    paths: Paths,
    output: str,
    cuts: CatalogCuts = STANDARD_CUTS,
    strict: bool = False,
) -> DataFrame:
    """Run ``build_cut_report`` on text files."""
    return build_cut_report(read_lines(spark, paths), output, cuts, strict)


def build_cut_report(
    lines: DataFrame,
    output: str,
    cuts: CatalogCuts = STANDARD_CUTS,
    strict: bool = False,
) -> DataFrame:
    """Write the ids that pass ``high_id`` to the new directory ``output`` and return one row of counts.

    The counts come from ``count_and_save_ids``, except that ``n_saved`` is counted by reading the output back.
    """
    counts = count_and_save_ids(lines, output, cuts, strict)
    del counts["n_saved"]
    saved_count = read_saved_lines(lines.sparkSession, output, "object_id string").agg(
        F.count("*").alias("n_saved")
    )
    return saved_count.select(
        *[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()], "n_saved"
    )


def count_and_save_ids(
    lines: DataFrame,
    output: str,
    cuts: CatalogCuts = STANDARD_CUTS,
    strict: bool = False,
) -> dict[str, int]:
    """Write the ids that pass ``high_id`` and return the total, rejected, per-cut and saved line counts.

    The counts are observed metrics on the write, so this is one scan without a shuffle. They are collected
    in the job's final stage, where Spark counts each task once even if it is retried. With ``strict``, a
    rejected line fails the job without leaving an output directory that would block a rerun.
    """
    observation = Observation()
    is_valid = F.col("reason").isNull()
    observed = parse_lines(lines, CATALOG, strict).observe(
        observation,
        F.count("*").alias("n_lines"),
        F.count("reason").alias("n_rejected"),
        *_cut_count_columns(cuts),
    )
    write_metrics = {}

    def write_ids(path: str) -> None:
        write_metrics["n_saved"] = write_lines(
            observed.filter(is_valid & cuts.high_id()), "object_id", path
        )

    if strict:
        require_absent(lines.sparkSession, output)
        publish_once(lines.sparkSession, output, write_ids)
    else:
        write_ids(output)
    return observation.get | write_metrics


def count_cuts_per_file(
    lines: DataFrame, cuts: CatalogCuts = STANDARD_CUTS
) -> DataFrame:
    """Return each file's valid line count, per-cut counts, and minimum and maximum valid id."""
    valid_id = F.when(F.col("reason").isNull(), F.col("object_id"))
    return (
        parse_lines(lines, CATALOG)
        .groupBy("file_path")
        .agg(
            F.count(valid_id).alias("n_valid"),
            *_cut_count_columns(cuts),
            F.min(valid_id).alias("min_id"),
            F.max(valid_id).alias("max_id"),
        )
    )


def count_cut_overlaps(
    lines: DataFrame, cuts: CatalogCuts = STANDARD_CUTS
) -> DataFrame:
    """Count the valid lines in each of the eight pass/fail combinations of the cuts."""
    predicates = cuts.by_name()
    outcomes = parse_valid_lines(lines, CATALOG).select(
        *[predicate.alias(name) for name, predicate in predicates.items()]
    )
    combinations = literal_table(
        lines.sparkSession,
        product([False, True], repeat=len(predicates)),
        outcomes.schema.toDDL(),
    )
    weighted = outcomes.withColumn("n", F.lit(1)).unionByName(
        combinations.withColumn("n", F.lit(0))
    )
    return weighted.groupBy(*predicates).agg(F.sum("n").alias("n_lines"))


def filter_equal_to(
    lines: DataFrame, filters: Mapping[str, tuple[str, int | float]]
) -> DataFrame:
    """Return one row per valid line and equality cut that it passes. ``filters`` maps cut names to (field, value)."""
    passed_cuts = [
        F.when(equal_to(F.col(field), value), name)
        for name, (field, value) in filters.items()
    ]
    return (
        parse_valid_lines(lines, CATALOG)
        .select(
            F.explode(F.array(*passed_cuts)).alias("cut_name"),
            "file_path",
            "line_no",
            "object_id",
        )
        .filter(F.col("cut_name").isNotNull())
    )


def count_shapes_below(lines: DataFrame, threshold: float) -> DataFrame:
    """Count the outcomes of ``ue1_sg < threshold`` with empty fields treated as -1, and again as null."""
    shape = F.col("ue1_sg")
    outcomes = {
        "minus_one": less_than(F.coalesce(shape, F.lit(NOT_MEASURED)), threshold),
        "unknown": less_than(shape, threshold),
    }
    counts_per_rule = [
        F.struct(
            F.lit(rule).alias("empty_rule"),
            *conditional_counts(
                {"pass": outcome, "fail": ~outcome, "unknown": outcome.isNull()}
            ),
        )
        for rule, outcome in outcomes.items()
    ]
    layout = CATALOG.extended(
        Field(55, "ue1_sg", Kind.NUMBER, on_empty=EmptyPolicy.NULL)
    )
    return (
        parse_valid_lines(lines, layout)
        .agg(F.array(*counts_per_rule).alias("rules"))
        .select(F.inline("rules"))
    )


def _cut_count_columns(cuts: CatalogCuts) -> list[Column]:
    is_valid = F.col("reason").isNull()
    return conditional_counts(
        {name: is_valid & predicate for name, predicate in cuts.by_name().items()}
    )
