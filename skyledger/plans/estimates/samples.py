"""Estimate job results at a fraction of the cost of a full run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sampling import is_sampled
from skyledger.plans.catalog.cuts import CatalogCuts
from skyledger.plans.photometry.join import PAIR_FIELDS, forced_records, object_records
from skyledger.sources.exports import CATALOG, KEY, LINE_ORIGIN, OBJECT_TEXT
from skyledger.sources.layout import parse_valid_lines


def estimate_cut_counts(
    lines: DataFrame, one_in: int, seed: int, cuts: CatalogCuts
) -> DataFrame:
    """Return each cut's pass count in a sample, with the extrapolated count and its standard error.

    Lines are sampled by hashing their source location with the seed. Only sampled lines are parsed.
    """
    sampled = parse_valid_lines(
        lines.filter(is_sampled(1 / one_in, seed, *LINE_ORIGIN)), CATALOG
    )
    counts = sampled.agg(
        *[
            F.count_if(predicate).alias(name)
            for name, predicate in cuts.by_name().items()
        ]
    )
    n_sampled = F.col("n_sampled")
    return counts.unpivot([], None, "cut_name", "n_sampled").withColumns(
        {
            "approx_count": one_in * n_sampled,
            "standard_error": F.sqrt(one_in * (one_in - 1) * n_sampled),
        }
    )


def estimate_join_size(forced_lines: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Return a single row with the number of pairs and bytes that the join export would write.

    Both sides are pre-aggregated by join key and their totals multiplied, so no pairs are generated.
    Sampling would scan just as much data, so the result is exact for any input size.
    """
    # Each field in a joined line is followed by one byte: a delimiter or the line feed.
    line_bytes = F.octet_length(F.concat(*OBJECT_TEXT.names)) + len(PAIR_FIELDS)
    object_stats = (
        object_records(object_lines)
        .groupBy(KEY)
        .agg(F.count("*").alias("n_partners"), F.sum(line_bytes).alias("partner_bytes"))
    )
    forced_stats = (
        forced_records(forced_lines)
        .groupBy(KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.octet_length("psf_flux")).alias("flux_bytes"),
        )
    )
    n_lines = F.col("n_lines")
    n_partners = F.col("n_partners")
    totals = forced_stats.join(object_stats, KEY).agg(
        F.sum(n_lines * n_partners).alias("approx_pairs"),
        F.sum(
            n_lines * F.col("partner_bytes") + F.col("flux_bytes") * n_partners
        ).alias("approx_bytes"),
    )
    return totals.fillna(0)
