"""Estimation queries on the line tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.catalog.cuts import STANDARD_CUTS, CatalogCuts
from skyledger.plans.estimates import samples
from skyledger.sources.tables import read_exports, read_join_inputs, read_table


def approx_cut_counts(
    spark: SparkSession,
    data_dir: str,
    one_in: int = 10,
    seed: int = 7,
    cuts: CatalogCuts = STANDARD_CUTS,
) -> DataFrame:
    """Estimate the three cut counts, with standard errors, from a random sample of the catalogue."""
    return samples.estimate_cut_counts(
        read_table(spark, data_dir, "catalog_lines"), one_in, seed, cuts
    )


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of lines and bytes that the join export would write."""
    return samples.estimate_join_size(*read_join_inputs(spark, data_dir))
