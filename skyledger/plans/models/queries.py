"""Queries that train and apply models on the ``catalog_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.models import colours, supervised
from skyledger.sources.tables import read_table


def ellipticity_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing u-band ellipticities by regression on the other bands."""
    return supervised.fill_ellipticity(read_table(spark, data_dir, "catalog_lines"))


def star_galaxy_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a star/galaxy classifier on the labelled lines and classify all lines."""
    return supervised.classify_stars_and_galaxies(
        read_table(spark, data_dir, "catalog_lines")
    )


def colour_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = colours.DEFAULT_N_CLUSTERS
) -> DataFrame:
    """Cluster the catalogue by colour."""
    return colours.cluster_colours(
        read_table(spark, data_dir, "catalog_lines"), n_clusters
    )
