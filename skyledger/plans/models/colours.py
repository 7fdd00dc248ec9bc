"""Unsupervised clustering of catalogue objects by colour."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.kmeans import fit_centres, nearest_centre
from skyledger.sinks.scratch import materialize
from skyledger.sources.exports import (
    BRIGHTEST,
    CATALOG,
    FAINTEST,
    LINE_ORIGIN,
    POINT_MAGNITUDES,
)
from skyledger.sources.layout import Layout, parse_valid_lines

DEFAULT_N_CLUSTERS = 5

_MAGNITUDES_LAYOUT = Layout(CATALOG.delimiter, POINT_MAGNITUDES)


def cluster_colours(
    catalog_lines: DataFrame, n_clusters: int = DEFAULT_N_CLUSTERS, seed: int = 7
) -> DataFrame:
    """Assign a ``cluster_no`` to each line whose six magnitudes are all in range.

    Runs k-means on the five colours, the magnitude differences between adjacent bands.
    """
    bands = _MAGNITUDES_LAYOUT.names
    colours = {
        f"colour_{i}": F.col(bluer) - F.col(redder)
        for i, (bluer, redder) in enumerate(pairwise(bands))
    }
    is_in_range = (F.least(*bands) > BRIGHTEST) & (F.greatest(*bands) < FAINTEST)
    features = materialize(
        parse_valid_lines(catalog_lines, _MAGNITUDES_LAYOUT)
        .filter(is_in_range)
        .withColumns(colours)
        .select(*LINE_ORIGIN, *colours)
    )
    centres = fit_centres(features, list(colours), LINE_ORIGIN, n_clusters, seed)
    return features.select(
        *LINE_ORIGIN, nearest_centre(list(colours), centres).alias("cluster_no")
    )
