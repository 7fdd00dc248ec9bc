"""Spatial matching: close object pairs, catalogue cross-matching and friends-of-friends clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sphere import ARCSECONDS_PER_DEGREE, is_valid_decl, is_valid_ra
from skyledger.operators.joins import join_on_key
from skyledger.operators.spatial.linking import cluster_points
from skyledger.operators.spatial.neighbours import find_close_pairs, find_nearest_within
from skyledger.sinks.scratch import materialize
from skyledger.sources.exports import CATALOG, KEY, LINE_ORIGIN
from skyledger.sources.layout import Field, Kind, Layout, parse_valid_lines

_CATALOG_POSITION_LAYOUT = Layout(
    CATALOG.delimiter, (Field(3, "ra", Kind.FINITE), Field(5, "decl", Kind.FINITE))
)


def find_blended_pairs(objects: DataFrame, radius_arcsec: float) -> DataFrame:
    """Return each pair of objects at most ``radius_arcsec`` apart once, with the smaller key first."""
    pairs = find_close_pairs(objects, KEY, radius_arcsec / ARCSECONDS_PER_DEGREE)
    return pairs.select(
        F.col("lesser").alias("key_a"),
        F.col("greater").alias("key_b"),
        _distance_arcsec(),
    )


def cross_match(
    catalog_lines: DataFrame, objects: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Return the nearest object within ``radius_arcsec``, or nulls, for each catalogue line with a valid position."""
    catalog_positions = parse_valid_lines(
        catalog_lines, _CATALOG_POSITION_LAYOUT
    ).filter(is_valid_ra(F.col("ra")) & is_valid_decl(F.col("decl")))
    matches = find_nearest_within(
        catalog_positions,
        LINE_ORIGIN,
        objects,
        KEY,
        radius_arcsec / ARCSECONDS_PER_DEGREE,
    )
    return matches.select(*LINE_ORIGIN, F.col("nearest").alias(KEY), _distance_arcsec())


def friends_of_friends(objects: DataFrame, linking_length_arcsec: float) -> DataFrame:
    """Return each object with the minimum key and size of its group.

    Groups are the connected components formed by linking objects within ``linking_length_arcsec``.
    """
    members = materialize(
        cluster_points(objects, KEY, linking_length_arcsec / ARCSECONDS_PER_DEGREE)
    )
    groups = members.groupBy("group").agg(
        F.min(KEY).alias("group_key"), F.count("*").alias("group_size")
    )
    return join_on_key(members, groups, "group", "left").drop("group")


def _distance_arcsec() -> Column:
    return (F.col("distance") * ARCSECONDS_PER_DEGREE).alias("distance_arcsec")
