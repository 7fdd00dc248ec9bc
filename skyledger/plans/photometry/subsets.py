"""Subsets of the join. Each filters its inputs first, so only the required lines are joined."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.comparisons import strictly_between
from skyledger.functions.sampling import is_sampled
from skyledger.functions.sphere import is_valid_ra
from skyledger.operators.joins import join_on_key, materialize_unless_small
from skyledger.plans.catalog.cuts import STANDARD_CUTS, CatalogCuts
from skyledger.plans.photometry.join import (
    forced_records,
    object_records,
    join_lines,
    join_records,
)
from skyledger.sinks.filesystem import require_absent
from skyledger.sinks.text import export_lines
from skyledger.sources.exports import (
    CATALOG,
    FORCED_TEXT,
    KEY,
    OBJECT_TEXT,
    with_join_key,
)
from skyledger.sources.layout import Field, Kind, Layout, parse_valid_lines


@dataclass(frozen=True)
class SkyBox:
    """A bounding box with exclusive bounds, from ``ra_from`` east to ``ra_to``, wrapping around RA 0 if needed."""

    ra_from: float
    ra_to: float
    decl_from: float
    decl_to: float

    def contains(self, ra: Column, decl: Column) -> Column:
        """Return whether a position lies inside the box."""
        after_start = ra > self.ra_from
        before_end = ra < self.ra_to
        in_ra_range = (
            (after_start | before_end)
            if self.ra_from > self.ra_to
            else (after_start & before_end)
        )
        return (
            strictly_between(decl, self.decl_from, self.decl_to)
            & in_ra_range
            & is_valid_ra(ra)
        )


def export_selected_objects(
    catalog_lines: DataFrame,
    forced_lines: DataFrame,
    object_lines: DataFrame,
    output: str,
    cuts: CatalogCuts = STANDARD_CUTS,
) -> DataFrame:
    """Export the joined lines for objects with a catalogue line that passes the id and RA cuts."""
    require_absent(forced_lines.sparkSession, output)
    filtered_catalog = parse_valid_lines(catalog_lines, CATALOG).filter(
        cuts.high_id() & cuts.high_ra()
    )
    keys = materialize_unless_small(
        filtered_catalog.select(F.col("object_id").cast("string").alias(KEY)).distinct()
    )
    objects = materialize_unless_small(
        join_on_key(object_records(object_lines), keys, KEY, "left_semi")
    )
    return export_lines(
        join_records(forced_records(forced_lines), objects), "joined_line", output
    )


def export_sky_box(
    forced_lines: DataFrame,
    object_lines: DataFrame,
    output: str,
    box: SkyBox,
    flux_above: float,
) -> DataFrame:
    """Export the joined lines whose position is inside the box and whose flux exceeds ``flux_above``."""
    require_absent(forced_lines.sparkSession, output)
    parsed_objects = _parse_finite_values(object_lines, OBJECT_TEXT, "ra", "decl")
    objects = materialize_unless_small(
        parsed_objects.filter(
            box.contains(F.col("ra_value"), F.col("decl_value"))
        ).select(OBJECT_TEXT.names)
    )
    bright_measurements = _parse_finite_values(
        forced_lines, FORCED_TEXT, "psf_flux"
    ).filter(F.col("psf_flux_value") > flux_above)
    return export_lines(
        join_records(bright_measurements.select(FORCED_TEXT.names), objects),
        "joined_line",
        output,
    )


def export_key_sample(
    forced_lines: DataFrame,
    object_lines: DataFrame,
    output: str,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Export the lines for a random ``fraction`` of the join keys to ``forced`` and ``objects`` under ``output``.

    Each export is sampled separately but selects the same keys, so the samples still join and contain
    complete light curves. Returns the join of the two saved samples.
    """
    require_absent(forced_lines.sparkSession, output)
    samples = [
        export_lines(
            with_join_key(lines).filter(is_sampled(fraction, seed, KEY)),
            "line_text",
            f"{output}/{name}",
        )
        for name, lines in (("forced", forced_lines), ("objects", object_lines))
    ]
    return join_lines(*samples).select(KEY, "joined_line")


def _parse_finite_values(
    lines: DataFrame, text_layout: Layout, *field_names: str
) -> DataFrame:
    """Parse the given text fields into ``<name>_value`` columns, keeping lines where all are finite numbers."""
    value_fields = [
        Field(text_layout.position_of(name), f"{name}_value", Kind.FINITE)
        for name in field_names
    ]
    return parse_valid_lines(lines, text_layout.extended(*value_fields))
