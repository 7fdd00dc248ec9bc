"""Text extracts of the wide catalogue. Each export is a single scan without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.fields import join_fields
from skyledger.plans.catalog.cuts import STANDARD_CUTS, CatalogCuts
from skyledger.sinks.text import export_lines
from skyledger.sources.exports import CATALOG, OBJECT_TEXT
from skyledger.sources.layout import Field, Kind, Layout, parse_valid_lines

# Require a second field, with any value, to reject lines truncated in the middle of the id.
_ID_LAYOUT = Layout(
    CATALOG.delimiter, (Field(1, "object_id", Kind.INTEGER), Field(2, "designation"))
)
_POSITION_TEXT_LAYOUT = Layout(
    CATALOG.delimiter, (Field(1, "object_id"), Field(3, "ra_ps"), Field(5, "decl_ps"))
)


def export_high_ids(
    lines: DataFrame, output: str, cuts: CatalogCuts = STANDARD_CUTS
) -> DataFrame:
    """Write the ids that pass the id cut as plain integers, without validating the other fields."""
    high_ids = parse_valid_lines(lines, _ID_LAYOUT).filter(cuts.high_id())
    return export_lines(
        high_ids.withColumnRenamed("object_id", "id_line"), "id_line", output
    )


def export_narrow_shapes(
    lines: DataFrame, output: str, cuts: CatalogCuts = STANDARD_CUTS
) -> DataFrame:
    """Write the valid lines that pass the ellipticity cut, unmodified."""
    return export_lines(
        parse_valid_lines(lines, CATALOG).filter(cuts.narrow_shape()),
        "line_text",
        output,
    )


def export_as_objects(lines: DataFrame, output: str) -> DataFrame:
    """Write the raw id, right ascension and declination as object lines for the join job.

    Lines with the object delimiter in any of these fields are dropped, as it would shift the output fields.
    """
    contains_delimiter = F.concat(*_POSITION_TEXT_LAYOUT.names).contains(
        OBJECT_TEXT.delimiter
    )
    object_line = join_fields(
        OBJECT_TEXT.delimiter, *_POSITION_TEXT_LAYOUT.names
    ).alias("object_line")
    object_lines = (
        parse_valid_lines(lines, _POSITION_TEXT_LAYOUT)
        .filter(~contains_delimiter)
        .select(object_line)
    )
    return export_lines(object_lines, "object_line", output)
