"""Layouts and parsers for the three exports: the wide catalogue, flux measurements and object positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.fields import extract_field, has_fields
from skyledger.functions.sphere import is_valid_decl, is_valid_ra
from skyledger.operators.skew import KeyedRows
from skyledger.sources.layout import Field, Kind, Layout, parse_valid_lines

KEY = "deep_source_id"

# Catalogue sentinel for an unmeasured quantity; an empty field is equivalent.
NOT_MEASURED = -1.0
# Magnitudes outside this open interval are placeholders or errors, not measurements.
BRIGHTEST, FAINTEST = 0, 40
# Class labels assigned by inspection.
STAR, GALAXY = "0", "1"
# The photometric bands, from blue to red.
BANDS = "ugrizy"


def _per_band_fields(
    prefix: str, first_position: int, bands: str = BANDS
) -> tuple[Field, ...]:
    return tuple(
        Field(first_position + i, f"{prefix}_{band}", Kind.FINITE)
        for i, band in enumerate(bands)
    )


# Delimiters and field positions of the exports.
CATALOG = Layout(
    ",",
    (
        Field(1, "object_id", Kind.INTEGER, reason="bad_id"),
        Field(3, "ra_ps", Kind.NUMBER, on_empty=NOT_MEASURED, reason="bad_ra"),
        Field(55, "ue1_sg", Kind.NUMBER, on_empty=NOT_MEASURED, reason="bad_shape"),
    ),
)
POINT_MAGNITUDES = _per_band_fields("point_mag", 9)
MODEL_MAGNITUDES = _per_band_fields("model_mag", 21)
RADII = _per_band_fields("radius", 27)
OTHER_ELLIPTICITIES = _per_band_fields("ellipticity", 50, BANDS[1:])
LABEL = Field(56, "label", required=False)

FORCED_TEXT = Layout(";", (Field(1, KEY), Field(3, "psf_flux")))
OBJECT_TEXT = Layout(";", (Field(1, KEY), Field(2, "ra"), Field(3, "decl")))
MEASUREMENT = Layout(";", (Field(1, KEY), Field(3, "flux", Kind.FINITE)))
POSITION = Layout(
    ";", (Field(1, KEY), Field(2, "ra", Kind.FINITE), Field(3, "decl", Kind.FINITE))
)
EXPOSURE_ID = Field(2, "exposure_id", Kind.INTEGER)
FLUX_ERROR = Field(4, "flux_error", Kind.FINITE)
# When the exposure was taken, in days. Only present in lines from the nightly campaign.
EXPOSURE_TIME = Field(6, "time", Kind.FINITE)

# Layouts required by the catalogue and join jobs, keyed by input table.
JOB_LAYOUTS = {
    "catalog_lines": CATALOG,
    "forced_lines": FORCED_TEXT,
    "object_lines": OBJECT_TEXT,
}

# The columns that identify a line.
LINE_ORIGIN = ("file_path", "line_no")
# Sort key for deduplication: the latest line sorts last, and null delivery times sort first.
DELIVERY_ORDER = ("delivered_at", *LINE_ORIGIN)


def line_key() -> Column:
    """Extract the join key of a measurement or object line: its raw first field, which may be empty."""
    return extract_field(F.col("line_text"), 1, FORCED_TEXT.delimiter)


def is_joinable() -> Column:
    """Check whether a measurement or object line has the three fields required by the join."""
    return has_fields(F.col("line_text"), 3, FORCED_TEXT.delimiter)


def with_join_key(lines_df: DataFrame) -> DataFrame:
    """Filter to joinable measurement or object lines and add the join key column."""
    return lines_df.filter(is_joinable()).withColumn(KEY, line_key())


def measurements(forced_lines: DataFrame, *extra_fields: Field) -> DataFrame:
    """Parse the key, ``flux`` and ``extra_fields``, keeping lines with a finite flux and valid required fields."""
    layout = MEASUREMENT.extended(*extra_fields)
    return parse_valid_lines(forced_lines, layout).select(layout.names)


def measurements_by_object(forced_lines: DataFrame, *extra_fields: Field) -> KeyedRows:
    """Return ``measurements`` with their hot keys, which are detected without parsing numeric fields."""
    return KeyedRows.of(
        measurements(forced_lines, *extra_fields),
        KEY,
        forced_lines.select(line_key().alias(KEY)),
    )


def positions(object_lines: DataFrame) -> DataFrame:
    """Parse object lines, keeping those with valid ``ra`` and ``decl`` coordinates."""
    return parse_valid_lines(object_lines, POSITION).filter(
        is_valid_ra(F.col("ra")) & is_valid_decl(F.col("decl"))
    )
