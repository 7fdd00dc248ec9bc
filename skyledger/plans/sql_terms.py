"""Shared DuckDB SQL fragments for numeric parsing, valid lines, joined pairs, objects and files.

The upper-case names are common table expressions, to be listed after ``WITH``.
"""

_DECIMAL_PATTERN = r"^([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?))[dDfF]?$"
_HEXADECIMAL_PATTERN = (
    r"^([+-]?)0[xX]([[:xdigit:]]*)\.?([[:xdigit:]]*)[pP]([+-]?\d+)[dDfF]?$"
)


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def integer(text: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS BIGINT) END"


def number(text: str) -> str:
    """Return SQL that parses a string as a double, or null if invalid."""
    hexadecimal = _let(
        "h",
        f"regexp_extract(t, '{_HEXADECIMAL_PATTERN}', ['sign', 'whole', 'fraction', 'exponent'])",
        "if(h.sign = '-', -1, 1) * TRY_CAST('0x' || h.whole || h.fraction AS UBIGINT)::DOUBLE"
        " * pow(2, TRY_CAST(h.exponent AS BIGINT) - 4 * length(h.fraction))",
    )
    return _let(
        "t",
        rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')",
        f"""CASE WHEN regexp_matches(t, '{_DECIMAL_PATTERN}') THEN TRY_CAST(regexp_extract(t, '{_DECIMAL_PATTERN}', 1) AS DOUBLE)
            WHEN regexp_full_match(t, '[+-]?(NaN|Infinity)') THEN TRY_CAST(t AS DOUBLE)
            ELSE {hexadecimal} END""",
    )


def finite(text: str) -> str:
    """Return SQL that parses a string as a double, or null if invalid or non-finite."""
    return _let("v", number(text), "if(isfinite(v), v, NULL)")


def arcseconds(ra_a: str, decl_a: str, ra_b: str, decl_b: str) -> str:
    """Return SQL for the great-circle distance between two positions, in arcseconds."""
    return f"""3600 * degrees(2 * asin(least(1, sqrt(
        pow(sin(radians({decl_a} - {decl_b}) / 2), 2)
        + if(90 IN (abs({decl_a}), abs({decl_b})), 0, cos(radians({decl_a})) * cos(radians({decl_b})))
        * pow(sin(radians(least(abs({ra_a} - {ra_b}), 360 - abs({ra_a} - {ra_b}))) / 2), 2)))))"""


def is_hidden(path: str) -> str:
    """Return SQL that checks whether a path's file name starts with ``_`` or ``.``."""
    return f"(left(string_split({path}, '/')[-1], 1) IN ('_', '.'))"


def second_value(line: str) -> str:
    """Return SQL that parses the second comma-separated field as an integer, or null if missing or invalid."""
    return integer(f"string_split({line}, ',')[2]")


def file_total(text: str) -> str:
    """Return SQL that sums the integers in the second field of all newline-terminated lines in ``text``."""
    values = f"list_transform(string_split({text}, chr(10))[:-2], lambda line: {second_value('line')})"
    return f"CAST(coalesce(list_sum({values}), 0) AS DECIMAL(38, 0))"


CATALOG_CTE = f"""
catalog_fields AS (SELECT *, string_split(line_text, ',') AS f FROM catalog_lines),
catalog_values AS (
    SELECT *, {integer("f[1]")} AS object_id,
        if(f[3] = '', -1, {number("f[3]")}) AS ra_ps,
        if(f[55] = '', -1, {number("f[55]")}) AS ue1_sg
    FROM catalog_fields),
valid_catalog AS (
    SELECT *, object_id > 433327840000000 AS high_id, ra_ps > 90 AND NOT isnan(ra_ps) AS high_ra,
        ue1_sg > 0.17::DOUBLE AND ue1_sg < 0.18::DOUBLE AS narrow_shape
    FROM catalog_values WHERE object_id IS NOT NULL AND ra_ps IS NOT NULL AND ue1_sg IS NOT NULL)"""

FORCED_CTE = """
forced_fields AS (SELECT *, string_split(line_text, ';') AS f, f[1] AS deep_source_id FROM forced_lines),
forced_keyed AS (SELECT * FROM forced_fields WHERE len(f) >= 3)"""

OBJECT_LINES_CTE = """
object_fields AS (SELECT *, string_split(line_text, ';') AS f, f[1] AS deep_source_id FROM object_lines),
object_keyed AS (SELECT * FROM object_fields WHERE len(f) >= 3)"""

PAIRS_CTE = f"""{FORCED_CTE}, {OBJECT_LINES_CTE},
pairs AS (
    SELECT deep_source_id, m.f[3] AS psf_flux, o.f[2] AS ra, o.f[3] AS decl,
        concat_ws(';', deep_source_id, m.f[3], o.f[2], o.f[3]) AS joined_line,
        m.file_path AS forced_path, o.file_path AS object_path,
        m.delivered_at AS forced_at, o.delivered_at AS object_at
    FROM forced_keyed m JOIN object_keyed o USING (deep_source_id))"""

MEASUREMENTS_CTE = f"""{FORCED_CTE},
measurements AS (
    SELECT * FROM (
        SELECT deep_source_id, {integer("f[2]")} AS exposure_id, {finite("f[3]")} AS flux,
            {finite("f[4]")} AS flux_error, file_path, line_no
        FROM forced_keyed)
    WHERE flux IS NOT NULL)"""

OBJECTS_CTE = f"""{OBJECT_LINES_CTE},
positions AS (
    SELECT * FROM (SELECT *, {finite("f[2]")} AS ra, {finite("f[3]")} AS decl FROM object_keyed)
    WHERE ra >= 0 AND ra < 360 AND decl BETWEEN -90 AND 90),
objects AS (
    SELECT deep_source_id, ra, decl, file_path, line_no FROM positions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY deep_source_id ORDER BY delivered_at DESC NULLS LAST, file_path DESC, line_no DESC))"""

VISIBLE_FILES_CTE = (
    f"visible_files AS (SELECT * FROM csv_files WHERE NOT {is_hidden('file_path')})"
)
