"""The join queries in DuckDB SQL."""

from skyledger.plans.lightcurves.sql import LATEST_MEASUREMENT_EXPORT
from skyledger.plans.sql_terms import (
    CATALOG_CTE,
    FORCED_CTE,
    OBJECT_LINES_CTE,
    OBJECTS_CTE,
    PAIRS_CTE,
    finite,
    integer,
)

_KEY_COUNTS_CTE = f"""{FORCED_CTE}, {OBJECT_LINES_CTE},
key_counts AS (
    SELECT deep_source_id, coalesce(m.n, 0) AS n_forced, coalesce(o.n, 0) AS n_object
    FROM (SELECT deep_source_id, count(*) AS n FROM forced_keyed GROUP BY ALL) m
    FULL JOIN (SELECT deep_source_id, count(*) AS n FROM object_keyed GROUP BY ALL) o USING (deep_source_id))"""

ALL_PAIRS = f"WITH {PAIRS_CTE} SELECT deep_source_id, psf_flux, ra, decl, joined_line FROM pairs"

FORCED_OBJECT_JOIN_EXPORT = f"WITH {PAIRS_CTE} SELECT joined_line FROM pairs"

JOIN_INCREMENTAL_APPEND = f"""
WITH {PAIRS_CTE}
SELECT joined_line, if(forced_at < TIMESTAMP '2024-03-16' AND object_at < TIMESTAMP '2024-03-16', 1, 2) AS run_no
FROM pairs"""

PHOTOMETRY_TABLE_LOAD = f"""
WITH {PAIRS_CTE}, typed AS (
    SELECT deep_source_id, {finite("psf_flux")} AS psf_flux, {finite("ra")} AS ra, {finite("decl")} AS decl
    FROM pairs)
SELECT *, if(decl BETWEEN -90 AND 90, 10 * floor(floor(decl) / 10), NULL)::INTEGER AS decl_zone FROM typed"""

SELECTED_OBJECT_PHOTOMETRY = f"""
WITH {CATALOG_CTE}, {PAIRS_CTE}
SELECT joined_line FROM pairs
WHERE deep_source_id IN (SELECT object_id::VARCHAR FROM valid_catalog WHERE high_id AND high_ra)"""

SKY_BOX_PHOTOMETRY = f"""
WITH {PAIRS_CTE}, typed AS (
    SELECT joined_line, {finite("psf_flux")} AS flux, {finite("ra")} AS ra, {finite("decl")} AS decl FROM pairs)
SELECT joined_line FROM typed
WHERE (ra > 350 AND ra < 360 OR ra >= 0 AND ra < 30) AND decl > -20 AND decl < 0 AND flux > 1000"""

JOIN_LINE_COUNTS = f"""
WITH {PAIRS_CTE}
SELECT (SELECT count(*) FROM forced_lines) AS n_forced_lines,
    (SELECT count(*) FROM object_lines) AS n_object_lines,
    (SELECT count(*) FROM forced_fields WHERE len(f) < 3) AS n_forced_short,
    (SELECT count(*) FROM object_fields WHERE len(f) < 3) AS n_object_short,
    count(DISTINCT deep_source_id) AS n_shared_keys, count(*) AS n_pairs
FROM pairs"""

JOIN_FANOUT_PROFILE = f"""
WITH {_KEY_COUNTS_CTE}
SELECT n_forced, n_object, count(*) AS n_keys, count(*) * n_forced * n_object AS n_pairs,
    min(deep_source_id) AS first_key
FROM key_counts GROUP BY n_forced, n_object"""

JOIN_FILE_PAIRS = f"""
WITH {PAIRS_CTE}
SELECT forced_path, object_path, count(*) AS n_pairs, count(DISTINCT deep_source_id) AS n_keys,
    count(*) / sum(count(*)) OVER (PARTITION BY forced_path) AS pair_share
FROM pairs GROUP BY forced_path, object_path"""

KEY_SPELLING_CONFLICTS = f"""
WITH {_KEY_COUNTS_CTE},
spellings AS (SELECT *, trim(deep_source_id, ' ') AS trimmed, {integer("trimmed")} AS object_id FROM key_counts)
SELECT deep_source_id AS key_text, object_id, n_forced, n_object FROM spellings
WHERE object_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY object_id) > 1"""

UNMATCHED_LINE_EXPORT = f"""
WITH {FORCED_CTE}, {OBJECT_LINES_CTE}
SELECT 'forced_lines' AS source_table, file_path, line_no, deep_source_id, line_text
FROM forced_keyed ANTI JOIN object_keyed USING (deep_source_id)
UNION ALL
SELECT 'object_lines', file_path, line_no, deep_source_id, line_text
FROM object_keyed ANTI JOIN forced_keyed USING (deep_source_id)"""

CURRENT_JOIN_EXPORT = f"""
WITH {OBJECTS_CTE}
SELECT concat_ws(';', deep_source_id, string_split(m.line_text, ';')[3], o.f[2], o.f[3]) AS joined_line
FROM objects JOIN object_keyed o USING (deep_source_id, file_path, line_no)
    JOIN ({LATEST_MEASUREMENT_EXPORT}) m USING (deep_source_id)"""

RESPELT_KEY_PAIRS = f"""
WITH {FORCED_CTE}, {OBJECT_LINES_CTE},
m AS (SELECT f, {integer("trim(deep_source_id, ' ')")} AS object_id FROM forced_keyed),
o AS (SELECT f, {integer("trim(deep_source_id, ' ')")} AS object_id FROM object_keyed)
SELECT object_id, o.f[1] AS object_key, concat_ws(';', m.f[1], m.f[3], o.f[2], o.f[3]) AS joined_line
FROM m JOIN o USING (object_id) WHERE m.f[1] <> o.f[1]"""
