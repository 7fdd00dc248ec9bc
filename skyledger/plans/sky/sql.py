"""DuckDB SQL implementations of the sky queries."""

from skyledger.plans.sql_terms import (
    CATALOG_CTE,
    MEASUREMENTS_CTE,
    OBJECTS_CTE,
    arcseconds,
    finite,
)

OBJECT_TABLE_UPSERT = f"WITH {OBJECTS_CTE} SELECT * FROM objects"

CATALOG_OBJECT_RECONCILE = f"""
WITH {CATALOG_CTE}, {OBJECTS_CTE}, listed AS (SELECT object_id::VARCHAR AS deep_source_id, ra_ps FROM valid_catalog)
SELECT deep_source_id,
    CASE WHEN count(ra) = 0 THEN 'catalog' WHEN count(ra_ps) = 0 THEN 'object' ELSE 'both' END AS found_in,
    count(ra_ps) AS n_catalog_lines,
    max(least(abs(ra - ra_ps), 360 - abs(ra - ra_ps))) FILTER (ra_ps >= 0 AND ra_ps < 360) AS ra_gap
FROM listed FULL JOIN objects USING (deep_source_id) GROUP BY deep_source_id"""

POSITION_REFIT_SHIFTS = f"""
WITH {OBJECTS_CTE}
SELECT deep_source_id, count(*) AS n_positions,
    max({arcseconds("p.ra", "p.decl", "o.ra", "o.decl")}) AS largest_shift_arcsec
FROM positions p JOIN objects o USING (deep_source_id) GROUP BY deep_source_id HAVING largest_shift_arcsec > 0"""

OBJECT_FLUX_SUMMARY = f"""
WITH {OBJECTS_CTE}, {MEASUREMENTS_CTE}
SELECT deep_source_id, ra, decl, count(flux) AS n_measurements, avg(flux) AS mean_flux,
    stddev_samp(flux) AS stddev_flux, min(flux) AS min_flux, max(flux) AS max_flux
FROM objects LEFT JOIN measurements USING (deep_source_id) GROUP BY deep_source_id, ra, decl"""

CONE_SEARCH = f"""
WITH {OBJECTS_CTE}, {MEASUREMENTS_CTE},
placed AS (SELECT *, {arcseconds("ra", "decl", "0.4::DOUBLE", "(-5)")} / 3600 AS distance_deg FROM objects)
SELECT deep_source_id, ra, decl, distance_deg, count(flux) AS n_measurements
FROM placed LEFT JOIN measurements USING (deep_source_id) WHERE distance_deg <= 1 GROUP BY ALL"""

SKY_DENSITY_MAP = f"""
WITH {OBJECTS_CTE}, {MEASUREMENTS_CTE}
SELECT floor(ra)::INTEGER AS ra_cell, floor(decl)::INTEGER AS decl_cell, count(DISTINCT deep_source_id) AS n_objects,
    count(flux) AS n_measurements, avg(flux) AS mean_flux
FROM objects LEFT JOIN measurements USING (deep_source_id) GROUP BY ALL"""

BRIGHTEST_OBJECTS_PER_CELL = f"""
WITH {OBJECTS_CTE}, {MEASUREMENTS_CTE},
peaks AS (
    SELECT 10 * floor(floor(ra) / 10)::INTEGER AS ra_cell, 10 * floor(floor(decl) / 10)::INTEGER AS decl_cell,
        deep_source_id, max(flux) AS peak_flux
    FROM objects JOIN measurements USING (deep_source_id) GROUP BY ALL)
SELECT ra_cell, decl_cell,
    (row_number() OVER (PARTITION BY ra_cell, decl_cell ORDER BY peak_flux DESC, deep_source_id))::INTEGER AS place,
    deep_source_id, peak_flux
FROM peaks QUALIFY place <= 3"""

ADAPTIVE_SKY_TILES = f"""
WITH RECURSIVE {OBJECTS_CTE},
descent AS (
    SELECT ra, decl, 0 AS depth, 0::DOUBLE AS ra_min, -90::DOUBLE AS decl_min FROM objects
    UNION ALL
    SELECT ra, decl, depth + 1, if(ra >= ra_mid, ra_mid, ra_min), if(decl >= decl_mid, decl_mid, decl_min)
    FROM (
        SELECT *, ra_min + 180 / pow(2, depth) AS ra_mid, decl_min + 90 / pow(2, depth) AS decl_mid,
            count(*) OVER (PARTITION BY ra_min, decl_min) AS n
        FROM descent)
    WHERE n > 50 AND depth < 20)
SELECT depth, (ra_min / 360 * pow(2, depth))::INTEGER AS ra_index,
    ((decl_min + 90) / 180 * pow(2, depth))::INTEGER AS decl_index, ra_min, decl_min, count(*) AS n_objects
FROM descent GROUP BY depth, ra_min, decl_min HAVING n_objects <= 50 OR depth = 20"""

_CLOSE_PAIRS_CTE = f"""{OBJECTS_CTE},
close_pairs AS MATERIALIZED (
    SELECT a.deep_source_id AS key_a, b.deep_source_id AS key_b,
        {arcseconds("a.ra", "a.decl", "b.ra", "b.decl")} AS distance_arcsec
    FROM objects a JOIN objects b ON b.decl BETWEEN a.decl - 0.002 AND a.decl + 0.002
    WHERE distance_arcsec <= 5)"""

NEIGHBOUR_PAIRS = (
    f"WITH {_CLOSE_PAIRS_CTE} SELECT * FROM close_pairs WHERE key_a < key_b"
)

NEIGHBOUR_GROUPS = f"""
WITH RECURSIVE {_CLOSE_PAIRS_CTE},
reached AS (
    SELECT deep_source_id, deep_source_id AS member FROM objects
    UNION
    SELECT deep_source_id, key_b FROM reached JOIN close_pairs ON key_a = member)
SELECT deep_source_id, min(member) AS group_key, count(*) AS group_size FROM reached GROUP BY deep_source_id"""

CATALOG_CROSS_MATCH = f"""
WITH {CATALOG_CTE}, {OBJECTS_CTE},
located AS MATERIALIZED (
    SELECT * FROM (SELECT file_path, line_no, {finite("f[3]")} AS ra, {finite("f[5]")} AS decl FROM catalog_fields)
    WHERE ra >= 0 AND ra < 360 AND decl BETWEEN -90 AND 90),
nearest AS (
    SELECT c.file_path, c.line_no, deep_source_id, {arcseconds("c.ra", "c.decl", "o.ra", "o.decl")} AS distance_arcsec
    FROM located c JOIN objects o ON o.decl BETWEEN c.decl - 0.001 AND c.decl + 0.001
    WHERE distance_arcsec <= 1
    QUALIFY row_number() OVER (PARTITION BY c.file_path, c.line_no ORDER BY distance_arcsec, deep_source_id) = 1)
SELECT file_path, line_no, deep_source_id, distance_arcsec FROM located LEFT JOIN nearest USING (file_path, line_no)"""

SKY_CHUNK_EXPORT = f"""
WITH {MEASUREMENTS_CTE}, {OBJECTS_CTE},
lines AS (
    SELECT 'forced_lines' AS source_table, deep_source_id, line_text FROM forced_keyed
    UNION ALL SELECT 'object_lines', deep_source_id, line_text FROM object_keyed)
SELECT source_table, coalesce(36 * (floor(decl / 10) + 9) + floor(ra / 10), -1)::INTEGER AS chunk_id, line_text
FROM lines LEFT JOIN objects USING (deep_source_id)"""
