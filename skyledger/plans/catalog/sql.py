"""DuckDB SQL equivalents of the catalogue queries."""

from skyledger.plans.sql_terms import CATALOG_CTE, number

CATALOG_CUT_REPORT = f"""
WITH {CATALOG_CTE}
SELECT (SELECT count(*) FROM catalog_lines) AS n_lines,
    (SELECT count(*) FROM catalog_lines) - count(*) AS n_rejected,
    count(*) FILTER (high_id) AS n_high_id,
    count(*) FILTER (high_ra) AS n_high_ra,
    count(*) FILTER (narrow_shape) AS n_narrow_shape,
    count(*) FILTER (high_id) AS n_saved
FROM valid_catalog"""

CATALOG_ID_EXPORT = f"""
WITH {CATALOG_CTE}
SELECT object_id::VARCHAR AS id_line FROM catalog_values WHERE len(f) >= 2 AND object_id > 433327840000000"""

CATALOG_INTERVAL_EXPORT = (
    f"WITH {CATALOG_CTE} SELECT line_text FROM valid_catalog WHERE narrow_shape"
)

CATALOG_COLUMN_EXPORT = f"""
WITH {CATALOG_CTE}
SELECT concat_ws(';', f[1], f[3], f[5]) AS object_line
FROM catalog_fields WHERE len(f) >= 5 AND len(string_split(object_line, ';')) = 3"""

CATALOG_TYPED_LOAD = f"""
WITH {CATALOG_CTE}
SELECT file_path, line_no, object_id, f[2] AS designation, ra_ps, {number("f[5]")} AS decl_ps, ue1_sg
FROM valid_catalog"""

CATALOG_EQUAL_CUT = f"""
WITH {CATALOG_CTE}
SELECT 'id' AS cut_name, file_path, line_no, object_id FROM valid_catalog WHERE object_id = 433327840000000
UNION ALL SELECT 'ra', file_path, line_no, object_id FROM valid_catalog WHERE ra_ps = 90
UNION ALL SELECT 'shape', file_path, line_no, object_id FROM valid_catalog WHERE ue1_sg = 0.17::DOUBLE"""

CATALOG_LESS_THAN_CUT = f"""
WITH {CATALOG_CTE}, judged AS (SELECT ue1_sg < 0.18::DOUBLE AS below, f[55] = '' AS is_empty FROM valid_catalog)
SELECT 'minus_one' AS empty_rule, count(*) FILTER (below) AS n_pass, count(*) FILTER (NOT below) AS n_fail,
    0::BIGINT AS n_unknown
FROM judged
UNION ALL
SELECT 'unknown', count(*) FILTER (below AND NOT is_empty), count(*) FILTER (NOT below), count(*) FILTER (is_empty)
FROM judged"""

CUT_OVERLAP_COUNTS = f"""
WITH {CATALOG_CTE},
combinations AS (SELECT i & 1 > 0 AS high_id, i & 2 > 0 AS high_ra, i & 4 > 0 AS narrow_shape FROM range(8) t(i))
SELECT high_id, high_ra, narrow_shape, count(line_no) AS n_lines
FROM combinations LEFT JOIN valid_catalog USING (high_id, high_ra, narrow_shape)
GROUP BY ALL"""

FILE_CUT_COUNTS = f"""
WITH {CATALOG_CTE}
SELECT file_path, count(line_no) AS n_valid, count(*) FILTER (high_id) AS n_high_id,
    count(*) FILTER (high_ra) AS n_high_ra, count(*) FILTER (narrow_shape) AS n_narrow_shape,
    min(object_id) AS min_id, max(object_id) AS max_id
FROM (SELECT DISTINCT file_path FROM catalog_lines) LEFT JOIN valid_catalog USING (file_path)
GROUP BY file_path"""

SELECTION_CUT_COUNTS = f"""
WITH {CATALOG_CTE},
texts AS (SELECT unnest(f) AS text, generate_subscripts(f, 1) AS field_no FROM catalog_fields),
tested AS (
    SELECT c.*, if(text = '', empty_as, {number("text")}) AS value
    FROM selection_cuts c LEFT JOIN texts USING (field_no))
SELECT cut_id, count(*) FILTER (NOT isnan(value) AND NOT isnan(threshold) AND CASE comparison
    WHEN 'gt' THEN value > threshold
    WHEN 'lt' THEN value < threshold
    WHEN 'eq' THEN value = threshold
    WHEN 'inside' THEN value > threshold AND value < upper_threshold AND NOT isnan(upper_threshold)
    END) AS n_pass
FROM tested GROUP BY cut_id"""

RA_THRESHOLD_SWEEP = f"""
WITH {CATALOG_CTE}, comparable AS (SELECT ra_ps FROM valid_catalog WHERE NOT isnan(ra_ps))
SELECT degree::INTEGER AS threshold, count(ra_ps) AS n_above,
    count(ra_ps) / nullif((SELECT count(*) FROM valid_catalog), 0) AS share_above
FROM range(361) t(degree) LEFT JOIN comparable ON ra_ps > degree
GROUP BY degree"""

ELLIPTICITY_HISTOGRAM = f"""
WITH {CATALOG_CTE}
SELECT k::INTEGER AS bin_no, count(*) FILTER (ue1_sg > k / 100) AS n_inside,
    count(*) FILTER (ue1_sg = k / 100) AS n_on_edge
FROM range(-100, 100) t(k) LEFT JOIN valid_catalog ON ue1_sg >= k / 100 AND ue1_sg < (k + 1) / 100
GROUP BY k"""

MAGNITUDE_COUNTS = f"""
WITH {CATALOG_CTE},
texts AS (
    SELECT unnest(['u', 'g', 'r', 'i', 'z', 'y']) AS band, unnest(f[9:14]) AS text, f[56] AS label
    FROM catalog_fields),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY band ORDER BY magnitude) - 1 AS n_brighter
    FROM (SELECT *, {number("text")} AS value, floor(2 * value) / 2 AS magnitude FROM texts)
    WHERE value > 0 AND value < 40)
SELECT band, magnitude, count(*) AS n_lines, count(*) FILTER (label = '0') AS n_stars,
    count(*) FILTER (label = '1') AS n_galaxies, n_brighter
FROM ranked GROUP BY band, magnitude, n_brighter"""

CATALOG_FIELD_PROFILE = f"""
WITH {CATALOG_CTE},
texts AS (SELECT unnest(f) AS text, generate_subscripts(f, 1) AS place FROM catalog_fields),
typed AS (SELECT *, {number("text")} AS value FROM texts)
SELECT place::INTEGER AS field_no, (SELECT count(*) FROM catalog_lines) - count(text) AS n_missing,
    count(*) FILTER (text = '') AS n_empty, count(*) FILTER (isfinite(value)) AS n_finite,
    count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
    count(*) FILTER (text <> '' AND value IS NULL) AS n_other,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value
FROM range(1, 57) t(place) LEFT JOIN typed USING (place)
GROUP BY place"""
