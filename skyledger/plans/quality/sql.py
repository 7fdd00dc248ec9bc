"""The data quality checks in DuckDB SQL."""

from skyledger.plans.sql_terms import (
    CATALOG_CTE,
    FORCED_CTE,
    OBJECT_LINES_CTE,
    finite,
    integer,
)

_ALL_LINES_CTE = f"""{CATALOG_CTE}, {FORCED_CTE}, {OBJECT_LINES_CTE},
all_lines AS (
    SELECT 'catalog_lines' AS source_table, * FROM catalog_values
    UNION ALL BY NAME SELECT 'forced_lines' AS source_table, * FROM forced_fields
    UNION ALL BY NAME SELECT 'object_lines' AS source_table, * FROM object_fields)"""

EXPORT_LINE_QUARANTINE = f"""
WITH {_ALL_LINES_CTE}
SELECT source_table, file_path, line_no, CASE
    WHEN line_text = '' THEN 'blank'
    WHEN source_table <> 'catalog_lines' THEN if(len(f) < 3, 'short', NULL)
    WHEN len(f) < 55 THEN 'short'
    WHEN object_id IS NULL THEN 'bad_id'
    WHEN ra_ps IS NULL THEN 'bad_ra'
    WHEN ue1_sg IS NULL THEN 'bad_shape' END AS reason, line_text
FROM all_lines WHERE reason IS NOT NULL"""

EXPORT_FILE_PROFILE = f"""
WITH {_ALL_LINES_CTE},
usual AS (
    SELECT source_table, file_path, len(f)::INTEGER AS usual_fields FROM all_lines
    GROUP BY source_table, file_path, usual_fields
    QUALIFY row_number() OVER (PARTITION BY source_table, file_path ORDER BY count(*) DESC, usual_fields DESC) = 1)
SELECT source_table, file_path, count(*) AS n_lines, count(*) FILTER (line_text = '') AS n_blank, usual_fields,
    count(*) FILTER (len(f) <> usual_fields) AS n_ragged, count(*) - count(DISTINCT line_text) AS n_repeats,
    max(strlen(line_text))::INTEGER AS longest_bytes
FROM all_lines JOIN usual USING (source_table, file_path) GROUP BY source_table, file_path, usual_fields"""

RESENT_LINE_COUNTS = f"""
WITH {_ALL_LINES_CTE},
traced AS (
    SELECT source_table, file_path, first_value(file_path) OVER (
        PARTITION BY source_table, line_text ORDER BY delivered_at NULLS FIRST, file_path) AS first_path,
        count(*) OVER (PARTITION BY source_table, file_path) AS n_lines
    FROM all_lines WHERE CASE source_table
        WHEN 'catalog_lines' THEN object_id IS NOT NULL AND ra_ps IS NOT NULL AND ue1_sg IS NOT NULL
        WHEN 'forced_lines' THEN {finite("f[3]")} IS NOT NULL
        ELSE {finite("f[2]")} IS NOT NULL AND {finite("f[3]")} IS NOT NULL END)
SELECT source_table, file_path, first_path, count(*) AS n_resent, n_lines, n_resent / n_lines AS resent_share
FROM traced WHERE file_path <> first_path GROUP BY source_table, file_path, first_path, n_lines"""

FORCED_FILE_SUMS = f"""
WITH {FORCED_CTE}, typed AS (SELECT file_path, {integer("f[2]")} AS second, {finite("f[3]")} AS flux FROM forced_fields)
SELECT file_path, count(*) AS n_lines, count(second) AS n_second,
    coalesce(sum(second), 0)::DECIMAL(38, 0) AS second_total, count(flux) AS n_flux,
    coalesce(sum(flux), 0) AS flux_total
FROM typed GROUP BY file_path"""
