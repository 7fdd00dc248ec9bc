"""DuckDB SQL equivalents of the folder queries."""

from skyledger.plans.sql_terms import (
    VISIBLE_FILES_CTE,
    file_total,
    is_hidden,
    second_value,
)

_SPLIT_LINES_CTE = f"""{VISIBLE_FILES_CTE},
split_files AS (SELECT file_path, string_split(file_text, chr(10)) AS p FROM visible_files),
numbered AS (
    SELECT file_path, generate_subscripts(p, 1) AS line_no, unnest(p) AS line_text, len(p) AS n FROM split_files),
pieces AS (SELECT *, line_no = n AS is_tail, {second_value("line_text")} AS value FROM numbered)"""

FILE_SUM_REPORT = f"""
WITH {_SPLIT_LINES_CTE}
SELECT file_path, coalesce(sum(value) FILTER (NOT is_tail), 0)::DECIMAL(38, 0) AS total,
    count(*) FILTER (NOT is_tail AND value IS NULL AND line_text NOT IN ('', chr(13))) AS n_rejected,
    file_path || ': sum of values 2d field = ' || total AS report_line
FROM pieces GROUP BY file_path"""

FILE_SUM_ALL_LINES = f"""
WITH {_SPLIT_LINES_CTE}
SELECT file_path, count(value) AS n_values, coalesce(sum(value), 0)::DECIMAL(38, 0) AS total,
    max(value) FILTER (is_tail) AS tail_value
FROM pieces GROUP BY file_path"""

FOLDER_SUM_ROLLUP = f"""
WITH {VISIBLE_FILES_CTE},
totals AS (SELECT file_path, {file_total("file_text")} AS total FROM visible_files),
beginnings AS (SELECT left(file_path, unnest(range(length(file_path) + 1))) AS folder, total FROM totals)
SELECT folder, count(*) AS n_files, sum(total) AS total
FROM beginnings WHERE folder = '' OR ends_with(folder, '/') GROUP BY folder"""

FILE_SUM_REFRESH = f"""
WITH newest AS (
    SELECT * FROM (SELECT file_path, file_text FROM csv_files UNION ALL BY NAME FROM csv_file_changes)
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY change_id DESC NULLS LAST) = 1)
SELECT file_path, {file_total("file_text")} AS total, change_id
FROM newest WHERE file_text IS NOT NULL AND NOT {is_hidden("file_path")}"""

FILE_LINE_TABLE = f"""
WITH {_SPLIT_LINES_CTE}
SELECT file_path, line_no, line_text, value AS second_value FROM pieces WHERE NOT is_tail OR line_text <> ''"""

FOLDER_FILE_COUNTS = f"""
WITH marked AS (SELECT *, {is_hidden("file_path")} AS hidden FROM csv_files)
SELECT regexp_extract(file_path, '(?s)^.*/') AS folder, count(*) FILTER (NOT hidden) AS n_files,
    count(*) FILTER (NOT hidden AND file_text = '') AS n_empty,
    count(*) FILTER (NOT hidden AND right(file_text, 1) NOT IN ('', chr(10))) AS n_unterminated,
    count(*) FILTER (hidden) AS n_hidden, sum(if(hidden, 0, strlen(file_text)))::BIGINT AS n_bytes
FROM marked GROUP BY folder"""

TEXT_SCAN_LINE_COUNTS = rf"""
WITH {VISIBLE_FILES_CTE},
split_files AS (SELECT file_path, string_split_regex(file_text, '\r\n|\r|\n') AS p FROM visible_files),
lines AS (SELECT file_path, unnest(if(p[-1] = '', p[:-2], p)) AS line FROM split_files)
SELECT file_path, count(*) AS n_lines, count(*) FILTER (line = '') AS n_blank,
    count(*) FILTER (len(string_split(line, ',')) < 3) AS n_short
FROM lines GROUP BY file_path"""
