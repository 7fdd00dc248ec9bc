"""DuckDB reference queries for the final results of the streaming jobs."""

from skyledger.plans.catalog.sql import CATALOG_CUT_REPORT
from skyledger.plans.folders.sql import FILE_SUM_REPORT
from skyledger.plans.photometry.sql import FORCED_OBJECT_JOIN_EXPORT
from skyledger.plans.sql_terms import FORCED_CTE, MEASUREMENTS_CTE, PAIRS_CTE, finite

STREAM_CUT_REPORT = CATALOG_CUT_REPORT

STREAM_FILE_SUMS = f"SELECT file_path, total, report_line FROM ({FILE_SUM_REPORT})"

STREAM_JOIN_EXPORT = FORCED_OBJECT_JOIN_EXPORT

STREAM_TWO_SIDED_JOIN = f"""
WITH {PAIRS_CTE}
SELECT joined_line, object_at <= forced_at AS object_first
FROM pairs WHERE object_at BETWEEN forced_at - INTERVAL 72 HOURS AND forced_at + INTERVAL 72 HOURS"""

STREAM_DAILY_DELIVERIES = f"""
WITH {FORCED_CTE}, lines AS (SELECT *, {finite("f[3]")} AS flux FROM forced_fields WHERE delivered_at IS NOT NULL)
SELECT delivered_at::DATE AS delivery_day, count(*) AS n_lines, count(*) FILTER (len(f) < 3) AS n_short,
    count(flux) AS n_flux, avg(flux) AS mean_flux
FROM lines GROUP BY delivery_day"""

STREAM_OBJECT_FLUX_TOTALS = f"""
WITH {MEASUREMENTS_CTE}
SELECT deep_source_id, count(*) AS n_measurements, avg(flux) AS mean_flux, max(exposure_id) AS last_exposure_id,
    last(flux ORDER BY exposure_id, flux) AS last_flux
FROM measurements WHERE exposure_id IS NOT NULL GROUP BY deep_source_id"""
