"""DuckDB SQL equivalents of the light-curve queries."""

from skyledger.plans.sql_terms import FORCED_CTE, MEASUREMENTS_CTE, integer

LIGHT_CURVE_STEPS = f"""
WITH {MEASUREMENTS_CTE}
SELECT deep_source_id, row_number() OVER curve AS step_no, exposure_id, flux,
    flux - lag(flux) OVER curve AS flux_change
FROM measurements WHERE exposure_id IS NOT NULL
WINDOW curve AS (PARTITION BY deep_source_id ORDER BY exposure_id, flux)"""

LATEST_MEASUREMENT_EXPORT = f"""
WITH {FORCED_CTE}, versions AS (SELECT *, {integer("f[2]")} AS exposure_id FROM forced_keyed)
SELECT deep_source_id, exposure_id, line_text, count(*) OVER (PARTITION BY deep_source_id, exposure_id) AS n_versions
FROM versions WHERE exposure_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY deep_source_id, exposure_id ORDER BY delivered_at DESC NULLS LAST, file_path DESC, line_no DESC)"""

FLUX_MEDIAN_SPREAD = f"""
WITH {MEASUREMENTS_CTE},
medians AS (SELECT deep_source_id, median(flux) AS median_flux FROM measurements GROUP BY ALL)
SELECT deep_source_id, count(*) AS n_measurements, median_flux, median(abs(flux - median_flux)) AS mad_flux
FROM measurements JOIN medians USING (deep_source_id) GROUP BY deep_source_id, median_flux"""

_CLIPPING_PASSES_CTE = ",".join(
    f"""
kept_{n + 1} AS MATERIALIZED (
    SELECT * FROM kept_{n} WINDOW object AS (PARTITION BY deep_source_id)
    QUALIFY min(flux) OVER object = max(flux) OVER object
        OR abs(flux - avg(flux) OVER object) <= 3 * stddev_samp(flux) OVER object)"""
    for n in range(10)
)

CLIPPED_MEAN_FLUX = f"""
WITH {MEASUREMENTS_CTE},
kept_0 AS (
    SELECT deep_source_id, flux, count(*) OVER (PARTITION BY deep_source_id) AS n_measurements FROM measurements),
{_CLIPPING_PASSES_CTE}
SELECT deep_source_id, n_measurements, count(*) AS n_kept, avg(flux) AS clipped_mean,
    stddev_samp(flux) AS clipped_stddev
FROM kept_10 GROUP BY deep_source_id, n_measurements"""

VARIABLE_OBJECTS = f"""
WITH {MEASUREMENTS_CTE},
weighted AS (SELECT *, 1 / (flux_error * flux_error) AS weight FROM measurements WHERE flux_error > 0),
means AS (SELECT deep_source_id, sum(weight * flux) / sum(weight) AS weighted_flux FROM weighted GROUP BY ALL)
SELECT deep_source_id, count(*) AS n_measurements, weighted_flux,
    sum(pow((flux - weighted_flux) / flux_error, 2)) / (count(*) - 1) AS reduced_chi2
FROM weighted JOIN means USING (deep_source_id)
GROUP BY deep_source_id, weighted_flux HAVING n_measurements >= 5 AND reduced_chi2 > 5"""

_RESIDUALS_CTE = f"""{MEASUREMENTS_CTE},
residuals AS (
    SELECT *, (flux - median_flux) / (1.4826::DOUBLE * mad_flux) AS n_sigmas
    FROM measurements JOIN ({FLUX_MEDIAN_SPREAD}) USING (deep_source_id)
    WHERE n_measurements >= 10 AND mad_flux > 0)"""

FLUX_OUTLIER_LINES = f"""
WITH {_RESIDUALS_CTE}
SELECT file_path, line_no, deep_source_id, flux, median_flux, n_sigmas FROM residuals WHERE abs(n_sigmas) > 5"""

FILE_FLUX_OFFSETS = f"""
WITH {_RESIDUALS_CTE},
judged AS (
    SELECT file_path,
        if(2 * count(*) OVER (PARTITION BY file_path, deep_source_id) < n_measurements, n_sigmas, NULL) AS n
    FROM residuals)
SELECT file_path, count(n) AS n_measurements, count(*) FILTER (n > 5) AS n_too_bright,
    count(*) FILTER (n < -5) AS n_too_faint, avg(n) FILTER (abs(n) <= 5) AS mean_sigmas,
    count(*) - count(n) AS n_unjudged
FROM judged GROUP BY file_path"""
