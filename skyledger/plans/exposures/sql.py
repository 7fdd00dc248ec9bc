"""DuckDB SQL equivalents of the exposure queries."""

from skyledger.plans.sql_terms import finite, integer

_MEASURED_CTE = f"""
measured AS MATERIALIZED (
    SELECT file_path, line_no, f[1] AS deep_source_id, {integer("f[2]")} AS exposure_id, {finite("f[3]")} AS flux,
        {finite("f[4]")} AS flux_error
    FROM (SELECT *, string_split(line_text, ';') AS f FROM exposure_lines)
    WHERE exposure_id IS NOT NULL AND flux IS NOT NULL)"""

EXPOSURE_FLUX_OFFSETS = f"""
WITH {_MEASURED_CTE},
usual AS (
    SELECT deep_source_id, median(flux) AS usual_flux, 1.4826::DOUBLE * mad(flux) AS sigma
    FROM measured GROUP BY deep_source_id HAVING count(DISTINCT exposure_id) >= 5 AND sigma > 0)
SELECT exposure_id, count(*) AS n_measurements, count(sigma) AS n_compared, avg(flux - usual_flux) AS mean_residual,
    avg((flux - usual_flux) / sigma) AS mean_sigmas
FROM measured LEFT JOIN usual USING (deep_source_id) GROUP BY exposure_id"""

_MEDIAN_POLISH_CTE = ",".join(f"""
gains_{n + 1} AS MATERIALIZED (
    SELECT exposure_id, median(flux / level) AS gain
    FROM (
        SELECT *, median(flux / gain) OVER (PARTITION BY deep_source_id) AS level
        FROM calibrators JOIN gains_{n} USING (exposure_id))
    GROUP BY exposure_id)""" for n in range(5))

CALIBRATED_FLUX_EXPORT = f"""
WITH {_MEASURED_CTE},
calibrators AS MATERIALIZED (
    SELECT deep_source_id, exposure_id, flux FROM measured WHERE flux_error > 0 AND flux > 10 * flux_error
    QUALIFY count(DISTINCT exposure_id) OVER (PARTITION BY deep_source_id) >= 5),
gains_0 AS (SELECT DISTINCT exposure_id, 1 AS gain FROM calibrators),
{_MEDIAN_POLISH_CTE}
SELECT file_path, line_no, deep_source_id, exposure_id, gain, flux / gain AS calibrated_flux
FROM measured LEFT JOIN gains_5 USING (exposure_id)"""
