-- Per-site quality report of the exported daily series.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH lines AS (
  SELECT site,
    COALESCE(
      try_strptime(trim(date), '%Y-%m-%d'),
      try_strptime(trim(date), '%Y-%m-%d %H:%M:%S'),
      try_strptime(trim(date), '%m/%d/%Y'),
      try_strptime(trim(date), '%d/%m/%Y'))::DATE AS date,
    CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
    CASE WHEN isnan(AOD_055) THEN NULL ELSE AOD_055 END AS AOD_055,
    CASE WHEN isnan(temp_2m_K) THEN NULL ELSE temp_2m_K END AS temp_2m_K,
    CASE WHEN isnan(dewpoint_K) THEN NULL ELSE dewpoint_K END AS dewpoint_K,
    CASE WHEN isnan(precipitation_m) THEN NULL ELSE precipitation_m END AS precipitation_m,
    CASE WHEN isnan(solar_radiation_Jm2) THEN NULL ELSE solar_radiation_Jm2 END AS solar_radiation_Jm2,
    CASE WHEN isnan(surface_pressure_Pa) THEN NULL ELSE surface_pressure_Pa END AS surface_pressure_Pa,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m
  FROM daily_history
),
per_day AS (
  SELECT site, date, count(*) AS n,
         (max(pm25) IS DISTINCT FROM min(pm25) OR (count(pm25) > 0 AND count(pm25) < count(*))) OR (max(AOD_055) IS DISTINCT FROM min(AOD_055) OR (count(AOD_055) > 0 AND count(AOD_055) < count(*))) OR (max(temp_2m_K) IS DISTINCT FROM min(temp_2m_K) OR (count(temp_2m_K) > 0 AND count(temp_2m_K) < count(*))) OR (max(dewpoint_K) IS DISTINCT FROM min(dewpoint_K) OR (count(dewpoint_K) > 0 AND count(dewpoint_K) < count(*))) OR (max(precipitation_m) IS DISTINCT FROM min(precipitation_m) OR (count(precipitation_m) > 0 AND count(precipitation_m) < count(*))) OR (max(solar_radiation_Jm2) IS DISTINCT FROM min(solar_radiation_Jm2) OR (count(solar_radiation_Jm2) > 0 AND count(solar_radiation_Jm2) < count(*))) OR (max(surface_pressure_Pa) IS DISTINCT FROM min(surface_pressure_Pa) OR (count(surface_pressure_Pa) > 0 AND count(surface_pressure_Pa) < count(*))) OR (max(wind_speed_10m) IS DISTINCT FROM min(wind_speed_10m) OR (count(wind_speed_10m) > 0 AND count(wind_speed_10m) < count(*))) AS conflicting,
         max(pm25) IS NULL AS null_pm25
  FROM lines GROUP BY site, date
),
rep AS (
  SELECT site,
         sum(n)::BIGINT AS n_lines,
         coalesce(sum(n) FILTER (WHERE date IS NULL), 0)::BIGINT AS n_bad_date,
         coalesce(sum(n - 1) FILTER (WHERE date IS NOT NULL), 0)::BIGINT AS n_repeated,
         count(*) FILTER (WHERE date IS NOT NULL AND conflicting)::BIGINT AS n_conflicting,
         count(*) FILTER (WHERE date IS NOT NULL)::BIGINT AS n_days,
         min(date) AS first_date, max(date) AS last_date,
         count(*) FILTER (WHERE date IS NOT NULL AND null_pm25)::BIGINT AS n_null_pm25
  FROM per_day GROUP BY site
)
SELECT site, n_lines, n_bad_date, n_repeated, n_conflicting, n_days, first_date, last_date,
       coalesce((last_date - first_date) + 1 - n_days, 0)::BIGINT AS n_gap_days, n_null_pm25
FROM rep
