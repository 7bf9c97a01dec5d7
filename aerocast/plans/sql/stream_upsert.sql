-- The series after applying every landed update batch (same as the batch upsert).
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
daily AS (
  SELECT site, date, max(pm25) AS pm25, max(AOD_055) AS AOD_055, max(temp_2m_K) AS temp_2m_K, max(dewpoint_K) AS dewpoint_K, max(precipitation_m) AS precipitation_m, max(solar_radiation_Jm2) AS solar_radiation_Jm2, max(surface_pressure_Pa) AS surface_pressure_Pa, max(wind_speed_10m) AS wind_speed_10m
  FROM lines WHERE date IS NOT NULL GROUP BY site, date
),
supplied AS (
  SELECT site, date,
    arg_max(pm25, (batch_id, pm25)) FILTER (WHERE pm25 IS NOT NULL) AS pm25,
    arg_max(AOD_055, (batch_id, AOD_055)) FILTER (WHERE AOD_055 IS NOT NULL) AS AOD_055,
    arg_max(temp_2m_K, (batch_id, temp_2m_K)) FILTER (WHERE temp_2m_K IS NOT NULL) AS temp_2m_K,
    arg_max(dewpoint_K, (batch_id, dewpoint_K)) FILTER (WHERE dewpoint_K IS NOT NULL) AS dewpoint_K,
    arg_max(precipitation_m, (batch_id, precipitation_m)) FILTER (WHERE precipitation_m IS NOT NULL) AS precipitation_m,
    arg_max(solar_radiation_Jm2, (batch_id, solar_radiation_Jm2)) FILTER (WHERE solar_radiation_Jm2 IS NOT NULL) AS solar_radiation_Jm2,
    arg_max(surface_pressure_Pa, (batch_id, surface_pressure_Pa)) FILTER (WHERE surface_pressure_Pa IS NOT NULL) AS surface_pressure_Pa,
    arg_max(wind_speed_10m, (batch_id, wind_speed_10m)) FILTER (WHERE wind_speed_10m IS NOT NULL) AS wind_speed_10m
  FROM (SELECT batch_id, site, date, CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25, CASE WHEN isnan(AOD_055) THEN NULL ELSE AOD_055 END AS AOD_055, CASE WHEN isnan(temp_2m_K) THEN NULL ELSE temp_2m_K END AS temp_2m_K, CASE WHEN isnan(dewpoint_K) THEN NULL ELSE dewpoint_K END AS dewpoint_K, CASE WHEN isnan(precipitation_m) THEN NULL ELSE precipitation_m END AS precipitation_m, CASE WHEN isnan(solar_radiation_Jm2) THEN NULL ELSE solar_radiation_Jm2 END AS solar_radiation_Jm2, CASE WHEN isnan(surface_pressure_Pa) THEN NULL ELSE surface_pressure_Pa END AS surface_pressure_Pa, CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m FROM daily_updates) GROUP BY site, date
)
SELECT coalesce(s.site, d.site) AS site, coalesce(s.date, d.date) AS date,
       coalesce(s.pm25, d.pm25) AS pm25, coalesce(s.AOD_055, d.AOD_055) AS AOD_055, coalesce(s.temp_2m_K, d.temp_2m_K) AS temp_2m_K, coalesce(s.dewpoint_K, d.dewpoint_K) AS dewpoint_K, coalesce(s.precipitation_m, d.precipitation_m) AS precipitation_m, coalesce(s.solar_radiation_Jm2, d.solar_radiation_Jm2) AS solar_radiation_Jm2, coalesce(s.surface_pressure_Pa, d.surface_pressure_Pa) AS surface_pressure_Pa, coalesce(s.wind_speed_10m, d.wind_speed_10m) AS wind_speed_10m
FROM daily d FULL OUTER JOIN supplied s ON d.site = s.site AND d.date = s.date
