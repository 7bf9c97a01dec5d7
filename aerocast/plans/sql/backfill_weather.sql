-- Stored weather from 2024-12-20 on replaced by usable point records (wind x 0.1).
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
wlatest AS (
  SELECT site, date, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY site, date ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM weather_payloads) WHERE rn = 1
),
wr AS (
  SELECT site, date,
    TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.temperature_2m_mean[0]') AS DOUBLE) AS temperature_2m_mean,
    TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.dewpoint_2m_mean[0]') AS DOUBLE) AS dewpoint_2m_mean,
    TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.precipitation_sum[0]') AS DOUBLE) AS precipitation_sum,
    TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.shortwave_radiation_sum[0]') AS DOUBLE) AS shortwave_radiation_sum,
    TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.surface_pressure_mean[0]') AS DOUBLE) AS surface_pressure_mean,
    TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.wind_speed_10m_mean[0]') AS DOUBLE) AS wind_speed_10m_mean
  FROM wlatest
  WHERE json_valid(payload) AND coalesce(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.error') <> 'true', true)
    AND json_type((CASE WHEN json_valid(payload) THEN payload END), '$.daily') = 'OBJECT'
),
conv AS (
  SELECT site, date,
    temperature_2m_mean + 273.15 AS temp_2m_K, dewpoint_2m_mean + 273.15 AS dewpoint_K,
    precipitation_sum / 1000 AS precipitation_m, shortwave_radiation_sum * 1e6 AS solar_radiation_Jm2,
    surface_pressure_mean * 100 AS surface_pressure_Pa, wind_speed_10m_mean * 0.1 AS wind_speed_10m
  FROM wr
),
ok AS (SELECT * FROM conv WHERE temp_2m_K IS NOT NULL AND dewpoint_K IS NOT NULL AND precipitation_m IS NOT NULL AND solar_radiation_Jm2 IS NOT NULL AND surface_pressure_Pa IS NOT NULL AND wind_speed_10m IS NOT NULL AND date >= DATE '2024-12-20')
SELECT d.site, d.date, d.pm25, d.AOD_055,
  CASE WHEN ok.site IS NOT NULL THEN ok.temp_2m_K ELSE d.temp_2m_K END AS temp_2m_K, CASE WHEN ok.site IS NOT NULL THEN ok.dewpoint_K ELSE d.dewpoint_K END AS dewpoint_K, CASE WHEN ok.site IS NOT NULL THEN ok.precipitation_m ELSE d.precipitation_m END AS precipitation_m, CASE WHEN ok.site IS NOT NULL THEN ok.solar_radiation_Jm2 ELSE d.solar_radiation_Jm2 END AS solar_radiation_Jm2, CASE WHEN ok.site IS NOT NULL THEN ok.surface_pressure_Pa ELSE d.surface_pressure_Pa END AS surface_pressure_Pa, CASE WHEN ok.site IS NOT NULL THEN ok.wind_speed_10m ELSE d.wind_speed_10m END AS wind_speed_10m
FROM daily d LEFT JOIN ok ON ok.site = d.site AND ok.date = d.date
