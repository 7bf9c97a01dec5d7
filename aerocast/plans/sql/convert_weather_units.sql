-- Point weather in stored units (wind factor 1.0).
-- DuckDB SQL over the landed tables registered as views under their names.
WITH wlatest AS (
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
    surface_pressure_mean * 100 AS surface_pressure_Pa, wind_speed_10m_mean * 1.0 AS wind_speed_10m
  FROM wr
)
SELECT * FROM conv
