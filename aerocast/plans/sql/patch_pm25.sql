-- Yesterday's PM2.5 replaced by a usable station mean.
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
sr AS (
  SELECT site, station, date, max(pm25) AS pm25 FROM (
    SELECT *, max(fetched_at) OVER (PARTITION BY site, station, date) AS latest
    FROM (SELECT site, station, date, fetched_at, CASE WHEN json_valid(payload) AND json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.status') = 'ok'
                AND json_type((CASE WHEN json_valid(payload) THEN payload END), '$.data.iaqi.pm25.v') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
           THEN CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.data.iaqi.pm25.v') AS DOUBLE) END AS pm25 FROM station_payloads))
  WHERE fetched_at = latest
  GROUP BY site, station, date
),
sm AS (
  SELECT site, date, avg(CASE WHEN pm25 <> 0 THEN pm25 END) AS pm25,
         count(CASE WHEN pm25 <> 0 THEN pm25 END)::BIGINT AS n_stations
  FROM sr GROUP BY site, date
)
SELECT d.site, d.date,
  CASE WHEN d.date = DATE '2024-12-31' AND sm.pm25 IS NOT NULL AND sm.pm25 <> 0 THEN sm.pm25 ELSE d.pm25 END AS pm25,
  d.AOD_055, d.temp_2m_K, d.dewpoint_K, d.precipitation_m, d.solar_radiation_Jm2, d.surface_pressure_Pa, d.wind_speed_10m
FROM daily d LEFT JOIN sm ON sm.site = d.site AND sm.date = d.date
