-- PM2.5 of each of the seven previous calendar days.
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
)
SELECT a.site, a.date,
       d1.pm25 AS pm25_dlag1,
       d2.pm25 AS pm25_dlag2,
       d3.pm25 AS pm25_dlag3,
       d4.pm25 AS pm25_dlag4,
       d5.pm25 AS pm25_dlag5,
       d6.pm25 AS pm25_dlag6,
       d7.pm25 AS pm25_dlag7
FROM daily a
LEFT JOIN daily d1 ON d1.site = a.site AND d1.date = a.date - 1
LEFT JOIN daily d2 ON d2.site = a.site AND d2.date = a.date - 2
LEFT JOIN daily d3 ON d3.site = a.site AND d3.date = a.date - 3
LEFT JOIN daily d4 ON d4.site = a.site AND d4.date = a.date - 4
LEFT JOIN daily d5 ON d5.site = a.site AND d5.date = a.date - 5
LEFT JOIN daily d6 ON d6.site = a.site AND d6.date = a.date - 6
LEFT JOIN daily d7 ON d7.site = a.site AND d7.date = a.date - 7
