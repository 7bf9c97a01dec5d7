-- Month, day of year, weekday with Monday = 0.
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
feat AS (
  SELECT *,
    lag(pm25, 1) OVER (PARTITION BY site ORDER BY date) AS pm25_lag1,
    lag(pm25, 2) OVER (PARTITION BY site ORDER BY date) AS pm25_lag2,
    lag(pm25, 3) OVER (PARTITION BY site ORDER BY date) AS pm25_lag3,
    lag(pm25, 4) OVER (PARTITION BY site ORDER BY date) AS pm25_lag4,
    lag(pm25, 5) OVER (PARTITION BY site ORDER BY date) AS pm25_lag5,
    lag(pm25, 6) OVER (PARTITION BY site ORDER BY date) AS pm25_lag6,
    lag(pm25, 7) OVER (PARTITION BY site ORDER BY date) AS pm25_lag7,
    lag(AOD_055, 1) OVER (PARTITION BY site ORDER BY date) AS aod_lag1,
    lag(AOD_055, 2) OVER (PARTITION BY site ORDER BY date) AS aod_lag2,
    CASE WHEN count(pm25) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(pm25) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS pm25_roll3,
    CASE WHEN count(pm25) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(pm25) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS pm25_roll7,
    lag(pm25, 1) OVER (PARTITION BY site ORDER BY date) - lag(pm25, 3) OVER (PARTITION BY site ORDER BY date) AS pm25_trend,
    CASE WHEN lead(pm25, 1) OVER (PARTITION BY site ORDER BY date) > -1 THEN ln(1 + lead(pm25, 1) OVER (PARTITION BY site ORDER BY date)) END AS target,
    month(date)::INTEGER AS month, dayofyear(date)::INTEGER AS day_of_year, (isodow(date) - 1)::INTEGER AS day_of_week,
    CASE WHEN month(date) IN (11, 12, 1, 2) THEN 1 ELSE 0 END AS is_winter,
    CASE WHEN month(date) IN (7, 8, 9) THEN 1 ELSE 0 END AS is_monsoon,
    CASE WHEN month(date) IN (10, 11) THEN 1 ELSE 0 END AS is_post_monsoon
  FROM daily
)
SELECT site, date, month, day_of_year, day_of_week FROM feat
