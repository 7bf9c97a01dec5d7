-- Days per site, calendar year and AQI band.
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
aq AS (SELECT site, date, round_even((pm25) * 100, 0) / 100 AS aqi FROM daily),
aqi AS (SELECT site, date, aqi, round_even(aqi, 0)::INTEGER AS aqi_int FROM aq)
SELECT site, year(date)::INTEGER AS year, CASE WHEN aqi_int IS NULL THEN 'Unknown' WHEN aqi_int <= 50 THEN 'Good' WHEN aqi_int <= 100 THEN 'Satisfactory'
       WHEN aqi_int <= 200 THEN 'Moderate' WHEN aqi_int <= 300 THEN 'Poor' WHEN aqi_int <= 400 THEN 'Very Poor' ELSE 'Severe' END AS category, count(*)::BIGINT AS n_days
FROM aqi GROUP BY site, year(date), CASE WHEN aqi_int IS NULL THEN 'Unknown' WHEN aqi_int <= 50 THEN 'Good' WHEN aqi_int <= 100 THEN 'Satisfactory'
       WHEN aqi_int <= 200 THEN 'Moderate' WHEN aqi_int <= 300 THEN 'Poor' WHEN aqi_int <= 400 THEN 'Very Poor' ELSE 'Severe' END
