-- Aerosol gaps filled linearly by row position.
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
pos AS (SELECT site, date, AOD_055, row_number() OVER (PARTITION BY site ORDER BY date) AS p FROM daily),
nb AS (
  SELECT *,
    max(CASE WHEN AOD_055 IS NOT NULL THEN p END) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    min(CASE WHEN AOD_055 IS NOT NULL THEN p END) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM pos
),
interp AS (
  SELECT n.site, n.date,
    CASE WHEN n.AOD_055 IS NOT NULL THEN n.AOD_055
         WHEN n.pp IS NOT NULL AND n.np IS NOT NULL THEN a.AOD_055 + (b.AOD_055 - a.AOD_055) / (n.np - n.pp) * (n.p - n.pp)
         WHEN n.pp IS NOT NULL THEN a.AOD_055
         ELSE b.AOD_055 END AS AOD_055
  FROM nb n
  LEFT JOIN pos a ON a.site = n.site AND a.p = n.pp
  LEFT JOIN pos b ON b.site = n.site AND b.p = n.np
)
SELECT site, date, AOD_055 FROM interp
