-- Catch-up run for 2025-01-01: incomplete last rows repaired, yesterday appended, failing sites unchanged.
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
latest AS (
  SELECT site, station, date, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY site, station, date ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM station_payloads) WHERE rn = 1
),
arrs AS (
  SELECT site, station, date, json_extract((CASE WHEN json_valid(payload) THEN payload END), '$.data.forecast.hourly.pm25') AS arr
  FROM latest
  WHERE json_valid(payload) AND json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.status') = 'ok'
    AND json_type((CASE WHEN json_valid(payload) THEN payload END), '$.data.forecast.hourly.pm25') = 'ARRAY'
    AND json_array_length((CASE WHEN json_valid(payload) THEN payload END), '$.data.forecast.hourly.pm25') > 0
),
hourly AS (
  SELECT site, station, date, i::INTEGER AS pos, CAST(json_array_length(arr) AS BIGINT) AS n,
         CASE WHEN json_type(arr, '$[' || i || '].v') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
              THEN CAST(json_extract_string(arr, '$[' || i || '].v') AS DOUBLE) END AS v
  FROM arrs, range(CAST(json_array_length(arr) AS BIGINT)) AS t(i)
),
a_cells AS (SELECT x, y, min(lon) AS lon, min(lat) AS lat FROM aerosol_pixels GROUP BY x, y),
a_rings AS (
  SELECT s.site, b.feature_id, r.ri, b.rings[r.ri] AS ring
  FROM sites s JOIN boundaries b ON s.ADM0_NAME = b.ADM0_NAME AND s.ADM1_NAME = b.ADM1_NAME,
       range(1, len(b.rings) + 1) AS r(ri)
),
a_edges AS (
  SELECT site, feature_id, ri, ring[e].lon AS x1, ring[e].lat AS y1, ring[e + 1].lon AS x2, ring[e + 1].lat AS y2
  FROM a_rings, range(1, len(ring)) AS t(e)
),
a_ring_hits AS (
  SELECT g.site, g.feature_id, g.ri, c.x, c.y,
         sum(CASE WHEN ((g.y1 > c.lat) <> (g.y2 > c.lat))
                   AND c.lon < (g.x2 - g.x1) * (c.lat - g.y1) / (g.y2 - g.y1) + g.x1 THEN 1 ELSE 0 END) % 2 AS inside
  FROM a_edges g JOIN a_cells c
    ON c.lat BETWEEN least(g.y1, g.y2) AND greatest(g.y1, g.y2)
  GROUP BY g.site, g.feature_id, g.ri, c.x, c.y
),
a_mask AS (
  SELECT DISTINCT site, x, y FROM (
    SELECT site, feature_id, x, y FROM a_ring_hits GROUP BY site, feature_id, x, y HAVING sum(inside) % 2 = 1)
),
comp AS (
  SELECT CAST(ts AS DATE) AS date, x, y, avg(v) AS value
  FROM (SELECT ts, x, y, max(Optical_Depth_055) AS v FROM aerosol_pixels
        WHERE Optical_Depth_055 IS NOT NULL GROUP BY ts, x, y)
  GROUP BY CAST(ts AS DATE), x, y
),
zaod AS (SELECT m.site, c.date, avg(c.value) AS AOD_055 FROM comp c JOIN a_mask m USING (x, y) GROUP BY m.site, c.date),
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
tail AS (
  SELECT site, station, date, avg(v) FILTER (WHERE pos >= n - 24 AND v IS NOT NULL) AS pm25
  FROM hourly GROUP BY site, station, date
),
pmf AS (SELECT site, date, avg(pm25) AS pm25 FROM tail WHERE pm25 IS NOT NULL GROUP BY site, date),
recent AS (
  SELECT site, avg(AOD_055) AS aod FROM (
    SELECT site, AOD_055, row_number() OVER (PARTITION BY site ORDER BY date DESC) AS rn FROM daily WHERE AOD_055 IS NOT NULL)
  WHERE rn <= 3 GROUP BY site
),
lastrow AS (
  SELECT site, date AS last_date, (pm25 IS NULL OR AOD_055 IS NULL OR temp_2m_K IS NULL OR dewpoint_K IS NULL OR precipitation_m IS NULL OR solar_radiation_Jm2 IS NULL OR surface_pressure_Pa IS NULL OR wind_speed_10m IS NULL) AS repair FROM (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY date DESC) AS rn FROM daily) WHERE rn = 1
),
needed AS (
  SELECT s.site, l.last_date AS date, 'repair' AS kind FROM sites s JOIN lastrow l USING (site) WHERE l.repair
  UNION ALL
  SELECT s.site, DATE '2024-12-31' AS date, 'append' AS kind FROM sites s LEFT JOIN lastrow l USING (site)
  WHERE l.last_date IS NULL OR l.last_date < DATE '2024-12-31'
),
fresh AS (
  SELECT n.site, n.date, n.kind, p.pm25, coalesce(z.AOD_055, r.aod) AS AOD_055, c.temp_2m_K, c.dewpoint_K, c.precipitation_m, c.solar_radiation_Jm2, c.surface_pressure_Pa, c.wind_speed_10m
  FROM needed n
  LEFT JOIN pmf p ON p.site = n.site AND p.date = n.date
  LEFT JOIN zaod z ON z.site = n.site AND z.date = n.date
  LEFT JOIN recent r ON r.site = n.site
  LEFT JOIN conv c ON c.site = n.site AND c.date = n.date
),
okay AS (SELECT site FROM fresh GROUP BY site HAVING bool_and(NOT (pm25 IS NULL OR AOD_055 IS NULL OR temp_2m_K IS NULL OR dewpoint_K IS NULL OR precipitation_m IS NULL OR solar_radiation_Jm2 IS NULL OR surface_pressure_Pa IS NULL OR wind_speed_10m IS NULL))),
good AS (SELECT * FROM fresh WHERE site IN (SELECT site FROM okay))
SELECT d.site, d.date, CASE WHEN g.site IS NOT NULL THEN g.pm25 ELSE d.pm25 END AS pm25, CASE WHEN g.site IS NOT NULL THEN g.AOD_055 ELSE d.AOD_055 END AS AOD_055, CASE WHEN g.site IS NOT NULL THEN g.temp_2m_K ELSE d.temp_2m_K END AS temp_2m_K, CASE WHEN g.site IS NOT NULL THEN g.dewpoint_K ELSE d.dewpoint_K END AS dewpoint_K, CASE WHEN g.site IS NOT NULL THEN g.precipitation_m ELSE d.precipitation_m END AS precipitation_m, CASE WHEN g.site IS NOT NULL THEN g.solar_radiation_Jm2 ELSE d.solar_radiation_Jm2 END AS solar_radiation_Jm2, CASE WHEN g.site IS NOT NULL THEN g.surface_pressure_Pa ELSE d.surface_pressure_Pa END AS surface_pressure_Pa, CASE WHEN g.site IS NOT NULL THEN g.wind_speed_10m ELSE d.wind_speed_10m END AS wind_speed_10m
FROM daily d LEFT JOIN good g ON g.site = d.site AND g.date = d.date AND g.kind = 'repair'
UNION ALL
SELECT site, date, pm25, AOD_055, temp_2m_K, dewpoint_K, precipitation_m, solar_radiation_Jm2, surface_pressure_Pa, wind_speed_10m FROM good WHERE kind = 'append'
