-- Aerosol, weather and PM2.5 of each window day before 2025-01-01.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH w_cells AS (SELECT x, y, min(lon) AS lon, min(lat) AS lat FROM weather_pixels GROUP BY x, y),
w_rings AS (
  SELECT s.site, b.feature_id, r.ri, b.rings[r.ri] AS ring
  FROM sites s JOIN boundaries b ON s.ADM0_NAME = b.ADM0_NAME AND s.ADM1_NAME = b.ADM1_NAME,
       range(1, len(b.rings) + 1) AS r(ri)
),
w_edges AS (
  SELECT site, feature_id, ri, ring[e].lon AS x1, ring[e].lat AS y1, ring[e + 1].lon AS x2, ring[e + 1].lat AS y2
  FROM w_rings, range(1, len(ring)) AS t(e)
),
w_ring_hits AS (
  SELECT g.site, g.feature_id, g.ri, c.x, c.y,
         sum(CASE WHEN ((g.y1 > c.lat) <> (g.y2 > c.lat))
                   AND c.lon < (g.x2 - g.x1) * (c.lat - g.y1) / (g.y2 - g.y1) + g.x1 THEN 1 ELSE 0 END) % 2 AS inside
  FROM w_edges g JOIN w_cells c
    ON c.lat BETWEEN least(g.y1, g.y2) AND greatest(g.y1, g.y2)
  GROUP BY g.site, g.feature_id, g.ri, c.x, c.y
),
w_mask AS (
  SELECT DISTINCT site, x, y FROM (
    SELECT site, feature_id, x, y FROM w_ring_hits GROUP BY site, feature_id, x, y HAVING sum(inside) % 2 = 1)
),
wcells AS (SELECT ts, x, y, max(temperature_2m) AS temperature_2m, max(dewpoint_temperature_2m) AS dewpoint_temperature_2m, max(u_component_of_wind_10m) AS u_component_of_wind_10m, max(v_component_of_wind_10m) AS v_component_of_wind_10m, max(surface_pressure) AS surface_pressure, max(total_precipitation_sum) AS total_precipitation_sum, max(surface_solar_radiation_downwards_sum) AS surface_solar_radiation_downwards_sum FROM weather_pixels GROUP BY ts, x, y),
zw AS (
  SELECT m.site, CAST(c.ts AS DATE) AS date,
    avg(temperature_2m) AS temp_2m_K, avg(dewpoint_temperature_2m) AS dewpoint_K,
    avg(total_precipitation_sum) AS precipitation_m, avg(surface_solar_radiation_downwards_sum) AS solar_radiation_Jm2,
    avg(surface_pressure) AS surface_pressure_Pa,
    avg(u_component_of_wind_10m) AS u_mean, avg(v_component_of_wind_10m) AS v_mean,
    sqrt(avg(u_component_of_wind_10m) ^ 2 + avg(v_component_of_wind_10m) ^ 2) AS wind_speed_10m
  FROM wcells c JOIN w_mask m USING (x, y) GROUP BY m.site, CAST(c.ts AS DATE)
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
    surface_pressure_mean * 100 AS surface_pressure_Pa, wind_speed_10m_mean * 1.0 AS wind_speed_10m
  FROM wr
),
pt AS (SELECT * FROM conv WHERE temp_2m_K IS NOT NULL AND dewpoint_K IS NOT NULL AND precipitation_m IS NOT NULL AND solar_radiation_Jm2 IS NOT NULL AND surface_pressure_Pa IS NOT NULL AND wind_speed_10m IS NOT NULL),
wf AS (
  SELECT coalesce(g.site, p.site) AS site, coalesce(g.date, p.date) AS date,
    CASE WHEN g.site IS NOT NULL THEN g.temp_2m_K ELSE p.temp_2m_K END AS temp_2m_K, CASE WHEN g.site IS NOT NULL THEN g.dewpoint_K ELSE p.dewpoint_K END AS dewpoint_K, CASE WHEN g.site IS NOT NULL THEN g.precipitation_m ELSE p.precipitation_m END AS precipitation_m, CASE WHEN g.site IS NOT NULL THEN g.solar_radiation_Jm2 ELSE p.solar_radiation_Jm2 END AS solar_radiation_Jm2, CASE WHEN g.site IS NOT NULL THEN g.surface_pressure_Pa ELSE p.surface_pressure_Pa END AS surface_pressure_Pa, CASE WHEN g.site IS NOT NULL THEN g.wind_speed_10m ELSE p.wind_speed_10m END AS wind_speed_10m,
    CASE WHEN g.site IS NOT NULL THEN 'grid' ELSE 'point' END AS source
  FROM zw g FULL OUTER JOIN pt p ON g.site = p.site AND g.date = p.date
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
),
spine AS (SELECT site, CAST(d AS DATE) AS date FROM sites, range(DATE '2024-12-25', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d))
SELECT s.site, s.date, sm.pm25, z.AOD_055, wf.temp_2m_K, wf.dewpoint_K, wf.precipitation_m, wf.solar_radiation_Jm2, wf.surface_pressure_Pa, wf.wind_speed_10m
FROM spine s
LEFT JOIN sm ON sm.site = s.site AND sm.date = s.date
LEFT JOIN zaod z ON z.site = s.site AND z.date = s.date
LEFT JOIN wf ON wf.site = s.site AND wf.date = s.date
