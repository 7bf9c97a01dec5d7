-- Per site and day: mean wind components and the speed derived from them.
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
)
SELECT site, date, u_mean, v_mean, wind_speed_10m FROM zw
