-- Aerosol of each window day: satellite, stored, else carried forward.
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
spine AS (SELECT site, CAST(d AS DATE) AS date FROM sites, range(DATE '2024-12-25', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d)),
win AS (
  SELECT s.site, s.date, coalesce(z.AOD_055, i.AOD_055) AS v, true AS w
  FROM spine s LEFT JOIN zaod z ON z.site = s.site AND z.date = s.date
               LEFT JOIN interp i ON i.site = s.site AND i.date = s.date
),
allrows AS (
  SELECT site, date, v, w FROM win
  UNION ALL
  SELECT site, date, AOD_055 AS v, false AS w FROM interp WHERE date < DATE '2024-12-25' AND AOD_055 IS NOT NULL
),
carried AS (
  SELECT site, date, w, last_value(v IGNORE NULLS) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS AOD_055
  FROM allrows
)
SELECT site, date, AOD_055 FROM carried WHERE w
