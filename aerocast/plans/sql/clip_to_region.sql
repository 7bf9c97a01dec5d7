-- Aerosol grid cells whose centres lie inside each site's region.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH a_cells AS (SELECT x, y, min(lon) AS lon, min(lat) AS lat FROM aerosol_pixels GROUP BY x, y),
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
)
SELECT site, x, y FROM a_mask
