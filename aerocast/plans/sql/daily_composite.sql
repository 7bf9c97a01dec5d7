-- Per aerosol pixel and UTC day: mean of the day's distinct non-null passes.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH comp AS (
  SELECT CAST(ts AS DATE) AS date, x, y, avg(v) AS value
  FROM (SELECT ts, x, y, max(Optical_Depth_055) AS v FROM aerosol_pixels
        WHERE Optical_Depth_055 IS NOT NULL GROUP BY ts, x, y)
  GROUP BY CAST(ts AS DATE), x, y
)
SELECT * FROM comp
