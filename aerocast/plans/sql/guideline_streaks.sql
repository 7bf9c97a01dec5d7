-- Runs of consecutive days above the 24-hour guideline per site and pollutant.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH limits(pollutant, lim) AS (VALUES ('pm25', 15.0), ('pm10', 45.0), ('no2', 25.0), ('so2', 40.0)),
d AS (SELECT DISTINCT site, station, ts, pollutant, value FROM pollutant_readings WHERE value IS NOT NULL),
daym AS (
  SELECT d.site, d.pollutant, CAST(date_trunc('day', d.ts) AS DATE) AS day, avg(d.value) AS mean, max(l.lim) AS lim
  FROM d JOIN limits l USING (pollutant) GROUP BY d.site, d.pollutant, CAST(date_trunc('day', d.ts) AS DATE)
),
ex AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY site, pollutant ORDER BY day) AS INTEGER) AS grp
       FROM daym WHERE mean > lim)
SELECT site, pollutant, min(day) AS streak_start, max(day) AS streak_end, count(*)::BIGINT AS n_days, max(mean) AS peak_mean
FROM ex GROUP BY site, pollutant, grp
