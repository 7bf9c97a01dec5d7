-- Bucket means per site, pollutant and guideline period against the limits.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH limits(pollutant, period, lim) AS (VALUES
  ('pm25', '24h', 15.0), ('pm25', 'annual', 5.0), ('pm10', '24h', 45.0), ('pm10', 'annual', 15.0),
  ('no2', '24h', 25.0), ('no2', 'annual', 10.0), ('so2', '24h', 40.0), ('so2', '10min', 500.0),
  ('co', '8h', 10.0), ('co', '1h', 35.0), ('o3', '8h', 100.0), ('o3', 'peak_season', 60.0)),
d AS (SELECT DISTINCT site, station, ts, pollutant, value FROM pollutant_readings WHERE value IS NOT NULL),
b AS (
  SELECT d.site, d.pollutant, l.period, l.lim, d.value,
    CASE l.period
      WHEN '24h' THEN date_trunc('day', d.ts)
      WHEN 'annual' THEN date_trunc('year', d.ts)
      WHEN '8h' THEN date_trunc('day', d.ts) + to_hours(CAST(floor(hour(d.ts) / 8) * 8 AS INTEGER))
      WHEN '1h' THEN date_trunc('hour', d.ts)
      WHEN '10min' THEN date_trunc('hour', d.ts) + to_minutes(CAST(floor(minute(d.ts) / 10) * 10 AS INTEGER))
      WHEN 'peak_season' THEN CASE WHEN month(d.ts) BETWEEN 4 AND 9 THEN CAST(make_date(year(d.ts), 4, 1) AS TIMESTAMPTZ) END
    END AS bucket_start
  FROM d JOIN limits l USING (pollutant)
)
SELECT site, pollutant, period, bucket_start, avg(value) AS mean, max(lim) AS "limit", avg(value) > max(lim) AS exceeds
FROM b WHERE bucket_start IS NOT NULL GROUP BY site, pollutant, period, bucket_start
