-- Daily PM2.5 mean with all readings and with on-time readings only.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH d AS (
  SELECT site, CAST(ts AS DATE) AS date, station, ts, value, min(received_at) AS first
  FROM pollutant_readings WHERE pollutant = 'pm25'
  GROUP BY site, CAST(ts AS DATE), station, ts, value
),
a AS (
  SELECT site, date,
    avg(CASE WHEN value <> 0 THEN value END) AS pm25_all,
    avg(CASE WHEN value <> 0 AND first <= CAST(date + 8 AS TIMESTAMPTZ) THEN value END) AS pm25_on_time,
    count(CASE WHEN value <> 0 THEN value END)::BIGINT AS n_all,
    count(CASE WHEN value <> 0 AND first <= CAST(date + 8 AS TIMESTAMPTZ) THEN value END)::BIGINT AS n_on_time
  FROM d GROUP BY site, date
)
SELECT site, date, pm25_all, pm25_on_time, n_all, n_on_time, pm25_all - pm25_on_time AS revision FROM a
