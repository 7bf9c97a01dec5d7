-- Daily PM2.5 per site from all distinct raw readings.
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT site, date, avg(CASE WHEN value <> 0 THEN value END) AS pm25,
  count(CASE WHEN value <> 0 THEN value END)::BIGINT AS n_readings
FROM (SELECT DISTINCT site, CAST(ts AS DATE) AS date, station, ts, value FROM pollutant_readings
      WHERE pollutant = 'pm25')
GROUP BY site, date
