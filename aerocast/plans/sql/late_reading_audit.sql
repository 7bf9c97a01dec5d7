-- Per site and day: rows, rows past the seven-day horizon, longest delay.
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT site, CAST(ts AS DATE) AS date, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE received_at > CAST(CAST(ts AS DATE) + 8 AS TIMESTAMPTZ))::BIGINT AS n_late,
  max(epoch_us(received_at) - epoch_us(ts)) / 3.6e9 AS max_delay_hours
FROM pollutant_readings GROUP BY site, CAST(ts AS DATE)
