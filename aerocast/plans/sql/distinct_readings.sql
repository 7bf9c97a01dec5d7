-- Distinct readings with first arrival time and copy count.
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT site, station, ts, pollutant, value, min(received_at) AS received_at, count(*)::BIGINT AS n_copies
FROM pollutant_readings GROUP BY site, station, ts, pollutant, value
