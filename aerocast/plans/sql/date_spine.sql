-- Every site with every day from 2024-12-25 to 2024-12-31.
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT site, CAST(d AS DATE) AS date
FROM sites, range(DATE '2024-12-25', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d)
