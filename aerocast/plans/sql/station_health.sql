-- Per station: fetches, credited days, usable/zero/missing days and bad payloads.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH rows AS (
  SELECT site, station, date, fetched_at, CASE WHEN json_valid(payload) AND json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.status') = 'ok'
                AND json_type((CASE WHEN json_valid(payload) THEN payload END), '$.data.iaqi.pm25.v') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
           THEN CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.data.iaqi.pm25.v') AS DOUBLE) END AS pm25,
         (NOT json_valid(payload) OR coalesce(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.status'), '') <> 'ok') AS bad
  FROM station_payloads
),
per_day AS (
  SELECT site, station, date, max(pm25) FILTER (WHERE fetched_at = latest) AS pm25,
         count(*) AS n_fetches, count(*) FILTER (WHERE bad) AS n_bad
  FROM (SELECT *, max(fetched_at) OVER (PARTITION BY site, station, date) AS latest FROM rows)
  GROUP BY site, station, date
)
SELECT site, station, sum(n_fetches)::BIGINT AS n_fetches, count(*)::BIGINT AS n_days,
  count(*) FILTER (WHERE pm25 <> 0)::BIGINT AS n_usable_days, count(*) FILTER (WHERE pm25 = 0)::BIGINT AS n_zero_days,
  count(*) FILTER (WHERE pm25 IS NULL)::BIGINT AS n_missing_days, sum(n_bad)::BIGINT AS n_bad_payloads,
  min(date) AS first_date, max(date) AS last_date
FROM per_day GROUP BY site, station
