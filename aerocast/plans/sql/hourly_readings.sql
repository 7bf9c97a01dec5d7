-- Positioned entries of each valid latest station payload's hourly array.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH latest AS (
  SELECT site, station, date, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY site, station, date ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM station_payloads) WHERE rn = 1
),
arrs AS (
  SELECT site, station, date, json_extract((CASE WHEN json_valid(payload) THEN payload END), '$.data.forecast.hourly.pm25') AS arr
  FROM latest
  WHERE json_valid(payload) AND json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.status') = 'ok'
    AND json_type((CASE WHEN json_valid(payload) THEN payload END), '$.data.forecast.hourly.pm25') = 'ARRAY'
    AND json_array_length((CASE WHEN json_valid(payload) THEN payload END), '$.data.forecast.hourly.pm25') > 0
),
hourly AS (
  SELECT site, station, date, i::INTEGER AS pos, CAST(json_array_length(arr) AS BIGINT) AS n,
         CASE WHEN json_type(arr, '$[' || i || '].v') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
              THEN CAST(json_extract_string(arr, '$[' || i || '].v') AS DOUBLE) END AS v
  FROM arrs, range(CAST(json_array_length(arr) AS BIGINT)) AS t(i)
)
SELECT site, station, date, pos, v FROM hourly
