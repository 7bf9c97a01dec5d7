-- Per site and day: mean station PM2.5, zero counted as missing.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH sr AS (
  SELECT site, station, date, max(pm25) AS pm25 FROM (
    SELECT *, max(fetched_at) OVER (PARTITION BY site, station, date) AS latest
    FROM (SELECT site, station, date, fetched_at, CASE WHEN json_valid(payload) AND json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.status') = 'ok'
                AND json_type((CASE WHEN json_valid(payload) THEN payload END), '$.data.iaqi.pm25.v') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
           THEN CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.data.iaqi.pm25.v') AS DOUBLE) END AS pm25 FROM station_payloads))
  WHERE fetched_at = latest
  GROUP BY site, station, date
),
sm AS (
  SELECT site, date, avg(CASE WHEN pm25 <> 0 THEN pm25 END) AS pm25,
         count(CASE WHEN pm25 <> 0 THEN pm25 END)::BIGINT AS n_stations
  FROM sr GROUP BY site, date
)
SELECT * FROM sm
