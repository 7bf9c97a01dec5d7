-- Every landed payload row without a usable value, with its reason.
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT 'station' AS source, site, station, date, fetched_at,
  CASE WHEN NOT json_valid(payload) THEN 'malformed'
       WHEN coalesce(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.status'), '') <> 'ok' THEN 'error_status'
       WHEN coalesce(json_type((CASE WHEN json_valid(payload) THEN payload END), '$.data.iaqi.pm25.v'), '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN 'no_pm25'
       WHEN CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.data.iaqi.pm25.v') AS DOUBLE) = 0 THEN 'zero_pm25'
       WHEN coalesce(json_type((CASE WHEN json_valid(payload) THEN payload END), '$.data.forecast.hourly.pm25'), '') <> 'ARRAY'
            OR json_array_length((CASE WHEN json_valid(payload) THEN payload END), '$.data.forecast.hourly.pm25') = 0 THEN 'no_hourly' END AS reason
FROM station_payloads
WHERE reason IS NOT NULL
UNION ALL
SELECT 'weather' AS source, site, NULL AS station, date, fetched_at,
  CASE WHEN NOT json_valid(payload) THEN 'malformed'
       WHEN coalesce(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.error') = 'true', false)
            OR coalesce(json_type((CASE WHEN json_valid(payload) THEN payload END), '$.daily'), '') <> 'OBJECT' THEN 'error_status'
       WHEN TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.temperature_2m_mean[0]') AS DOUBLE) IS NULL OR TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.dewpoint_2m_mean[0]') AS DOUBLE) IS NULL OR TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.precipitation_sum[0]') AS DOUBLE) IS NULL OR TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.shortwave_radiation_sum[0]') AS DOUBLE) IS NULL OR TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.surface_pressure_mean[0]') AS DOUBLE) IS NULL OR TRY_CAST(json_extract_string((CASE WHEN json_valid(payload) THEN payload END), '$.daily.wind_speed_10m_mean[0]') AS DOUBLE) IS NULL THEN 'incomplete' END AS reason
FROM weather_payloads
WHERE reason IS NOT NULL
