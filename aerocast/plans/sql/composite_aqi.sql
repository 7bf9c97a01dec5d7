-- Per site and day: highest sub-index, its pollutant and band.
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT site, date, max(sub_index) AS aqi,
  arg_min(pollutant, (-sub_index, pollutant)) FILTER (WHERE sub_index IS NOT NULL) AS leading_pollutant,
  CASE WHEN max(sub_index) IS NULL THEN 'Unknown' WHEN max(sub_index) <= 50 THEN 'Good'
       WHEN max(sub_index) <= 100 THEN 'Satisfactory' WHEN max(sub_index) <= 200 THEN 'Moderate'
       WHEN max(sub_index) <= 300 THEN 'Poor' WHEN max(sub_index) <= 400 THEN 'Very Poor' ELSE 'Severe' END AS category
FROM subindex_reports GROUP BY site, date
