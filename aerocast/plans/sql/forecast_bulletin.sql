-- Short and long forecast texts per site from the stand-in forecast record.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH lines AS (
  SELECT site,
    COALESCE(
      try_strptime(trim(date), '%Y-%m-%d'),
      try_strptime(trim(date), '%Y-%m-%d %H:%M:%S'),
      try_strptime(trim(date), '%m/%d/%Y'),
      try_strptime(trim(date), '%d/%m/%Y'))::DATE AS date,
    CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
    CASE WHEN isnan(AOD_055) THEN NULL ELSE AOD_055 END AS AOD_055,
    CASE WHEN isnan(temp_2m_K) THEN NULL ELSE temp_2m_K END AS temp_2m_K,
    CASE WHEN isnan(dewpoint_K) THEN NULL ELSE dewpoint_K END AS dewpoint_K,
    CASE WHEN isnan(precipitation_m) THEN NULL ELSE precipitation_m END AS precipitation_m,
    CASE WHEN isnan(solar_radiation_Jm2) THEN NULL ELSE solar_radiation_Jm2 END AS solar_radiation_Jm2,
    CASE WHEN isnan(surface_pressure_Pa) THEN NULL ELSE surface_pressure_Pa END AS surface_pressure_Pa,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m
  FROM daily_history
),
daily AS (
  SELECT site, date, max(pm25) AS pm25, max(AOD_055) AS AOD_055, max(temp_2m_K) AS temp_2m_K, max(dewpoint_K) AS dewpoint_K, max(precipitation_m) AS precipitation_m, max(solar_radiation_Jm2) AS solar_radiation_Jm2, max(surface_pressure_Pa) AS surface_pressure_Pa, max(wind_speed_10m) AS wind_speed_10m
  FROM lines WHERE date IS NOT NULL GROUP BY site, date
),
feat AS (
  SELECT *,
    lag(pm25, 1) OVER (PARTITION BY site ORDER BY date) AS pm25_lag1,
    lag(pm25, 2) OVER (PARTITION BY site ORDER BY date) AS pm25_lag2,
    lag(pm25, 3) OVER (PARTITION BY site ORDER BY date) AS pm25_lag3,
    lag(pm25, 4) OVER (PARTITION BY site ORDER BY date) AS pm25_lag4,
    lag(pm25, 5) OVER (PARTITION BY site ORDER BY date) AS pm25_lag5,
    lag(pm25, 6) OVER (PARTITION BY site ORDER BY date) AS pm25_lag6,
    lag(pm25, 7) OVER (PARTITION BY site ORDER BY date) AS pm25_lag7,
    lag(AOD_055, 1) OVER (PARTITION BY site ORDER BY date) AS aod_lag1,
    lag(AOD_055, 2) OVER (PARTITION BY site ORDER BY date) AS aod_lag2,
    CASE WHEN count(pm25) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(pm25) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS pm25_roll3,
    CASE WHEN count(pm25) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(pm25) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS pm25_roll7,
    lag(pm25, 1) OVER (PARTITION BY site ORDER BY date) - lag(pm25, 3) OVER (PARTITION BY site ORDER BY date) AS pm25_trend,
    CASE WHEN lead(pm25, 1) OVER (PARTITION BY site ORDER BY date) > -1 THEN ln(1 + lead(pm25, 1) OVER (PARTITION BY site ORDER BY date)) END AS target,
    month(date)::INTEGER AS month, dayofyear(date)::INTEGER AS day_of_year, (isodow(date) - 1)::INTEGER AS day_of_week,
    CASE WHEN month(date) IN (11, 12, 1, 2) THEN 1 ELSE 0 END AS is_winter,
    CASE WHEN month(date) IN (7, 8, 9) THEN 1 ELSE 0 END AS is_monsoon,
    CASE WHEN month(date) IN (10, 11) THEN 1 ELSE 0 END AS is_post_monsoon
  FROM daily
),
train AS (
  SELECT site, date, temp_2m_K, dewpoint_K, precipitation_m, solar_radiation_Jm2, surface_pressure_Pa, wind_speed_10m, AOD_055, aod_lag1, aod_lag2, pm25_lag1, pm25_lag2, pm25_lag3, pm25_lag4, pm25_lag5, pm25_lag6, pm25_lag7, pm25_roll3, pm25_roll7, pm25_trend, month, day_of_year, day_of_week, is_winter, is_monsoon, is_post_monsoon, target FROM feat
  WHERE temp_2m_K IS NOT NULL AND dewpoint_K IS NOT NULL AND precipitation_m IS NOT NULL AND solar_radiation_Jm2 IS NOT NULL AND surface_pressure_Pa IS NOT NULL AND wind_speed_10m IS NOT NULL AND AOD_055 IS NOT NULL AND aod_lag1 IS NOT NULL AND aod_lag2 IS NOT NULL AND pm25_lag1 IS NOT NULL AND pm25_lag2 IS NOT NULL AND pm25_lag3 IS NOT NULL AND pm25_lag4 IS NOT NULL AND pm25_lag5 IS NOT NULL AND pm25_lag6 IS NOT NULL AND pm25_lag7 IS NOT NULL AND pm25_roll3 IS NOT NULL AND pm25_roll7 IS NOT NULL AND pm25_trend IS NOT NULL AND month IS NOT NULL AND day_of_year IS NOT NULL AND day_of_week IS NOT NULL AND is_winter IS NOT NULL AND is_monsoon IS NOT NULL AND is_post_monsoon IS NOT NULL AND target IS NOT NULL AND pm25 IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY site ORDER BY date) <= (4 * count(*) OVER (PARTITION BY site)) // 5
                 THEN 'train' ELSE 'test' END AS split
  FROM train
),
errs AS (
  SELECT site, exp(target) - 1 AS a, (exp(ln(1 + pm25_roll3)) - 1) - (exp(target) - 1) AS e
  FROM split WHERE split = 'test'
),
metrics AS (
  SELECT site, count(*)::BIGINT AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
         CASE WHEN var_pop(a) <> 0 THEN 1 - avg(e * e) / var_pop(a) END AS r2
  FROM errs GROUP BY site
),
latest AS (
  SELECT site,
         max(date) FILTER (WHERE temp_2m_K IS NOT NULL AND dewpoint_K IS NOT NULL AND precipitation_m IS NOT NULL AND solar_radiation_Jm2 IS NOT NULL AND surface_pressure_Pa IS NOT NULL AND wind_speed_10m IS NOT NULL AND AOD_055 IS NOT NULL AND aod_lag1 IS NOT NULL AND aod_lag2 IS NOT NULL AND pm25_lag1 IS NOT NULL AND pm25_lag2 IS NOT NULL AND pm25_lag3 IS NOT NULL AND pm25_lag4 IS NOT NULL AND pm25_lag5 IS NOT NULL AND pm25_lag6 IS NOT NULL AND pm25_lag7 IS NOT NULL AND pm25_roll3 IS NOT NULL AND pm25_roll7 IS NOT NULL AND pm25_trend IS NOT NULL AND month IS NOT NULL AND day_of_year IS NOT NULL AND day_of_week IS NOT NULL AND is_winter IS NOT NULL AND is_monsoon IS NOT NULL AND is_post_monsoon IS NOT NULL) AS feature_date,
         max(date) AS last_date,
         arg_max(pm25_roll3, date) FILTER (WHERE temp_2m_K IS NOT NULL AND dewpoint_K IS NOT NULL AND precipitation_m IS NOT NULL AND solar_radiation_Jm2 IS NOT NULL AND surface_pressure_Pa IS NOT NULL AND wind_speed_10m IS NOT NULL AND AOD_055 IS NOT NULL AND aod_lag1 IS NOT NULL AND aod_lag2 IS NOT NULL AND pm25_lag1 IS NOT NULL AND pm25_lag2 IS NOT NULL AND pm25_lag3 IS NOT NULL AND pm25_lag4 IS NOT NULL AND pm25_lag5 IS NOT NULL AND pm25_lag6 IS NOT NULL AND pm25_lag7 IS NOT NULL AND pm25_roll3 IS NOT NULL AND pm25_roll7 IS NOT NULL AND pm25_trend IS NOT NULL AND month IS NOT NULL AND day_of_year IS NOT NULL AND day_of_week IS NOT NULL AND is_winter IS NOT NULL AND is_monsoon IS NOT NULL AND is_post_monsoon IS NOT NULL) AS roll3
  FROM feat GROUP BY site
),
pred AS (
  SELECT l.site, l.last_date, l.feature_date, exp(ln(1 + l.roll3)) - 1 AS p, m.mae
  FROM latest l LEFT JOIN metrics m USING (site) WHERE l.feature_date IS NOT NULL
),
band AS (
  SELECT *, round_even((p) * 100, 0) / 100 AS predicted_pm25,
         CASE WHEN mae IS NOT NULL THEN round_even((greatest(p - mae, 0)) * 100, 0) / 100 END AS pm25_low,
         CASE WHEN mae IS NOT NULL THEN round_even((p + mae) * 100, 0) / 100 END AS pm25_high
  FROM pred
),
rec AS (
  SELECT *, round_even(predicted_pm25, 0)::INTEGER AS predicted_aqi, round_even(pm25_low, 0)::INTEGER AS aqi_low, round_even(pm25_high, 0)::INTEGER AS aqi_high FROM band
)
SELECT site,
  'Today''s predicted AQI is ' || CAST(predicted_aqi AS VARCHAR) || ' (' || CASE WHEN predicted_aqi IS NULL THEN 'Unknown' WHEN predicted_aqi <= 50 THEN 'Good' WHEN predicted_aqi <= 100 THEN 'Satisfactory'
       WHEN predicted_aqi <= 200 THEN 'Moderate' WHEN predicted_aqi <= 300 THEN 'Poor' WHEN predicted_aqi <= 400 THEN 'Very Poor' ELSE 'Severe' END || '). PM2.5 prediction: '
    || CAST(predicted_pm25 AS VARCHAR) || ' µg/m³.' AS short_text,
  CASE WHEN aqi_low IS NOT NULL THEN
    chr(10) || 'Today''s AQI Prediction:' || chr(10) || chr(10)
    || 'Date: ' || strftime(last_date + INTERVAL 1 DAY, '%Y-%m-%d') || chr(10) || chr(10)
    || 'Predicted AQI: ' || CAST(predicted_aqi AS VARCHAR) || chr(10)
    || 'Category: ' || CASE WHEN predicted_aqi IS NULL THEN 'Unknown' WHEN predicted_aqi <= 50 THEN 'Good' WHEN predicted_aqi <= 100 THEN 'Satisfactory'
       WHEN predicted_aqi <= 200 THEN 'Moderate' WHEN predicted_aqi <= 300 THEN 'Poor' WHEN predicted_aqi <= 400 THEN 'Very Poor' ELSE 'Severe' END || chr(10) || chr(10)
    || 'PM2.5 Prediction: ' || CAST(predicted_pm25 AS VARCHAR) || ' µg/m³' || chr(10) || chr(10)
    || 'AQI Range: ' || CAST(aqi_low AS VARCHAR) || ' - ' || CAST(aqi_high AS VARCHAR) || chr(10) || chr(10)
    || 'If the user asks for explanation or advice, analyze this data and provide insights.' || chr(10)
  END AS long_text
FROM rec
