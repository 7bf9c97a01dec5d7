-- Each exported line's date text parsed with the accepted formats.
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT site, date AS date_text, COALESCE(
      try_strptime(trim(date), '%Y-%m-%d'),
      try_strptime(trim(date), '%Y-%m-%d %H:%M:%S'),
      try_strptime(trim(date), '%m/%d/%Y'),
      try_strptime(trim(date), '%d/%m/%Y'))::DATE AS date
FROM daily_history
