-- Boundary features whose country and state names equal the site's.
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT s.site, b.feature_id
FROM sites s JOIN boundaries b ON s.ADM0_NAME = b.ADM0_NAME AND s.ADM1_NAME = b.ADM1_NAME
