-- Aerosol pixel rows from 2024-12-25 (inclusive) to 2025-01-01 (exclusive).
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT ts, x, y, lon, lat, Optical_Depth_055 FROM aerosol_pixels
WHERE ts >= TIMESTAMPTZ '2024-12-25 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
