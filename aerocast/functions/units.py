"""Conversion of point-weather values from feed units to stored units."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Feed field -> (stored column, conversion); feed units are degC, mm, MJ/m2, hPa and km/h.
KELVIN_OFFSET = 273.15
FEED_FIELDS = [
    "temperature_2m_mean",
    "dewpoint_2m_mean",
    "precipitation_sum",
    "shortwave_radiation_sum",
    "surface_pressure_mean",
    "wind_speed_10m_mean",
]


def converted_weather(wind_factor: float = 1.0) -> list[Column]:
    """The six stored weather columns computed from the six feed fields."""
    return [
        (F.col("temperature_2m_mean") + KELVIN_OFFSET).alias("temp_2m_K"),
        (F.col("dewpoint_2m_mean") + KELVIN_OFFSET).alias("dewpoint_K"),
        (F.col("precipitation_sum") / 1000.0).alias("precipitation_m"),
        (F.col("shortwave_radiation_sum") * 1e6).alias("solar_radiation_Jm2"),
        (F.col("surface_pressure_mean") * 100.0).alias("surface_pressure_Pa"),
        (F.col("wind_speed_10m_mean") * float(wind_factor)).alias("wind_speed_10m"),
    ]
