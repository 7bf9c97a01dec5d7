"""Column names and declared schemas of the daily series and its derivatives."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["site", "date"]

WEATHER = [
    "temp_2m_K",
    "dewpoint_K",
    "precipitation_m",
    "solar_radiation_Jm2",
    "surface_pressure_Pa",
    "wind_speed_10m",
]

# The eight stored measurements of a daily row, in file order.
MEASUREMENTS = ["pm25", "AOD_055"] + WEATHER

# The model's 25 features, in the order the forecaster is trained on.
FEATURES = WEATHER + [
    "AOD_055", "aod_lag1", "aod_lag2",
    "pm25_lag1", "pm25_lag2", "pm25_lag3", "pm25_lag4", "pm25_lag5", "pm25_lag6", "pm25_lag7",
    "pm25_roll3", "pm25_roll7", "pm25_trend",
    "month", "day_of_year", "day_of_week", "is_winter", "is_monsoon", "is_post_monsoon",
]
INT_FEATURES = ["month", "day_of_year", "day_of_week", "is_winter", "is_monsoon", "is_post_monsoon"]

# The exported file as it lands: date is free text.
DAILY_RAW = T.StructType(
    [T.StructField("site", T.StringType()), T.StructField("date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASUREMENTS]
)

# One typed row per (site, date).
DAILY = T.StructType(
    [T.StructField("site", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASUREMENTS]
)

DAILY_UPDATES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("site", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MEASUREMENTS]
)

# Header of the exported CSV; the forecasting scripts read PM2.5 under this name.
CSV_HEADER = ["site", "date", "PM2.5"] + MEASUREMENTS[1:]
