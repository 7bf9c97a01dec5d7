"""The next-day forecast record: PM2.5 band, integer AQI band, category, colour, warning."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from aerocast.functions import aqi

FORECAST_COLUMNS = [
    "site", "prediction_date", "last_data_date", "feature_date",
    "predicted_pm25", "pm25_low", "pm25_high",
    "predicted_aqi", "aqi_low", "aqi_high",
    "category", "color", "transition_message",
]


def interval_columns(log_prediction: str = "log_prediction", mae: str = "mae"):
    """p = exp(log prediction) - 1 with a band of +/- MAE (floored at 0).

    PM2.5 values are rounded half-even to two decimals and AQI values are
    those rounded half-even to whole numbers.  Without a
    prediction or an MAE the band is NULL.
    """
    p = F.expm1(F.col(log_prediction))
    has_mae = F.col(mae).isNotNull() & p.isNotNull()
    predicted = aqi.round2_half_even(p)
    low = F.when(has_mae, aqi.round2_half_even(F.greatest(p - F.col(mae), F.lit(0.0))))
    high = F.when(has_mae, aqi.round2_half_even(p + F.col(mae)))
    return [
        predicted.alias("predicted_pm25"),
        low.alias("pm25_low"),
        high.alias("pm25_high"),
        aqi.round_half_even_int(predicted).alias("predicted_aqi"),
        aqi.round_half_even_int(low).alias("aqi_low"),
        aqi.round_half_even_int(high).alias("aqi_high"),
    ]


def prediction_interval(latest: DataFrame, mae: DataFrame) -> DataFrame:
    """Per site with a prediction and an MAE: the six band columns."""
    joined = latest.join(mae, "site", "inner")
    return joined.select("site", *interval_columns())


def forecast_record(latest: DataFrame, mae: DataFrame) -> DataFrame:
    """One forecast row per site of ``latest``.

    ``latest`` has site, last_date, feature_date and log_prediction;
    ``mae`` has site and mae.  The forecast is for the day after the last
    stored day, even when the features come from an older row.
    """
    return record_columns(latest.join(mae, "site", "left"))


def record_columns(rows: DataFrame) -> DataFrame:
    """The forecast columns from site, last_date, feature_date, log_prediction and mae."""
    banded = rows.select("site", "last_date", "feature_date", *interval_columns())
    return banded.select(
        "site",
        F.date_add("last_date", 1).alias("prediction_date"),
        F.col("last_date").alias("last_data_date"),
        "feature_date",
        "predicted_pm25", "pm25_low", "pm25_high",
        "predicted_aqi", "aqi_low", "aqi_high",
        aqi.category("predicted_aqi").alias("category"),
        aqi.color("predicted_aqi").alias("color"),
        aqi.transition_message("predicted_aqi").alias("transition_message"),
    )
