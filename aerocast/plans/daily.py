"""Jobs over the daily series itself: reading, checking, AQI history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.functions import aqi
from aerocast.plans.common import DEFAULT_AS_OF, as_date, load_daily, raw_daily
from aerocast.sources import daily as daily_source


def read_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per site and day: dates parsed, NaN as NULL, repeats collapsed."""
    return load_daily(spark, data_dir)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported line with its date text and the parsed calendar date."""
    return daily_source.normalize_dates(raw_daily(spark, data_dir))


def validate_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site quality report of the exported series."""
    return daily_source.quality_report(raw_daily(spark, data_dir))


def filter_date_range(spark: SparkSession, data_dir: str, start="2024-12-25", end="2025-01-01") -> DataFrame:
    """Daily rows with start <= date < end (empty when start >= end)."""
    daily = load_daily(spark, data_dir)
    return daily.where((F.col("date") >= F.lit(as_date(start))) & (F.col("date") < F.lit(as_date(end))))


def _with_aqi(spark, data_dir) -> DataFrame:
    daily = load_daily(spark, data_dir)
    a = aqi.pm25_to_aqi("pm25")
    return daily.select("site", "date", a.alias("aqi"), aqi.aqi_int(a).alias("aqi_int"))


def pm25_to_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI value of each daily PM2.5: rounded half-even to two decimals."""
    return _with_aqi(spark, data_dir).select("site", "date", "aqi")


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band name of each day's integer AQI; Unknown without a value."""
    return _with_aqi(spark, data_dir).select("site", "date", "aqi_int", aqi.category("aqi_int").alias("category"))


def aqi_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display colour of each day's AQI band."""
    return _with_aqi(spark, data_dir).select("site", "date", aqi.color("aqi_int").alias("color"))


def aqi_transition(spark: SparkSession, data_dir: str, margin: int = aqi.TRANSITION_MARGIN) -> DataFrame:
    """Band-edge warning of each day's integer AQI."""
    return _with_aqi(spark, data_dir).select(
        "site", "date", aqi.transition_message("aqi_int", margin).alias("message")
    )


def daily_aqi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed AQI, band, colour and warning of every stored day, for dashboards."""
    return _with_aqi(spark, data_dir).select(
        "site", "date", "aqi", "aqi_int",
        aqi.category("aqi_int").alias("category"),
        aqi.color("aqi_int").alias("color"),
        aqi.transition_message("aqi_int").alias("message"),
    )


def series_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per site: last stored day, the day a forecast is for, and whether yesterday is missing."""
    y = as_date(as_of) - dt.timedelta(days=1)
    daily = load_daily(spark, data_dir)
    agg = daily.groupBy("site").agg(
        F.max("date").alias("last_date"),
        F.max((F.col("date") == F.lit(y)).cast("int")).alias("_has_y"),
    )
    return agg.select(
        "site", "last_date", F.date_add("last_date", 1).alias("forecast_date"),
        (F.col("_has_y") == 0).alias("yesterday_missing"),
    )



def aqi_band_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, calendar year and AQI band: the number of stored days in that band."""
    rows = _with_aqi(spark, data_dir).select(
        "site", F.year("date").alias("year"), aqi.category("aqi_int").alias("category"))
    return rows.groupBy("site", "year", "category").agg(F.count(F.lit(1)).alias("n_days"))
