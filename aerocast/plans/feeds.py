"""Jobs over landed feed payloads: station values, hourly arrays, point weather."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.functions.units import converted_weather
from aerocast.operators import readings as rd
from aerocast.plans.common import as_date
from aerocast.session import new_run_dir
from aerocast.sources import feeds
from aerocast.sources.tables import read_table


def _stations(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "station_payloads")


def _weather(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "weather_payloads")


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current PM2.5 of each station and credited day; bad payloads give NULL."""
    return feeds.station_readings(_stations(spark, data_dir))


def hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned entries of each valid station payload's hourly PM2.5 array."""
    return feeds.hourly_readings(_stations(spark, data_dir))


def hourly_tail_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station payload: mean of the last 24 hourly entries with a value."""
    return feeds.hourly_tail_mean(_stations(spark, data_dir))


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six daily point-weather values per site and day, in feed units."""
    return feeds.weather_readings(_weather(spark, data_dir))


def convert_weather_units(spark: SparkSession, data_dir: str, wind_factor: float = 1.0) -> DataFrame:
    """Point-weather records in the series' stored units."""
    return point_weather(spark, data_dir, wind_factor)


def in_days(rows: DataFrame, start, end) -> DataFrame:
    """Rows dated ``start`` to ``end`` inclusive; all rows without a range."""
    return rows if start is None else rows.where(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def point_weather(spark: SparkSession, data_dir: str, wind_factor: float = 1.0, start=None, end=None) -> DataFrame:
    payloads = in_days(_weather(spark, data_dir), start, end)
    return feeds.weather_readings(payloads).select("site", "date", *converted_weather(wind_factor))


def station_mean(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per site and credited day: mean PM2.5 over stations, zero counted as missing."""
    return rd.station_mean(feeds.station_readings(in_days(_stations(spark, data_dir), start, end)))


def quarantine_payloads(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Set aside every landed payload that yields no usable value, with the reason.

    The rows are written to their own Parquet table (a new folder below the
    shared folder unless ``output`` is given) and returned as read back.
    """
    bad = feeds.quarantine(_stations(spark, data_dir), _weather(spark, data_dir))
    path = output or os.path.join(new_run_dir(spark, "quarantine"), "payloads")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: how often its feed gives a usable value, a zero or nothing, to spot failing monitors."""
    return feeds.station_health(_stations(spark, data_dir))
