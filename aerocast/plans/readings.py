"""Jobs over raw sensor readings and daily sub-index reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.operators import readings as rd
from aerocast.sources.tables import read_table


def _readings(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "pollutant_readings")


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and re-sent readings collapsed, with first arrival and copy count."""
    return rd.distinct_readings(_readings(spark, data_dir))


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: readings landed, readings past the revision horizon, longest delay."""
    return rd.late_reading_audit(_readings(spark, data_dir))


def daily_station_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch daily PM2.5 mean per site from all raw readings, late ones included."""
    return rd.daily_pm25_mean(_readings(spark, data_dir), within_horizon=False)


def guideline_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean levels per site, pollutant and guideline period, flagged above the limit."""
    return rd.guideline_exceedance(rd.distinct_readings(_readings(spark, data_dir)))


def aqi_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: the AQI measured from raw readings, with each pollutant's sub-index."""
    return rd.aqi_from_means(guideline_exceedance(spark, data_dir))


def composite_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: the highest pollutant sub-index, its pollutant and band."""
    return rd.composite_aqi(read_table(spark, data_dir, "subindex_reports"))


def guideline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days above the 24-hour guideline per site and pollutant."""
    exceed = rd.guideline_exceedance(rd.distinct_readings(_readings(spark, data_dir)))
    return rd.guideline_streaks(exceed)


def late_reading_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: how much readings arriving after the revision horizon move the PM2.5 mean."""
    return rd.late_reading_impact(_readings(spark, data_dir))
