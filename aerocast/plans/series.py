"""Jobs that fill, merge and repair the daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerocast.operators import gaps, merge
from aerocast.plans.common import DEFAULT_AS_OF, as_date, load_daily
from aerocast.plans.feeds import point_weather, station_mean
from aerocast.plans.raster import zonal_aod_mean, zonal_weather_mean
from aerocast.schemas import DAILY_UPDATES
from aerocast.sources.tables import read_table

WINDOW_DAYS = 7  # the refresh window: the seven days before the run day


def window_bounds(as_of) -> tuple[dt.date, dt.date]:
    """First and last day of the seven-day window before ``as_of``."""
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=WINDOW_DAYS), as_of - dt.timedelta(days=1)


def _updates(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "daily_updates", DAILY_UPDATES)


def _sites(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's rows numbered from zero in date order."""
    return gaps.order_series(load_daily(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str, start="2024-12-25", end="2024-12-31") -> DataFrame:
    """One row per site and day from start to end inclusive."""
    return gaps.date_spine(_sites(spark, data_dir), start, end)


def date_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of missing days inside each site's series."""
    return gaps.date_gaps(load_daily(spark, data_dir))


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 of each of the seven previous calendar days (NULL when that day has no row)."""
    return gaps.calendar_lags(load_daily(spark, data_dir))


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aerosol NULLs filled linearly by row position within each site."""
    return gaps.interpolate(load_daily(spark, data_dir)).select("site", "date", "AOD_055")


def recent_aod_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: mean of the last three stored non-null aerosol values."""
    return gaps.recent_mean(load_daily(spark, data_dir))


def fill_from_latest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, mode: str = "forward") -> DataFrame:
    """Aerosol of each window day: satellite, else stored, else carried forward (or tail mode)."""
    start, end = window_bounds(as_of)
    stored = gaps.interpolate(load_daily(spark, data_dir)).select("site", "date", "AOD_055")
    satellite = zonal_aod_mean(spark, data_dir, start, as_date(as_of))
    spine = gaps.date_spine(_sites(spark, data_dir), start, end)
    return gaps.fill_from_latest(stored, satellite, spine, start, mode)


def upsert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series with all landed update batches merged in (newest batch wins per column)."""
    return merge.upsert(load_daily(spark, data_dir), merge.latest_supplied(_updates(spark, data_dir)))


def patch_pm25(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's PM2.5 replaced by the station mean where that mean is usable."""
    y = as_date(as_of) - dt.timedelta(days=1)
    return merge.patch_pm25(load_daily(spark, data_dir), station_mean(spark, data_dir), y)


def repair_last_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's incomplete last row replaced by its freshest landed row."""
    return merge.repair_last_row(load_daily(spark, data_dir), merge.fresh_rows(_updates(spark, data_dir)))


def append_new_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's landed row appended where it is newer than the site's last stored day."""
    y = as_date(as_of) - dt.timedelta(days=1)
    return merge.append_day(load_daily(spark, data_dir), merge.fresh_rows(_updates(spark, data_dir)), y)


def weather_fallback(spark: SparkSession, data_dir: str, wind_factor: float = 1.0) -> DataFrame:
    """Whole weather record per site and day: grid if any, else a complete point record."""
    return merge.weather_fallback(zonal_weather_mean(spark, data_dir), point_weather(spark, data_dir, wind_factor))


def assembled_rows(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """One row per site and day from ``start`` to ``end`` inclusive, from the feeds alone; only those days are read."""
    stop = end + dt.timedelta(days=1)
    weather = merge.weather_fallback(
        zonal_weather_mean(spark, data_dir, start, stop), point_weather(spark, data_dir, 1.0, start, end)
    )
    return merge.assemble(gaps.date_spine(_sites(spark, data_dir), start, end), zonal_aod_mean(spark, data_dir, start, stop),
                          weather, station_mean(spark, data_dir, start, end))


def assemble_daily_rows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Aerosol, weather and PM2.5 of each window day on one row per site."""
    return assembled_rows(spark, data_dir, *window_bounds(as_of))


def backfill_rows(spark: SparkSession, data_dir: str, start="2024-12-20", wind_factor: float = 0.1) -> DataFrame:
    """Stored days from ``start`` on with their weather replaced by usable point records."""
    return merge.backfill_weather(load_daily(spark, data_dir), point_weather(spark, data_dir, wind_factor), start)

