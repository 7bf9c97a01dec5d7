"""Jobs that derive the forecaster's features from the daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.operators import features as feat
from aerocast.plans.common import load_daily


def featured_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rows with all 25 features and the next-day target."""
    return feat.with_features(load_daily(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 of the seven previous rows and aerosol of the two previous rows."""
    daily = load_daily(spark, data_dir)
    return daily.select("site", "date", *feat.lag_columns())


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """3- and 7-row mean PM2.5 ending at each row, only over complete frames."""
    daily = load_daily(spark, data_dir)
    return daily.select("site", "date", *feat.rolling_columns())


def lag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 lag 1 minus lag 3."""
    daily = load_daily(spark, data_dir)
    return daily.select("site", "date", feat.trend_column())


def next_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + next row's PM2.5), the training target."""
    daily = load_daily(spark, data_dir)
    return daily.select("site", "date", feat.target_column())


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, day of year and weekday (Monday = 0)."""
    daily = load_daily(spark, data_dir)
    return daily.select("site", "date", *feat.calendar_columns())


def season_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winter, monsoon and post-monsoon 0/1 flags."""
    daily = load_daily(spark, data_dir)
    return daily.select("site", "date", *feat.season_columns())


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 features in training order and the target, complete rows only."""
    return feat.training_table(featured_daily(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the rows whose 25 features are all present."""
    return feat.complete_rows(featured_daily(spark, data_dir)).select("site", "date")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row tagged train (first 80% of the site's rows) or test."""
    return feat.with_split(training_table(spark, data_dir)).select("site", "date", "split")


def latest_complete_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: newest day with all features present, and the newest stored day."""
    return feat.latest_complete(featured_daily(spark, data_dir))

