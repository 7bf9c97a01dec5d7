"""Inputs shared by the jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aerocast.schemas import DAILY_RAW
from aerocast.sources.daily import daily_table, read_daily_csv
from aerocast.sources.tables import read_table

# Run day of the landed data: feeds cover the 14 days before it.
DEFAULT_AS_OF = "2025-01-01"


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def raw_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported daily series exactly as landed, with its declared schema.

    A folder without the Parquet table may hold the series as CSV: one file or a
    folder of files named ``daily_history.csv``.
    """
    try:
        return read_table(spark, data_dir, "daily_history", DAILY_RAW)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_daily_csv(spark, os.path.join(data_dir, "daily_history.csv"))


def load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per (site, date) of the exported daily series."""
    return daily_table(raw_daily(spark, data_dir))
