"""Chat jobs: intents of the message log and the replies the site chat gives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.operators import chat
from aerocast.plans.forecast import forecast_with_baseline
from aerocast.plans.model import forecast_next_day
from aerocast.sources.tables import read_table


def _messages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent of each chat message by the keyword rules."""
    return chat.route_messages(_messages(spark, data_dir))


def forecast_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short and long text summaries of each site's stand-in forecast."""
    return chat.bulletins(forecast_with_baseline(spark, data_dir))


def chat_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to every chat message; forecast requests get the site's model bulletin."""
    bulletin = chat.bulletins(forecast_next_day(spark, data_dir))
    return chat.chat_replies(_messages(spark, data_dir), bulletin)
