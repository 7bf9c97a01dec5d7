"""Streaming daily PM2.5 mean per site, revisable for seven days after each day.

A reading counts only when it was received before its day's horizon (end of
day + 7 days), which is decided from the reading itself.  Distinct readings are
kept in a table split by day.  A micro-batch merges its readings into the days
it touches and writes those days' means anew; all other days stay as they are.
So files may land in any order and at any time, re-sent readings count once,
and the stream itself holds no state: once a day's horizon has passed, nothing
reads or writes it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from aerocast.operators.readings import day_of, distinct_pm25, mean_of_distinct
from aerocast.sources.parts import PartedTable, parts_of
from aerocast.streaming.common import landed_stream, run_available, state_root, update_key

READINGS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])
KEPT = "site string, date date, station string, ts timestamp, value double"
MEANS = "site string, date date, pm25 double, n_readings long"


def run_daily_mean(spark: SparkSession, readings: DataFrame, state: str) -> DataFrame:
    """Merge all landed readings into the table below ``state``; return the daily means."""
    table = PartedTable(spark, os.path.join(state, "readings"), KEPT)
    day = F.col("date").cast("string")

    def merge(batch: DataFrame, batch_id: int) -> None:
        key = update_key(batch_id)
        if any(u["update"] == key for u in table.updates()):
            return
        new = distinct_pm25(batch.where(day_of().isNotNull()), within_horizon=True)
        merged = table.read(parts_of(new, day)).unionByName(new).distinct()
        root = table.new_folder(key)
        folder = os.path.join(root, "readings")
        days = table.write(merged, day, folder)
        means = mean_of_distinct(spark.read.schema(table.schema).parquet(folder)).withColumn("folder", F.lit(folder))
        means.write.mode("errorifexists").parquet(os.path.join(root, "means"))
        table.finish(key, folder, days)

    run_available(readings, state, merge)
    return current_means(spark, table)


def current_means(spark: SparkSession, table: PartedTable) -> DataFrame:
    """The means of each day from the update that wrote it last.

    Only updates that still supply a day are read.  The list of days joined to
    them is bounded by the calendar.
    """
    current = table.current()
    if not current:
        return spark.createDataFrame([], MEANS)
    folders = {os.path.join(os.path.dirname(f), "means") for f in current.values()}
    means = spark.read.schema(f"{MEANS}, folder string").parquet(*sorted(folders))
    latest = spark.createDataFrame(list(current.items()), "day string, folder string")
    latest = F.broadcast(latest.select(F.to_date("day").alias("date"), "folder"))
    return means.join(latest, ["date", "folder"], "left_semi").select("site", "date", "pm25", "n_readings")


def stream_daily_mean(spark: SparkSession, data_dir: str, state: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Daily PM2.5 per site from the landed ``pollutant_readings`` files, as a stream.

    Running it again takes in only files that have landed since.
    """
    readings = landed_stream(spark, data_dir, "pollutant_readings", READINGS, files_per_batch)
    return run_daily_mean(spark, readings, state or state_root(spark, "stream_daily_mean", data_dir))
