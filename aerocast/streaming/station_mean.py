"""Per-site daily station mean maintained as station payloads land.

Each micro-batch reduces its payloads to one candidate per (site, station,
day) and merges it into the kept readings of its months, where the latest
fetch wins whatever order payloads arrive in.  Bad payloads are written to the
quarantine folder of the batch and never stop the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from aerocast.operators.readings import station_mean
from aerocast.sources import feeds
from aerocast.sources.parts import PartedTable, parts_of
from aerocast.streaming.common import landed_stream, run_available, state_root, update_key

PAYLOADS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
KEPT = "site string, station string, date date, fetched_at timestamp, pm25 double"


def candidates(payloads: DataFrame) -> DataFrame:
    """Latest fetch per (site, station, day) with its value (largest value on equal fetch times)."""
    rows = feeds.parsed(payloads).select(*feeds.STATION_KEY, "fetched_at", feeds.current_pm25().alias("pm25"))
    best = rows.groupBy(*feeds.STATION_KEY).agg(F.max(F.struct("fetched_at", "pm25")).alias("r"))
    return best.select(*feeds.STATION_KEY, F.col("r.fetched_at").alias("fetched_at"), F.col("r.pm25").alias("pm25"))


def merge_kept(kept: DataFrame, new: DataFrame) -> DataFrame:
    both = kept.unionByName(new)
    best = both.groupBy(*feeds.STATION_KEY).agg(F.max(F.struct("fetched_at", "pm25")).alias("r"))
    return best.select(*feeds.STATION_KEY, F.col("r.fetched_at").alias("fetched_at"), F.col("r.pm25").alias("pm25"))


def run_station_mean(spark: SparkSession, payloads: DataFrame, state: str) -> DataFrame:
    kept = PartedTable(spark, os.path.join(state, "kept"), KEPT)
    month = F.date_format("date", "yyyy-MM")

    def apply(batch: DataFrame, batch_id: int) -> None:
        key = update_key(batch_id)
        if any(u["update"] == key for u in kept.updates()):
            return
        root = kept.new_folder(key)
        feeds.station_quarantine(batch).write.mode("errorifexists").parquet(os.path.join(root, "quarantine"))
        new, folder = candidates(batch), os.path.join(root, "kept")
        kept.finish(key, folder, kept.write(merge_kept(kept.read(parts_of(batch, month)), new), month, folder))

    run_available(payloads, state, apply)
    return station_mean(kept.read())


def stream_station_mean(spark: SparkSession, data_dir: str, state: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Per-site daily station mean from the landed ``station_payloads`` files, as a stream.

    Running it again takes in only files that have landed since.
    """
    payloads = landed_stream(spark, data_dir, "station_payloads", PAYLOADS, files_per_batch)
    return run_station_mean(spark, payloads, state or state_root(spark, "stream_station_mean", data_dir))
