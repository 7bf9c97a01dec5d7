"""Streams over tables stored as folders of part files, and other rules for landed data."""

import datetime as dt

import pytest

from aerocast.functions import json
from aerocast.sources.daily import read_daily_csv
from aerocast.sources.snapshots import CSV_TEXT
from aerocast.streaming.daily_mean import READINGS, stream_daily_mean
from pyspark.sql import functions as F


def reading(site, day, hour=1, value=10.0, delay=5):
    ts = dt.datetime(2024, 12, day, hour)
    return site, f"{site}/x", ts, "pm25", value, ts + dt.timedelta(minutes=delay)


def test_stream_reads_folders_and_counts_sites_that_land_later(spark, scratch):
    table = f"{scratch}/pollutant_readings.parquet"
    for rows in ([reading("A", 30), reading("A", 30, 2, 20.0)], [reading("B", 1), reading("B", 1)]):
        spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(table)
    got = stream_daily_mean(spark, scratch, state=f"{scratch}/state", files_per_batch=1).collect()
    assert {(r.site, r.date.day, r.pm25, r.n_readings) for r in got} == {("A", 30, 15.0, 2), ("B", 1, 10.0, 1)}


@pytest.mark.parametrize("text, ok", [('{"a": 1}', True), ('{"a": 1} xx', False), ('{"a": 1}}', False), ('{"a": 1}, {}', False),
                                      ('{"a": 1}] xx', False), ('{"a": 1}], [', False), ('{"a": 1}, "b": 2', False),
                                      ('{"a": ', False), ("", False)])
def test_payload_must_be_one_json_value(spark, text, ok):
    value = spark.createDataFrame([(text,)], "payload string").select(json.number(json.parse("payload"), "$.a").alias("a")).first().a
    assert value == (1.0 if ok else None)


def test_csv_columns_are_matched_by_name(spark, scratch):
    rows = [(1.5, "2024-01-01", ' padded, "quoted"\nsite ', 300.0)]
    names = ["PM2.5", "date", "site", "AOD_055"]
    rest = ["temp_2m_K", "dewpoint_K", "precipitation_m", "solar_radiation_Jm2", "surface_pressure_Pa", "wind_speed_10m"]
    table = spark.createDataFrame(rows, "a double, b string, c string, d double").toDF(*names)
    table.select("*", *[F.lit(None).cast("double").alias(c) for c in rest]).write.options(**CSV_TEXT).csv(f"{scratch}/csv")
    row = read_daily_csv(spark, f"{scratch}/csv").first()
    assert (row.site, row.date, row.pm25, row.AOD_055, row.temp_2m_K) == (rows[0][2], "2024-01-01", 1.5, 300.0, None)
