"""Laws of the streams on rows made up for the tests."""

import datetime as dt
import itertools
import os

import pytest

from aerocast.operators.readings import daily_pm25_mean
from aerocast.schemas import DAILY_RAW, DAILY_UPDATES
from aerocast.sources.parts import PartedTable
from aerocast.streaming.daily_mean import READINGS, stream_daily_mean
from aerocast.streaming.upsert import STORED, stream_upsert
from pyspark.sql import functions as F


def reading(ts, value, received, station="s"):
    return "A", station, dt.datetime.fromisoformat(ts), "pm25", value, dt.datetime.fromisoformat(received)


def land(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


FILES = [
    [reading("2024-12-30 10:00", 20.0, "2024-12-30 09:00"), reading("2024-12-30 11:00", 30.0, "2024-12-30 11:05")],
    [reading("2024-12-30 10:00", 20.0, "2024-12-31 10:00")],  # re-sent, after a station clock that ran ahead
    [reading("2023-01-05 10:00", 7.0, "2023-01-05 11:00"), reading("2023-01-05 12:00", 0.0, "2023-01-05 13:00")],  # lands 700 days late
    [reading("2023-01-05 14:00", 90.0, "2023-01-13 00:01"), reading("2023-01-05 15:00", 9.0, "2023-01-13 00:00")],  # around the horizon
]
MEANS = {("2024-12-30", 25.0, 2), ("2023-01-05", 8.0, 2)}


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 2, 0), (2, 0, 3, 1)])
def test_daily_mean_in_any_order_with_a_stop_after_each_file(spark, scratch, order):
    for i in order:
        land(spark, scratch, "pollutant_readings", FILES[i], READINGS)
        got = stream_daily_mean(spark, scratch, state=f"{scratch}/state").collect()
    assert {(str(r.date), r.pm25, r.n_readings) for r in got} == MEANS
    batch = daily_pm25_mean(spark.createDataFrame(list(itertools.chain(*FILES)), READINGS), within_horizon=True)
    assert sorted(batch.collect()) == sorted(got)


def test_default_run_goes_on_and_leaves_other_days_alone(spark, scratch):
    land(spark, scratch, "pollutant_readings", FILES[0] + FILES[2], READINGS)
    first = stream_daily_mean(spark, scratch).inputFiles()
    land(spark, scratch, "pollutant_readings", FILES[1] + FILES[3], READINGS)
    got = stream_daily_mean(spark, scratch)
    assert {(str(r.date), r.pm25, r.n_readings) for r in got.collect()} == MEANS
    again = stream_daily_mean(spark, scratch)
    assert sorted(again.inputFiles()) == sorted(got.inputFiles()) and first


def test_upsert_rewrites_only_the_months_of_a_batch(spark, scratch):
    none = [None] * 7
    land(spark, scratch, "daily_history", [("A", f"2024-{m:02d}-03", float(m), *none) for m in range(1, 13)], DAILY_RAW)
    update = lambda batch, day, value: (batch, dt.datetime(2025, 1, 1), "A", dt.date.fromisoformat(day), value, *none)
    land(spark, scratch, "daily_updates", [update(1, "2024-03-03", 50.0), update(1, "2024-03-04", 51.0)], DAILY_UPDATES)
    state = f"{scratch}/state"
    stream_upsert(spark, scratch, state=state)
    before = PartedTable(spark, os.path.join(state, "series"), STORED).current()
    land(spark, scratch, "daily_updates", [update(2, "2024-12-03", None), update(2, "2024-12-04", 60.0)], DAILY_UPDATES)
    got = {str(r.date): r.pm25 for r in stream_upsert(spark, scratch, state=state).collect()}
    after = PartedTable(spark, os.path.join(state, "series"), STORED).current()
    assert {p for p in after if after[p] != before[p]} == {"2024-12"} and len(after) == 12
    assert got == {f"2024-{m:02d}-03": float(m) for m in range(1, 13)} | {"2024-03-03": 50.0, "2024-03-04": 51.0, "2024-12-04": 60.0}


def test_an_unfinished_update_is_never_read(spark, scratch):
    table = PartedTable(spark, scratch + "/table", "day string, v long")
    rows = lambda v: spark.createDataFrame([("d1", v), ("d2", v)], "day string, v long")
    folder = table.new_folder("1")
    parts = table.write(rows(1), F.col("day"), folder)
    assert table.read().count() == 0
    table.finish("1", folder, parts)
    table.write(rows(2), F.col("day"), table.new_folder("2"))
    assert parts == {"d1", "d2"} and {r.v for r in table.read().collect()} == {1}
    assert [r.day for r in table.read({"d2", "d3"}).collect()] == ["d2"]
