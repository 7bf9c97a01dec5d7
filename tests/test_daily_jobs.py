"""Jobs over readings, pixels and payloads on rows made up for the tests, with hand-worked results."""

import datetime as dt
import os

from aerocast.operators import merge, raster, readings
from aerocast.plans import jobs, series
from aerocast.plans.common import load_daily
from pyspark.sql import functions as F
from tests.helpers import daily_rows, day, one_row

MEANS = "site string, date date, pm25 double, n_readings long"


def test_backfill_fills_holes_and_keeps_stored_values(spark):
    stored = daily_rows(spark, [50.0, None]).unionByName(one_row(spark, "S1", day(4), pm25=70.0)).unionByName(one_row(spark, "S2", day(1)))
    means = spark.createDataFrame([("S1", day(n), 60.0, 3) for n in range(0, 7)] + [("S2", day(1), 0.0, 0), ("S2", day(2), 5.0, 1),
                                                                                   ("new", day(1), 5.0, 1)], MEANS)
    got = {(r.site, r.date): (r.pm25, r.pm25_source, r.temp_2m_K) for r in merge.backfill_pm25(stored, means).collect()}
    assert got == {("S1", day(1)): (50.0, "stored", 280.0), ("S1", day(2)): (60.0, "readings", 280.0), ("S1", day(3)): (60.0, "readings", None),
                   ("S1", day(4)): (70.0, "stored", None), ("S2", day(1)): (None, None, None)}


def test_station_mean_is_spread_by_aerosol(spark):
    mask = spark.createDataFrame([("A", 1, 1), ("A", 2, 1), ("A", 3, 1), ("B", 1, 1), ("C", 9, 9)], "site string, x int, y int")
    pass_ = lambda d, x, y, v: (dt.datetime(2024, 1, d, 6), x, y, x / 10, y / 10, v)
    pixels = spark.createDataFrame([pass_(1, 1, 1, 100.0), pass_(1, 1, 1, 100.0), pass_(1, 2, 1, 300.0), pass_(1, 3, 1, None), pass_(2, 1, 1, 5.0),
                                    pass_(3, 1, 1, 0.0), pass_(1, 9, 9, -4.0)],
                                   "ts timestamp, x int, y int, lon double, lat double, Optical_Depth_055 double")
    means = spark.createDataFrame([("A", day(1), 60.0), ("A", day(2), 0.0), ("A", day(3), 9.0), ("B", day(1), None), ("C", day(1), 7.0)],
                                  "site string, date date, pm25 double")
    got = raster.spread_over_cells(mask, raster.daily_composite(pixels, keep=("lon", "lat")), means).collect()
    assert {tuple(r) for r in got} == {("A", day(1), 1, 1, 0.1, 0.1, 30.0), ("A", day(1), 2, 1, 0.2, 0.1, 90.0)}


def test_index_is_exact_at_breakpoints_and_ends_at_500(spark):
    for pollutant, points in readings.SUB_INDEX_POINTS.items():
        cs = [-3.0, 0.0, *points, points[0] / 2, points[-1] * 100, None]
        got = spark.createDataFrame([(i, c) for i, c in enumerate(cs)], "i int, c double").orderBy("i").select(readings.sub_index(pollutant, F.col("c"))).collect()
        assert [r[0] for r in got] == [0.0, 0.0, 50.0, 100.0, 200.0, 300.0, 400.0, 25.0, 500.0, None]


def test_aqi_of_readings_is_the_highest_index(spark):
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    rows = [("A", "pm25", at(1, 3), 40.0), ("A", "pm25", at(1, 20), 50.0), ("A", "o3", at(1, 2), 10.0), ("A", "o3", at(1, 9), 134.0),
            ("A", "nh3", at(1, 1), 900.0), ("A", "co", at(2, 1), 1.0), ("A", "so2", at(2, 1), 40.0), ("A", "pm10", at(3, 1), None)]
    exceed = readings.guideline_exceedance(spark.createDataFrame(rows, "site string, pollutant string, ts timestamp, value double"))
    got = {r.date: r for r in readings.aqi_from_means(exceed).collect()}
    assert set(got) == {day(1), day(2)}
    first, tie = got[day(1)], got[day(2)]
    assert (first.pm25_index, first.o3_index, first.aqi, first.leading_pollutant, first.category) == (75.0, 150.0, 150.0, "o3", "Moderate")
    assert (tie.aqi, tie.leading_pollutant, tie.pm25_index) == (50.0, "co", None)


def test_ranges_join_neighbouring_days():
    assert jobs.day_ranges([]) == []
    assert jobs.day_ranges([day(1), day(2), day(9), day(17)]) == [(day(1), day(9)), (day(17), day(17))]


def dated_scans(df):
    """Scans of pixels and payloads in the physical plan."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [line for line in lines if "FileScan" in line and ("ts#" in line or "payload#" in line)]


def test_scans_are_pruned_by_time(spark, root, monkeypatch):
    data, seen = os.path.join(root, "odd"), []
    monkeypatch.setattr(jobs, "materialize", lambda df, path: seen.append(df) or df)
    jobs.catch_up_series(spark, data, load_daily(spark, data), "2025-01-01")
    for df in (series.assemble_daily_rows(spark, data), seen[0]):
        scans = dated_scans(df)
        assert len(scans) >= 3 and all("GreaterThanOrEqual(" in line for line in scans)
