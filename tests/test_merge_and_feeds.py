"""Merges, feed payloads, pixels, readings and chat on hand-built rows."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from aerocast.functions.units import converted_weather
from aerocast.operators import chat, merge, raster, readings
from aerocast.schemas import DAILY_UPDATES, MEASUREMENTS
from aerocast.sources import feeds
from tests.helpers import day, one_row

T0 = dt.datetime(2024, 12, 20, 6, 0)


def _updates(spark, rows):
    """rows: (batch_id, site, date, {column: value})."""
    out = []
    for b, site, d, vals in rows:
        out.append((b, T0, site, d) + tuple(vals.get(c) for c in MEASUREMENTS))
    return spark.createDataFrame(out, DAILY_UPDATES)


def test_upsert_keeps_unsupplied_columns_and_is_idempotent(spark):
    stored = one_row(spark, "S", day(1), pm25=80.0, AOD_055=1.0, temp_2m_K=290.0)
    updates = _updates(spark, [(1, "S", day(1), {"AOD_055": 2.0}), (1, "S", day(2), {"pm25": 5.0})])
    once = merge.upsert(stored, merge.latest_supplied(updates))
    row = once.where(F.col("date") == day(1)).collect()[0]
    assert (row.pm25, row.AOD_055, row.temp_2m_K) == (80.0, 2.0, 290.0)
    twice = merge.upsert(once, merge.latest_supplied(updates))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 2


def test_newest_batch_wins_per_column(spark):
    updates = _updates(spark, [
        (1, "S", day(1), {"pm25": 10.0, "AOD_055": 1.0}),
        (2, "S", day(1), {"pm25": 20.0}),
        (2, "S", day(1), {"pm25": 30.0}),
    ])
    row = merge.latest_supplied(updates).collect()[0]
    assert (row.pm25, row.AOD_055) == (30.0, 1.0)
    fresh = merge.fresh_rows(updates).collect()[0]
    assert (fresh.pm25, fresh.AOD_055) == (30.0, None)


def test_append_skips_missing_days(spark):
    stored = one_row(spark, "S", day(1), pm25=1.0)
    fresh = _updates(spark, [(5, "S", day(4), {"pm25": 4.0}), (5, "S", day(3), {"pm25": 3.0})])
    out = merge.append_day(stored, merge.fresh_rows(fresh), day(4)).orderBy("date").collect()
    assert [r.date for r in out] == [day(1), day(4)]


def test_repair_replaces_all_measurements_of_incomplete_last_row(spark):
    stored = one_row(spark, "S", day(1), pm25=1.0).unionByName(one_row(spark, "S", day(2), pm25=7.0, AOD_055=3.0))
    fresh = merge.fresh_rows(_updates(spark, [(9, "S", day(2), {"pm25": 8.0, "temp_2m_K": 300.0})]))
    last = merge.repair_last_row(stored, fresh).where(F.col("date") == day(2)).collect()[0]
    assert (last.pm25, last.AOD_055, last.temp_2m_K) == (8.0, None, 300.0)


def test_patch_needs_usable_mean(spark):
    stored = one_row(spark, "S", day(4), pm25=1.0).unionByName(one_row(spark, "T", day(4), pm25=2.0))
    means = spark.createDataFrame([("S", day(4), 50.0), ("T", day(4), 0.0)], "site string, date date, pm25 double")
    out = {r.site: r.pm25 for r in merge.patch_pm25(stored, means, day(4)).collect()}
    assert out == {"S": 50.0, "T": 2.0}


def test_weather_fallback_takes_whole_records(spark):
    cols = "site string, date date, " + ", ".join(f"{c} double" for c in merge.WEATHER)
    grid = spark.createDataFrame([("S", day(1), None, 1.0, 1.0, 1.0, 1.0, 1.0)], cols)
    point = spark.createDataFrame([("S", day(1)) + (9.0,) * 6, ("S", day(2)) + (9.0,) * 6,
                                   ("S", day(3), 9.0, 9.0, 9.0, 9.0, 9.0, None)], cols)
    out = {r.date: (r.source, r.temp_2m_K) for r in merge.weather_fallback(grid, point).collect()}
    assert out == {day(1): ("grid", None), day(2): ("point", 9.0)}


def test_convert_weather_units(spark):
    df = spark.createDataFrame([(20.0, 20.0, 5.0, 15.0, 990.0, 10.0)], ", ".join(
        f"{c} double" for c in feeds.FEED_FIELDS))
    r = df.select(*converted_weather(0.1)).collect()[0]
    assert math.isclose(r.temp_2m_K, 293.15) and math.isclose(r.precipitation_m, 0.005)
    assert (r.solar_radiation_Jm2, r.surface_pressure_Pa) == (1.5e7, 99000.0)
    assert math.isclose(r.wind_speed_10m, 1.0)


def _payload(v=None, hourly=None, status="ok"):
    # Made-up station feed response for the test.
    data = {"iaqi": {"pm25": {"v": v}} if v is not None else {}}
    if hourly is not None:
        data["forecast"] = {"hourly": {"pm25": hourly}}
    return json.dumps({"status": status, "data": data})


def test_station_values_and_means(spark):
    schema = "site string, station string, date date, fetched_at timestamp, payload string"
    rows = [
        ("S", "a", day(1), T0, _payload(100)),
        ("S", "b", day(1), T0, _payload(0)),
        ("S", "c", day(1), T0, '{"status":"ok","data":{"iaqi":{"pm25":{"v":"-"}}'),
        ("S", "d", day(1), T0, _payload(150.0)),
        ("S", "d", day(1), T0 + dt.timedelta(hours=1), _payload(200.0)),
        ("S", "e", day(1), T0, json.dumps({"status": "error", "data": "Unknown station"})),
    ]
    payloads = spark.createDataFrame(rows, schema)
    values = {r.station: r.pm25 for r in feeds.station_readings(payloads).collect()}
    assert values == {"a": 100.0, "b": 0.0, "c": None, "d": 200.0, "e": None}
    mean = readings.station_mean(feeds.station_readings(payloads)).collect()[0]
    assert (mean.pm25, mean.n_stations) == (150.0, 2)
    reasons = {r.station: r.reason for r in feeds.station_quarantine(payloads).collect()}
    assert reasons == {"b": "zero_pm25", "c": "malformed", "e": "error_status",
                       "a": "no_hourly", "d": "no_hourly"}


def test_hourly_tail_mean(spark):
    schema = "site string, station string, date date, fetched_at timestamp, payload string"
    short = [{"t": "x", "v": 0}, {"t": "x", "v": 10}, {"t": "x"}]
    long = [{"v": 1000.0}] * 6 + [{"v": 2.0}] * 24
    rows = [("S", "a", day(1), T0, _payload(5, short)), ("S", "b", day(1), T0, _payload(5, long)),
            ("S", "c", day(1), T0, _payload(5, [])), ("S", "d", day(1), T0, _payload(5, [{"t": "x"}]))]
    out = {r.station: r.pm25 for r in feeds.hourly_tail_mean(spark.createDataFrame(rows, schema)).collect()}
    assert out == {"a": 5.0, "b": 2.0, "d": None}
    hourly = feeds.hourly_readings(spark.createDataFrame(rows, schema)).where("station = 'a'").orderBy("pos")
    assert [(r.pos, r.v) for r in hourly.collect()] == [(0, 0.0), (1, 10.0), (2, None)]


def test_weather_payloads(spark):
    # Made-up point weather responses for the test.
    good = {"daily": {"temperature_2m_mean": [20.0, 1.0], "dewpoint_2m_mean": [None], "precipitation_sum": [],
                      "shortwave_radiation_sum": [15.0], "surface_pressure_mean": [990.0]}}
    rows = [("S", day(1), T0, json.dumps(good)), ("S", day(2), T0, '{"error":true,"reason":"x"}'),
            ("S", day(3), T0, '{"daily": {"temp')]
    df = spark.createDataFrame(rows, "site string, date date, fetched_at timestamp, payload string")
    out = feeds.weather_readings(df).collect()
    assert len(out) == 1 and out[0].temperature_2m_mean == 20.0
    assert out[0].dewpoint_2m_mean is None and out[0].wind_speed_10m_mean is None
    reasons = sorted(r.reason for r in feeds.weather_quarantine(df).collect())
    assert reasons == ["error_status", "incomplete", "malformed"]


def test_composite_and_zonal_means_are_two_stage(spark):
    px = spark.createDataFrame([
        (T0, 1, 1, 0.0, 0.0, 100.0), (T0 + dt.timedelta(hours=2), 1, 1, 0.0, 0.0, 300.0),
        (T0 + dt.timedelta(hours=2), 1, 1, 0.0, 0.0, 300.0), (T0, 2, 1, 0.0, 0.0, 500.0),
        (T0, 3, 1, 0.0, 0.0, None),
    ], "ts timestamp, x int, y int, lon double, lat double, Optical_Depth_055 double")
    mask = spark.createDataFrame([("S", 1, 1), ("S", 2, 1), ("S", 3, 1)], "site string, x int, y int")
    comp = raster.daily_composite(px)
    assert comp.count() == 2
    assert raster.zonal_aod_mean(mask, comp).collect()[0].AOD_055 == 350.0


def test_opposite_winds_cancel(spark):
    cols = "ts timestamp, x int, y int, lon double, lat double, " + ", ".join(
        f"{b} double" for b in list(raster.WEATHER_BANDS) + [raster.U_BAND, raster.V_BAND])
    px = spark.createDataFrame([(T0, 1, 1, 0.0, 0.0) + (1.0,) * 5 + (3.0, 4.0),
                                (T0, 2, 1, 0.0, 0.0) + (1.0,) * 5 + (-3.0, -4.0)], cols)
    mask = spark.createDataFrame([("S", 1, 1), ("S", 2, 1)], "site string, x int, y int")
    assert raster.zonal_weather_mean(mask, px).collect()[0].wind_speed_10m == 0.0


def _ring(points):
    return [{"lon": float(x), "lat": float(y)} for x, y in points + [points[0]]]


def test_clip_concave_holes_and_overlaps(spark):
    sites = spark.createDataFrame([("S", "C", "St")], "site string, ADM0_NAME string, ADM1_NAME string")
    # A U-shaped (concave) feature, a square with a square hole, an overlapping square,
    # and a same-named state under another country that must not count.
    u_shape = [_ring([(0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3)])]
    holed = [_ring([(10, 0), (13, 0), (13, 3), (10, 3)]), _ring([(11, 1), (12, 1), (12, 2), (11, 2)])]
    overlap = [_ring([(10, 0), (11, 0), (11, 1), (10, 1)])]
    other = [_ring([(20, 0), (21, 0), (21, 1), (20, 1)])]
    b_schema = "feature_id long, ADM0_NAME string, ADM1_NAME string, rings array<array<struct<lon:double,lat:double>>>"
    boundaries = spark.createDataFrame([(1, "C", "St", u_shape), (2, "C", "St", holed), (3, "C", "St", overlap),
                                        (4, "D", "St", other)], b_schema)
    cells = [(0.5, 2.5), (1.5, 2.5), (2.5, 2.5), (1.5, 0.5), (11.5, 1.5), (10.5, 0.5), (12.5, 2.5), (20.5, 0.5)]
    px = spark.createDataFrame([(T0, i, 0, x, y, 1.0) for i, (x, y) in enumerate(cells)],
                               "ts timestamp, x int, y int, lon double, lat double, Optical_Depth_055 double")
    inside = sorted(r.x for r in raster.clip_to_region(sites, boundaries, px, tile=0.5).collect())
    assert inside == [0, 2, 3, 5, 6]


def test_composite_aqi_worked_example(spark):
    rows = [("S", day(1), "pm25", 236.0), ("S", day(1), "pm10", 182.0), ("S", day(1), "o3", 78.0),
            ("S", day(2), "no2", 90.0), ("S", day(2), "co", 90.0), ("S", day(3), "o3", None)]
    df = spark.createDataFrame(rows, "site string, date date, pollutant string, sub_index double")
    out = {r.date: (r.aqi, r.leading_pollutant, r.category) for r in readings.composite_aqi(df).collect()}
    assert out == {day(1): (236.0, "pm25", "Poor"), day(2): (90.0, "co", "Satisfactory"),
                   day(3): (None, None, "Unknown")}


def test_route_messages_first_rule_wins(spark):
    # Chat messages made up for the test.
    msgs = ["Hi", "hi there", "what is aqi today", "thanks for the forecast", "AQI prediction?", " hey ", "hi!",
            None, "ＡＱＩ forecast", "HELLO"]
    df = spark.createDataFrame([(i, "S", m) for i, m in enumerate(msgs)], "message_id long, site string, message string")
    out = [r.intent for r in chat.route_messages(df).orderBy("message_id").collect()]
    assert out == ["greeting", "other", "definition", "thanks", "forecast", "other", "other", "other",
                   "forecast", "greeting"]


def test_guideline_buckets(spark):
    ts = dt.datetime(2024, 5, 3, 17, 47)
    rows = [("S", "a", ts, "co", 12.0), ("S", "a", ts, "co", 12.0), ("S", "b", ts, "co", 6.0),
            ("S", "a", ts, "o3", 70.0), ("S", "a", dt.datetime(2024, 11, 1), "o3", 70.0), ("S", "a", ts, "nh3", 1.0)]
    df = spark.createDataFrame(rows, "site string, station string, ts timestamp, pollutant string, value double")
    distinct = readings.distinct_readings(df.withColumn("received_at", F.col("ts")))
    out = {(r.pollutant, r.period, r.bucket_start): (r.mean, r.exceeds)
           for r in readings.guideline_exceedance(distinct).collect()}
    assert out[("co", "8h", dt.datetime(2024, 5, 3, 16))] == (9.0, False)
    assert out[("co", "1h", dt.datetime(2024, 5, 3, 17))] == (9.0, False)
    assert out[("o3", "peak_season", dt.datetime(2024, 4, 1))] == (70.0, True)
    assert ("o3", "peak_season", dt.datetime(2024, 11, 1)) not in out
    assert not any(k[0] == "nh3" for k in out)


def test_guideline_ten_minute_and_annual_buckets(spark):
    rows = [("S", "a", dt.datetime(2024, 3, 9, 10, 7), "so2", 600.0),
            ("S", "a", dt.datetime(2024, 3, 9, 10, 12), "so2", 100.0),
            ("S", "a", dt.datetime(2023, 12, 31, 23, 59), "pm25", 4.0),
            ("S", "a", dt.datetime(2024, 1, 1, 0, 0), "pm25", 8.0),
            ("S", "b", dt.datetime(2024, 1, 1, 0, 0), "pm25", None)]
    df = spark.createDataFrame(rows, "site string, station string, ts timestamp, pollutant string, value double")
    distinct = readings.distinct_readings(df.withColumn("received_at", F.col("ts")))
    out = {(r.pollutant, r.period, r.bucket_start): (r.mean, r.exceeds)
           for r in readings.guideline_exceedance(distinct).collect()}
    assert out[("so2", "10min", dt.datetime(2024, 3, 9, 10, 0))] == (600.0, True)
    assert out[("so2", "10min", dt.datetime(2024, 3, 9, 10, 10))] == (100.0, False)
    assert out[("pm25", "annual", dt.datetime(2023, 1, 1))] == (4.0, False)
    assert out[("pm25", "annual", dt.datetime(2024, 1, 1))] == (8.0, True)


def test_ties_on_fetch_time(spark):
    schema = "site string, station string, date date, fetched_at timestamp, payload string"
    low = _payload(10, [{"v": 1.0}])
    high = _payload(30, [{"v": 2.0}, {"v": 4.0}])
    rows = [("S", "a", day(1), T0, low), ("S", "a", day(1), T0, high), ("S", "a", day(1), T0, low)]
    df = spark.createDataFrame(rows, schema)
    assert feeds.station_readings(df).collect()[0].pm25 == 30.0
    last_text = max(low, high)
    expected = [1.0] if last_text == low else [2.0, 4.0]
    assert [r.v for r in feeds.hourly_readings(df).orderBy("pos").collect()] == expected


def test_revision_horizon_boundary(spark):
    ts = dt.datetime(2024, 6, 1, 12, 0)
    edge = dt.datetime(2024, 6, 9, 0, 0)  # end of 1 June + 7 days
    rows = [("S", "a", ts, "pm25", 10.0, edge),
            ("S", "b", ts, "pm25", 30.0, edge + dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(
        rows, "site string, station string, ts timestamp, pollutant string, value double, received_at timestamp")
    audit = readings.late_reading_audit(df).collect()[0]
    assert (audit.n_rows, audit.n_late) == (2, 1)
    on_time = readings.daily_pm25_mean(df, within_horizon=True).collect()[0]
    every = readings.daily_pm25_mean(df, within_horizon=False).collect()[0]
    assert (on_time.pm25, on_time.n_readings) == (10.0, 1)
    assert (every.pm25, every.n_readings) == (20.0, 2)
