"""AQI bands, warnings, rounding and date parsing on hand-worked values."""

import datetime as dt
import math

from pyspark.sql import functions as F

from aerocast.functions import aqi
from aerocast.functions.dates import parse_date_text
from aerocast.operators.forecast import interval_columns


def _apply(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, a {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("a"))).collect()]


def test_category_band_edges(spark):
    values = [50, 51, 100, 101, 200, 201, 300, 301, 400, 401, None]
    expected = ["Good", "Satisfactory", "Satisfactory", "Moderate", "Moderate", "Poor", "Poor",
                "Very Poor", "Very Poor", "Severe", "Unknown"]
    assert _apply(spark, values, aqi.category, "int") == expected


def test_color_band_edges(spark):
    values = [0, 50, 51, 150, 250, 350, 450, None]
    expected = ["#00e400", "#00e400", "#9cff00", "#ffff00", "#ff7e00", "#ff0000", "#7e0023", None]
    assert _apply(spark, values, aqi.color, "int") == expected


def test_transition_window_and_boundaries(spark):
    near = "Air quality is in the Good to Satisfactory transition zone"
    assert _apply(spark, [35, 49, 51, 65], aqi.transition_message, "int") == [near] * 4
    assert _apply(spark, [34, 50, 66, 100, 416, None], aqi.transition_message, "int") == [None] * 6
    assert _apply(spark, [385], aqi.transition_message, "int") == [
        "Air quality is in the Very Poor to Severe transition zone"]


def test_aqi_value_rounds_half_even(spark):
    assert _apply(spark, [101.497, 0.125, None], aqi.pm25_to_aqi) == [101.5, 0.12, None]


def test_interval_rounding_and_floor(spark):
    rows = [(1, math.log1p(50.5), 1.0), (2, math.log1p(100.5), 1.0), (3, math.log1p(101.497), 1.0),
            (4, math.log1p(10.0), 25.0), (5, math.log1p(10.0), None)]
    df = spark.createDataFrame(rows, "i int, log_prediction double, mae double")
    out = df.select("i", *interval_columns()).orderBy("i").collect()
    assert [r.predicted_aqi for r in out] == [50, 100, 102, 10, 10]
    assert (out[3].pm25_low, out[3].pm25_high) == (0.0, 35.0)
    assert (out[4].pm25_low, out[4].aqi_high) == (None, None)


def test_date_formats(spark):
    texts = [" 2024-01-05 ", "2024-01-05 00:00:00", "03/04/2024", "13/04/2024", "31/02/2024", "2024-13-01",
             "", "NaT", None]
    expected = [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 3, 4), dt.date(2024, 4, 13),
                None, None, None, None, None]
    assert _apply(spark, texts, parse_date_text, "string") == expected


def test_daily_csv_round_trip(spark, root, scratch):
    import os

    from aerocast.plans.common import load_daily
    from aerocast.sources.daily import daily_table, read_daily_csv
    from aerocast.sources.snapshots import export_csv
    from tests.compare import assert_rows_equal, rows_of

    data = os.path.join(root, "odd")
    daily = load_daily(spark, data)
    path = export_csv(daily, os.path.join(scratch, "export"))
    back = daily_table(read_daily_csv(spark, path))
    assert_rows_equal(rows_of(back.toPandas(), back.schema), rows_of(daily.toPandas(), daily.schema), back.schema,
                      rel=0, abs_=0)
    header = "site,date,PM2.5,AOD_055,temp_2m_K,dewpoint_K,precipitation_m,solar_radiation_Jm2," \
             "surface_pressure_Pa,wind_speed_10m"
    keys = []
    for name in sorted(f for f in os.listdir(path) if f.endswith(".csv")):
        lines = open(os.path.join(path, name)).read().splitlines()
        assert lines[0] == header
        keys += [tuple(line.split(",")[:2]) for line in lines[1:]]
    assert keys == sorted(keys) and len(keys) == daily.count()


def test_scan_grid_bands_and_half_open_range(spark, root):
    import os

    import pytest

    from aerocast.sources.grid import scan_grid

    data = os.path.join(root, "odd")
    df = scan_grid(spark, data, "weather", ["u_component_of_wind_10m"], "2024-12-20", "2024-12-21")
    assert df.columns == ["ts", "x", "y", "lon", "lat", "u_component_of_wind_10m"]
    bounds = df.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    assert bounds.lo >= dt.datetime(2024, 12, 20) and bounds.hi < dt.datetime(2024, 12, 21)
    assert scan_grid(spark, data, "aerosol", None, "2024-12-21", "2024-12-21").count() == 0
    with pytest.raises(ValueError):
        scan_grid(spark, data, "aerosol", ["temperature_2m"])


def test_jobs_refuse_a_non_utc_session(spark, root):
    import os

    import pytest

    from aerocast.plans.daily import read_daily_table

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        with pytest.raises(ValueError):
            read_daily_table(spark, os.path.join(root, "odd"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_quality_report_hand_worked(spark):
    from aerocast.schemas import DAILY_RAW
    from aerocast.sources.daily import quality_report

    def line(site, text, pm25=None, aod=None):
        return (site, text, pm25, aod) + (None,) * 6

    rows = [
        line("A", "2024-01-01", 1.0, 5.0),
        line("A", "2024-01-01", 2.0, 5.0),        # same day, conflicting PM2.5
        line("A", " 01/04/2024 ", float("nan")),  # 4 January, NaN counts as missing
        line("A", "2024-01-04 00:00:00"),          # same day again, agreeing (all missing)
        line("A", "31/02/2024", 9.0),              # impossible date
        line("B", "not a date", 1.0),
    ]
    report = {r.site: r for r in quality_report(spark.createDataFrame(rows, DAILY_RAW)).collect()}
    a, b = report["A"], report["B"]
    assert (a.n_lines, a.n_bad_date, a.n_repeated, a.n_conflicting, a.n_days) == (5, 1, 2, 1, 2)
    assert (a.first_date, a.last_date, a.n_gap_days, a.n_null_pm25) == (
        dt.date(2024, 1, 1), dt.date(2024, 1, 4), 2, 1)
    assert (b.n_lines, b.n_bad_date, b.n_repeated, b.n_conflicting, b.n_days) == (1, 1, 0, 0, 0)
    assert (b.first_date, b.last_date, b.n_gap_days, b.n_null_pm25) == (None, None, 0, 0)
