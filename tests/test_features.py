"""Row-based features, the training table and the split on hand-worked series."""

import math

from pyspark.sql import functions as F

from aerocast.operators import features as feat
from aerocast.operators import gaps
from aerocast.operators.metrics import regression_metrics
from tests.helpers import col_values, daily_rows, day


def test_nine_day_series(spark):
    daily = daily_rows(spark, [10.0 * k for k in range(1, 10)])
    f = feat.with_features(daily)
    row = f.where(F.col("date") == day(8)).collect()[0]
    assert (row.pm25_lag1, row.pm25_lag7) == (70.0, 10.0)
    assert (row.pm25_roll3, row.pm25_roll7, row.pm25_trend) == (70.0, 50.0, 20.0)
    assert math.isclose(row.target, math.log(91.0))
    assert (row.day_of_week, row.month, row.day_of_year, row.is_winter) == (0, 1, 8, 1)
    assert col_values(feat.training_table(f), "date") == [day(8)]
    assert col_values(feat.complete_rows(f), "date") == [day(8), day(9)]
    latest = feat.latest_complete(f).collect()[0]
    assert (latest.feature_date, latest.last_date) == (day(9), day(9))


def test_rolling_mean_needs_full_frame(spark):
    daily = daily_rows(spark, [None, 10.0, None, None, 40.0, 50.0, 60.0, None])
    out = col_values(daily.select("date", feat.rolling_mean("pm25", 3).alias("r")), "r")
    assert out == [None, None, None, None, None, None, 50.0, None]


def test_lags_count_rows_not_days(spark):
    daily = daily_rows(spark, [1.0, 2.0, 3.0]).where(F.col("date") != day(2))
    out = col_values(daily.select("date", *feat.lag_columns()), "pm25_lag1")
    assert out == [None, 1.0]
    cal = col_values(gaps.calendar_lags(daily), "pm25_dlag1")
    assert cal == [None, None]


def test_target_needs_positive_one_plus_value(spark):
    daily = daily_rows(spark, [5.0, -1.0, 3.0, None])
    assert col_values(daily.select("date", feat.target_column()), "target")[:1] == [None]


def test_split_is_chronological(spark):
    daily = daily_rows(spark, [10.0 * k for k in range(1, 18)])
    training = feat.training_table(feat.with_features(daily))
    split = feat.with_split(training).orderBy("date").collect()
    assert len(split) == 9
    assert [r.split for r in split] == ["train"] * 7 + ["test"] * 2


def test_features_do_not_depend_on_partitioning(spark):
    daily = daily_rows(spark, [float(k % 13) for k in range(60)], site="A").unionByName(
        daily_rows(spark, [float(k % 7) for k in range(60)], site="B"))
    one = feat.with_features(daily.repartition(1)).orderBy("site", "date").collect()
    many = feat.with_features(daily.repartition(7)).orderBy("site", "date").collect()
    assert one == many


def test_regression_metrics_worked_example(spark):
    rows = [("S", math.log1p(a), math.log1p(p)) for a, p in [(10, 12), (20, 18), (30, 33)]]
    df = spark.createDataFrame(rows, "site string, target double, prediction double")
    m = regression_metrics(df).collect()[0]
    assert math.isclose(m.mae, 7 / 3, rel_tol=1e-9)
    assert math.isclose(m.rmse, math.sqrt(17 / 3), rel_tol=1e-9)
    assert math.isclose(m.r2, 1 - (17 / 3) / (200 / 3), rel_tol=1e-9)


def test_interpolation_by_position(spark):
    daily = daily_rows(spark, [1.0] * 8, aod_values=[None, 10.0, None, None, 40.0, 50.0, 60.0, None])
    out = col_values(gaps.interpolate(daily), "AOD_055")
    assert out == [10.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 60.0]


def test_recent_mean_of_last_three_known(spark):
    daily = daily_rows(spark, [1.0] * 5, aod_values=[10.0, 20.0, None, 30.0, 40.0])
    assert gaps.recent_mean(daily).collect()[0].AOD_055 == 30.0


def test_fill_from_latest_modes(spark):
    stored = spark.createDataFrame(
        [("S", day(1), 100.0), ("S", day(2), 200.0), ("S", day(3), 300.0)], "site string, date date, AOD_055 double")
    satellite = spark.createDataFrame([("S", day(4), 400.0)], "site string, date date, AOD_055 double")
    spine = gaps.date_spine(spark.createDataFrame([("S",)], "site string"), day(2), day(5))
    forward = col_values(gaps.fill_from_latest(stored, satellite, spine, day(2), "forward"), "AOD_055")
    tail = col_values(gaps.fill_from_latest(stored, satellite, spine, day(2), "tail"), "AOD_055")
    assert forward == [200.0, 300.0, 400.0, 400.0]
    assert tail == [300.0, 300.0, 400.0, 400.0]


def test_date_spine_never_counts_down(spark):
    sites = spark.createDataFrame([("S",)], "site string")
    assert gaps.date_spine(sites, day(3), day(1)).count() == 0
    assert gaps.date_spine(sites, day(1), day(3)).count() == 3


def test_gap_report(spark):
    daily = daily_rows(spark, [1.0] * 10).where(~F.col("date").isin([day(3), day(4), day(8)]))
    gaps_found = [(r.gap_start, r.gap_end, r.gap_days) for r in gaps.date_gaps(daily).orderBy("gap_start").collect()]
    assert gaps_found == [(day(3), day(4), 2), (day(8), day(8), 1)]


def test_split_counts_floor_of_eighty_percent(spark):
    # A series of 8 + n days gives exactly n training rows (lag 7 and the next-day target need 8 more).
    for n in (1, 2, 4, 5, 9, 10, 11, 23):
        daily = daily_rows(spark, [float(k) for k in range(1, n + 9)])
        featured = feat.with_features(daily)
        split = feat.with_split(feat.training_table(featured))
        flags = feat.with_split_flags(featured).where(F.col("split").isNotNull())
        assert split.count() == n
        assert split.where(F.col("split") == "train").count() == (4 * n) // 5
        assert sorted(flags.select("date", "split").collect()) == sorted(split.select("date", "split").collect())


def test_calendar_lags_equal_row_lags_without_gaps(spark):
    daily = daily_rows(spark, [float(k % 11) if k % 6 else None for k in range(40)])
    rows = daily.select("site", "date", *feat.lag_columns()).orderBy("date").collect()
    cal = gaps.calendar_lags(daily).orderBy("date").collect()
    for r, c in zip(rows, cal):
        assert [r[f"pm25_lag{k}"] for k in range(1, 8)] == [c[f"pm25_dlag{k}"] for k in range(1, 8)]
