"""Forecasting jobs: what is published, what is put into service, and that models beat a constant."""

import datetime as dt
import math
import os

import pytest

from aerocast.operators import features as feat
from aerocast.plans import feed_value, model, new_sites
from aerocast.plans.common import load_daily
from aerocast.plans.features import featured_daily
from aerocast.sources.tables import read_table
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def data(root):
    return os.path.join(root, "sf0.001")


def test_nightly_run_replaces_its_own_day_only(spark, data, scratch):
    for day in ("2024-12-31", "2025-01-01", "2025-01-01"):
        got = model.nightly_forecast(spark, data, day, state=scratch).collect()
    sites = {r.site for r in got}
    assert len(got) == len(sites) > 0
    for r in got:
        assert r.last_data_date >= dt.date(2024, 12, 31) and r.prediction_date == r.last_data_date + dt.timedelta(days=1)
        assert r.pm25_low is None or r.pm25_low <= r.predicted_pm25 <= r.pm25_high
    table = model.PartedTable(spark, f"{scratch}/forecasts", model.FORECAST)
    assert set(table.current()) == {"2024-12-31", "2025-01-01"}
    assert table.read().count() == 2 * len(sites)


def test_retraining_tests_on_unseen_days_and_serves_the_better_model(spark, data):
    got = {r.model: r for r in model.retrain_forecaster(spark, data, "2025-01-01", 60).collect()}
    start = dt.date(2025, 1, 1) - dt.timedelta(days=60)
    rows = feat.with_split(feat.training_table(featured_daily(spark, data))).collect()
    old = [r for r in rows if r.date < start]
    assert got["candidate"].n_train == len(old) and got["candidate"].last_train_date == max(r.date for r in old)
    assert got["current"].n_train == sum(r.split == "train" for r in old)
    assert {r.n_test for r in got.values()} == {len(rows) - len(old)}
    assert got["candidate"].chosen == (got["candidate"].mae < got["current"].mae) != got["current"].chosen
    _, _, metrics = model.trained_bundle(spark, data)
    assert sum(r.n_test for r in metrics.collect()) == len(rows) - len(old)
    chosen = got["candidate" if got["candidate"].chosen else "current"]
    pooled = sum(r.mae * r.n_test for r in metrics.collect()) / chosen.n_test
    assert math.isclose(pooled, chosen.mae, rel_tol=1e-9)
    assert {r.n_train for r in model.train_forecaster(spark, data).collect()} == {
        sum(r.split == "train" for r in rows if r.site == s) for s in {r.site for r in rows if r.split == "test"}}


def test_retraining_without_test_days_keeps_the_current_model(spark, data):
    got = {r.model: r for r in model.retrain_forecaster(spark, data, "2025-01-01", 0).collect()}
    assert [(got[m].n_test, got[m].mae, got[m].chosen) for m in ("current", "candidate")] == [(0, None, True), (0, None, False)]
    model.train_forecaster(spark, data)


def test_week_has_an_error_for_each_distance(spark, data):
    got = model.forecast_week(spark, data).collect()
    latest = {r.site: r for r in feat.latest_complete(featured_daily(spark, data)).collect()}
    assert {(r.site, r.horizon) for r in got} == {(s, h) for s in latest for h in range(1, 8)} and len(got) == 7 * len(latest)
    for r in got:
        assert r.prediction_date == latest[r.site].last_date + dt.timedelta(days=r.horizon) and r.feature_date == latest[r.site].feature_date
        assert r.pm25_low <= r.predicted_pm25 <= r.pm25_high
    assert len({r.mae for r in got}) == len(got)
    series = feat.with_features(load_daily(spark, data)).select("*", *feat.target_columns([3]))
    split = feat.with_split(series.where(feat.all_present([*feat.FEATURES, "target3"])).select("site", "date", *feat.FEATURES, F.col("target3").alias("target")))
    test = split.where("split = 'test'")
    mean = split.where("split = 'train'").agg(F.avg("target")).first()[0]
    flat = test.agg(F.avg(F.abs(F.exp(F.lit(mean)) - F.exp("target")))).first()[0]
    sizes = {r.site: r["count"] for r in test.groupBy("site").count().collect()}
    ours = sum(r.mae * sizes[r.site] for r in got if r.horizon == 3) / sum(sizes[r.site] for r in got if r.horizon == 3)
    assert ours < flat


def test_feeds_are_compared_on_the_same_rows(spark, data):
    before = model.trained_bundle(spark, data)[2].inputFiles()
    got = {r.left_out: r for r in feed_value.feed_value(spark, data).collect()}
    assert {k: r.n_features for k, r in got.items()} == {"none": 25, "weather": 19, "aerosol": 22, "pm25_history": 15, "calendar": 19}
    assert len({(r.n_train, r.n_test) for r in got.values()}) == 1 and got["none"].mae_rise == 0
    assert all(math.isclose(r.mae_rise, r.mae - got["none"].mae, abs_tol=1e-12) for r in got.values())
    assert model.trained_bundle(spark, data)[2].inputFiles() == before


def test_new_sites_learn_from_others(spark, data, scratch):
    got = new_sites.forecast_new_site(spark, data, output=scratch).collect()
    sites = {r.site for r in read_table(spark, data, "sites").collect()}
    assert got and {r.site for r in got} <= sites and len({r.mae for r in got}) == 1
    first = spark.read.parquet(f"{scratch}/daily")
    assert first.count() == 14 * len(sites) and first.agg(F.max("date")).first()[0] == dt.date(2024, 12, 31)
    split = feat.with_split(feat.training_table(featured_daily(spark, data)))
    mean = math.exp(split.where("split = 'train'").agg(F.avg("target")).first()[0])
    assert got[0].mae < split.where("split = 'test'").agg(F.avg(F.abs(mean - F.exp("target")))).first()[0]


def test_groups_of_sites_are_nearly_equal(spark):
    sites = spark.createDataFrame([(f"s{i}",) for i in range(13)], "site string")
    sizes = [r["count"] for r in new_sites.dealt_sites(sites).groupBy("group").count().collect()]
    assert sorted(sizes) == [2, 2, 3, 3, 3]
