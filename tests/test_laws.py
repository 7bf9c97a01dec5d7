"""Laws of the incremental jobs: idempotence, run-once, restarts, stream equals batch, model skill."""

import math
import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aerocast.operators import features as feat
from aerocast.operators import model as mdl
from aerocast.operators.readings import daily_pm25_mean
from aerocast.plans import jobs, model, series
from aerocast.plans import readings as readings_plans
from aerocast.plans.common import load_daily
from aerocast.sources import daily as daily_source
from aerocast.sources.tables import read_table
from aerocast.streaming import daily_mean, station_mean, upsert
from tests.compare import assert_rows_equal, rows_of


def _rows(df):
    return rows_of(df.toPandas(), df.schema), df.schema


def _same(a, b, **kw):
    ra, schema = _rows(a)
    rb, _ = _rows(b)
    assert_rows_equal(ra, rb, schema, **kw)


def test_daily_table_ignores_line_order_and_repeats(spark, root):
    data = os.path.join(root, "odd")
    raw = read_table(spark, data, "daily_history")
    shuffled = raw.unionByName(raw.sample(fraction=0.3, seed=7)).orderBy(F.rand(3)).repartition(5)
    _same(daily_source.daily_table(raw), daily_source.daily_table(shuffled))


def test_refresh_is_idempotent(spark, root):
    data = os.path.join(root, "odd")
    first = jobs.refresh_series(spark, data, load_daily(spark, data), "2025-01-01")
    once = first.series.checkpoint()
    first.release()
    second = jobs.refresh_series(spark, data, once, "2025-01-01")
    _same(once, second.series)
    second.release()


def test_catch_up_runs_once_per_day(spark, root, scratch):
    data = os.path.join(root, "odd")
    state = os.path.join(scratch, "catch_up")
    first = jobs.catch_up_daily(spark, data, "2025-01-01", state=state)
    second = jobs.catch_up_daily(spark, data, "2025-01-01", state=state)
    assert first.inputFiles() == second.inputFiles()
    _same(first, second)
    run = os.path.dirname(first.inputFiles()[0].replace("file://", "").replace("file:", ""))
    report = spark.read.parquet(os.path.join(os.path.dirname(run), "sites"))
    assert report.count() == read_table(spark, data, "sites").count()


def test_replay_resumes_after_completed_days(spark, root, scratch):
    data = os.path.join(root, "sf0.001")
    out = os.path.join(scratch, "replay")
    partial = jobs.replay_refresh_days(spark, data, "2024-12-30", "2024-12-31", output=out)
    partial_rows, schema = _rows(partial)
    full = jobs.replay_refresh_days(spark, data, "2024-12-30", "2025-01-01", output=out)
    fresh = jobs.replay_refresh_days(spark, data, "2024-12-30", "2025-01-01", output=os.path.join(scratch, "r2"))
    _same(full, fresh)
    assert len(partial_rows) <= full.count()


def _split_updates_by_batch(root_dir, folder, order):
    """Land each update batch as its own file, in the given batch order."""
    table = pq.read_table(os.path.join(root_dir, "odd", "daily_updates.parquet")).to_pandas()
    os.makedirs(folder, exist_ok=True)
    batches = sorted(table.batch_id.unique())
    if order == "reversed":
        batches = batches[::-1]
    paths = []
    for i, b in enumerate(batches):
        path = os.path.join(folder, f"daily_updates_{i:04d}.parquet")
        paths.append((path, table[table.batch_id == b]))
    return paths


def test_stream_upsert_restart_and_order(spark, root, scratch):
    data = os.path.join(root, "odd")
    expected = series.upsert_daily(spark, data)
    for order in ("landed", "reversed"):
        landing = os.path.join(scratch, f"landing_{order}")
        files = _split_updates_by_batch(root, landing, order)
        state = os.path.join(scratch, f"state_{order}")
        base = load_daily(spark, data)
        half = len(files) // 2
        for path, frame in files[:half]:
            frame.to_parquet(path, index=False)
        stream = upsert.landed_stream(spark, landing, "daily_updates", upsert.DAILY_UPDATES, files_per_batch=3)
        upsert.apply_update_stream(spark, stream, base, state)
        for path, frame in files[half:]:
            frame.to_parquet(path, index=False)
        stream = upsert.landed_stream(spark, landing, "daily_updates", upsert.DAILY_UPDATES, files_per_batch=3)
        result = upsert.apply_update_stream(spark, stream, base, state)
        _same(result, expected)


def test_stream_daily_mean_equals_horizon_batch(spark, root, scratch):
    data = os.path.join(root, "odd")
    table = pq.read_table(os.path.join(data, "pollutant_readings.parquet")).to_pandas()
    table = table.sort_values("received_at")
    landing = os.path.join(scratch, "readings")
    os.makedirs(landing)
    chunks = 4
    size = math.ceil(len(table) / chunks)
    state = os.path.join(scratch, "state")
    for i in range(chunks):
        table.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(landing, f"pollutant_readings_{i}.parquet"),
                                                       index=False)
        stream = daily_mean.landed_stream(spark, landing, "pollutant_readings", daily_mean.READINGS, 1)
        result = daily_mean.run_daily_mean(spark, stream, state)
    expected = daily_pm25_mean(read_table(spark, data, "pollutant_readings"), within_horizon=True)
    _same(result, expected, rel=1e-9)


def test_stream_station_mean_any_arrival_order(spark, root, scratch):
    data = os.path.join(root, "odd")
    table = pq.read_table(os.path.join(data, "station_payloads.parquet")).to_pandas()
    table = table.sort_values("fetched_at", ascending=False)
    landing = os.path.join(scratch, "payloads")
    os.makedirs(landing)
    state = os.path.join(scratch, "state")
    for i, part in enumerate([table.iloc[: len(table) // 2], table.iloc[len(table) // 2:]]):
        # Land one half, run, stop; land the other half and restart from the same state.
        part.to_parquet(os.path.join(landing, f"station_payloads_{i}.parquet"), index=False)
        stream = station_mean.landed_stream(spark, landing, "station_payloads", station_mean.PAYLOADS, 1)
        result = station_mean.run_station_mean(spark, stream, state)
    from aerocast.plans.feeds import station_mean as batch_station_mean
    _same(result, batch_station_mean(spark, data))


def test_model_beats_mean_and_survives_reload(spark, root):
    data = os.path.join(root, "sf0.001")
    featured = feat.with_features(load_daily(spark, data))
    split = feat.with_split(feat.training_table(featured)).persist()
    fitted = mdl.fit(split, trees=10)
    test = mdl.score(fitted, split.where(F.col("split") == "test"))
    mean_target = split.where(F.col("split") == "train").agg(F.avg("target")).first()[0]
    errs = test.select(
        F.avg(F.abs(F.expm1("prediction") - F.expm1("target"))).alias("model"),
        F.avg(F.abs(F.lit(math.expm1(mean_target)) - F.expm1("target"))).alias("mean"),
    ).first()
    assert errs.model < errs.mean
    rt = model.model_bundle(spark, data)
    assert rt.where(~F.col("same")).count() == 0
    assert rt.select("feature_order").first()[0].split(",")[:2] == ["temp_2m_K", "dewpoint_K"]
    split.unpersist()


def test_forecast_laws(spark, root):
    data = os.path.join(root, "sf0.001")
    fc = model.forecast_next_day(spark, data).collect()
    assert fc
    for r in fc:
        assert r.pm25_low <= r.predicted_pm25 <= r.pm25_high and r.pm25_low >= 0
        assert r.prediction_date > r.feature_date


def test_interpolation_matches_pandas_example(spark):
    values = [None, 3.0, None, None, 9.0, None, 1.0, None, None]
    sdf = spark.createDataFrame([("S", pd.Timestamp("2024-01-01").date() + pd.Timedelta(days=i), 1.0, v)
                                 for i, v in enumerate(values)],
                                "site string, date date, pm25 double, AOD_055 double")
    from aerocast.operators.gaps import interpolate
    got = [r.AOD_055 for r in interpolate(sdf).orderBy("date").collect()]
    want = pd.Series(values, dtype=float).interpolate(limit_direction="both").tolist()
    assert got == want


def test_backtest_scores_hold_out_rows_only(spark, root):
    data = os.path.join(root, "sf0.001")
    bt = model.forecast_backtest(spark, data)
    split = feat.with_split(feat.training_table(feat.with_features(load_daily(spark, data))))
    assert bt.count() == split.where(F.col("split") == "test").count()
    scored = {(r.site, r.date): r.prediction for r in model.score_features(spark, data).collect()}
    for r in bt.limit(20).collect():
        assert r.target_date > r.feature_date
        assert math.isclose(round(math.expm1(scored[(r.site, r.feature_date)]) * 100) / 100, r.predicted_pm25,
                            abs_tol=0.011)
        assert r.band_hit == (r.predicted_category == r.observed_category)


def test_on_time_mean_equals_stream_rule(spark, root):
    data = os.path.join(root, "odd")
    impact = readings_plans.late_reading_impact(spark, data).select(
        "site", "date", F.col("pm25_on_time").alias("pm25"), F.col("n_on_time").alias("n_readings"))
    on_time = daily_pm25_mean(read_table(spark, data, "pollutant_readings"), within_horizon=True)
    _same(impact.where(F.col("n_readings") > 0), on_time.where(F.col("n_readings") > 0), rel=1e-9)


def test_band_accuracy_equals_brute_force_over_backtest(spark, root):
    data = os.path.join(root, "sf0.001")
    bt = model.forecast_backtest(spark, data).toPandas()
    want = {}
    for r in bt.itertuples():
        n, hits, errs = want.get((r.site, r.observed_category), (0, 0, []))
        want[(r.site, r.observed_category)] = (n + 1, hits + int(r.band_hit), errs + [r.abs_error])
    got = {(r.site, r.category): r for r in model.forecast_band_accuracy(spark, data).collect()}
    assert set(got) == set(want)
    for key, (n, hits, errs) in want.items():
        assert (got[key].n_days, got[key].n_hits) == (n, hits)
        assert math.isclose(got[key].hit_rate, hits / n) and math.isclose(got[key].mae, sum(errs) / n)


def test_sites_do_not_affect_each_other(spark, root):
    data = os.path.join(root, "odd")
    daily = load_daily(spark, data)
    one = daily.select("site").distinct().orderBy("site").first()[0]
    updates = read_table(spark, data, "daily_updates", upsert.DAILY_UPDATES)
    from aerocast.operators import merge
    together = merge.upsert(daily, merge.latest_supplied(updates)).where(F.col("site") == one)
    alone = merge.upsert(daily.where(F.col("site") == one),
                         merge.latest_supplied(updates.where(F.col("site") == one)))
    _same(together, alone)
    feats_together = feat.with_features(daily).where(F.col("site") == one)
    feats_alone = feat.with_features(daily.where(F.col("site") == one))
    _same(feats_together, feats_alone)


def test_lags_do_not_change_when_later_rows_change(spark, root):
    data = os.path.join(root, "odd")
    daily = load_daily(spark, data)
    cut = "2023-06-30"
    later_changed = daily.withColumn(
        "pm25", F.when(F.col("date") > F.lit(cut), F.col("pm25") * 3 + 1).otherwise(F.col("pm25"))
    ).withColumn("AOD_055", F.when(F.col("date") > F.lit(cut), F.lit(None)).otherwise(F.col("AOD_055")))
    cols = ["site", "date"] + [f"pm25_lag{k}" for k in range(1, 8)] + ["aod_lag1", "aod_lag2", "pm25_roll3",
                                                                        "pm25_roll7", "pm25_trend"]
    before = feat.with_features(daily).where(F.col("date") <= F.lit(cut)).select(*cols)
    after = feat.with_features(later_changed).where(F.col("date") <= F.lit(cut)).select(*cols)
    _same(before, after)


def test_refresh_reports_the_source_of_each_window_value(spark, root, scratch):
    data = os.path.join(root, "odd")
    out = os.path.join(scratch, "refresh")
    refreshed = jobs.refresh_daily(spark, data, "2025-01-01", output=out)
    report = spark.read.parquet(os.path.join(out, "sources"))
    n_sites = read_table(spark, data, "sites").count()
    assert report.count() == 7 * n_sites
    kinds = {r.aerosol_source for r in report.select("aerosol_source").distinct().collect()}
    assert kinds <= {"satellite", "stored", "carried_forward", None}
    weather = {r.weather_source for r in report.select("weather_source").distinct().collect()}
    assert weather <= {"grid", "point", None}
    window = refreshed.where(F.col("date").between("2024-12-25", "2024-12-31"))
    joined = window.join(report, ["site", "date"])
    assert joined.where(F.col("aerosol_source").isNotNull() & F.col("AOD_055").isNull()).count() == 0
    assert joined.where((F.col("weather_source") == "point") & F.col("temp_2m_K").isNull()).count() == 0
