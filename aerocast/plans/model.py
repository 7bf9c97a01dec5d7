"""Jobs with the trained forecaster: training, scoring, next-day forecast."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerocast.operators import features as feat
from aerocast.functions import aqi
from aerocast.operators import forecast as fc
from aerocast.operators import model as mdl
from aerocast.operators.metrics import finish_metrics, metric_aggregates, regression_metrics
from aerocast.plans.common import DEFAULT_AS_OF, as_date, load_daily
from aerocast.plans.features import featured_daily
from aerocast.plans.jobs import refresh_daily
from aerocast.schemas import FEATURES
from aerocast.session import new_run_dir, shared_dir, state_key
from aerocast.sources.parts import PartedTable
from aerocast.sources.snapshots import RunLog, materialize, stored

HORIZONS = range(1, 8)  # days ahead of the weekly outlook
FORECAST = ("site string, prediction_date date, last_data_date date, feature_date date, predicted_pm25 double, pm25_low double, "
            "pm25_high double, predicted_aqi int, aqi_low int, aqi_high int, category string, color string, transition_message string")
COMPARISON = ("model string, n_train long, last_train_date date, n_test long, mae double, rmse double, r2 double, chosen boolean")


#: Bundles fitted on the chronological training split, whose test rows stay out of sample.
SPLIT = "split"
#: Bundles that ``retrain_forecaster`` put into service; they know all but the newest days.
RETRAINED = "retrained"


def _bundles(spark: SparkSession, data_dir: str, bundle: str | None = None) -> RunLog:
    """The bundles of one data folder, whatever their settings: the newest is in service."""
    return RunLog(spark, bundle or os.path.join(shared_dir(spark), "forecaster", state_key(data_dir)))


def put_into_service(log: RunLog, kind: str, model: PipelineModel, metrics: DataFrame) -> str:
    """Save a bundle; scoring jobs load it from now on."""
    path = os.path.join(log.root, kind, uuid.uuid4().hex)
    mdl.save_bundle(model, metrics, path)
    log.record(dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds"), path)
    return path


def trained_bundle(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES, step: float = mdl.DEFAULT_STEP,
                   bundle: str | None = None, retrain: bool = False, kind: str | None = None):
    """Load the bundle in service for this data folder; train and save one if there is none, or to ``retrain``.

    Scoring jobs share the bundle, so the model is fitted once and loaded
    once per job rather than per site.  With ``kind`` only such bundles count.
    """
    log = _bundles(spark, data_dir, bundle)
    done = {at: path for at, path in log.completed().items() if kind is None or os.path.basename(os.path.dirname(path)) == kind}
    if done and not retrain:
        return mdl.load_bundle(spark, done[max(done)])
    # The split rows feed the fit and both metric passes: build them once.
    with stored(feat.with_split(feat.training_table(featured_daily(spark, data_dir))), "training_rows") as split:
        if split.where(F.col("split") == "train").isEmpty():
            raise ValueError(f"no complete training rows in {data_dir}; the forecaster cannot be trained")
        model = mdl.fit(split, trees, step)
        path = put_into_service(log, SPLIT, model, mdl.holdout_metrics(model, split))
    return mdl.load_bundle(spark, path)


def train_forecaster(spark: SparkSession, data_dir: str, trees: int = mdl.DEFAULT_TREES,
                     step: float = mdl.DEFAULT_STEP) -> DataFrame:
    """Per-site hold-out metrics of the boosted-tree forecaster (always trained anew and saved as a bundle)."""
    _, _, metrics = trained_bundle(spark, data_dir, trees, step, retrain=True)
    return metrics


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale next-day prediction of every complete feature row."""
    model, _, _ = trained_bundle(spark, data_dir)
    rows = feat.complete_rows(featured_daily(spark, data_dir))
    return mdl.score(model, rows).select("site", "date", "prediction")


def next_day_records(model: PipelineModel, metrics: DataFrame, series: DataFrame) -> DataFrame:
    """Per site of ``series``: tomorrow's forecast from its newest complete row, with a +/- hold-out MAE band."""
    latest = feat.latest_complete(feat.with_features(series), extra=FEATURES)
    scored = mdl.score(model, latest).withColumnRenamed("prediction", "log_prediction")
    return fc.forecast_record(scored.select("site", "last_date", "feature_date", "log_prediction"),
                              metrics.select("site", "mae"))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: tomorrow's forecast from the trained model with a +/- hold-out MAE band."""
    model, _, metrics = trained_bundle(spark, data_dir)
    return next_day_records(model, metrics, load_daily(spark, data_dir))


def nightly_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, state: str | None = None) -> DataFrame:
    """The daily run: refresh the series from all feeds, forecast the next day from it and publish the forecasts.

    Forecasts are published to a table kept across run days, in which a repeated
    run replaces its own day.  The refreshed series is a new snapshot; the model is
    the bundle in service and is not retrained.
    """
    root, day = state or os.path.join(shared_dir(spark), "nightly", state_key(data_dir)), as_date(as_of).isoformat()
    published = PartedTable(spark, os.path.join(root, "forecasts"), FORECAST)
    attempt = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    model, _, metrics = trained_bundle(spark, data_dir)
    series = refresh_daily(spark, data_dir, as_of, output=os.path.join(root, f"as_of={day}", uuid.uuid4().hex))
    published.replace(next_day_records(model, metrics, series), day, attempt)
    return published.read({day})


def retrain_forecaster(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, test_days: int = 90) -> DataFrame:
    """Compare the model of the usual training split with one that knows all but the newest days.

    Both are tested on the ``test_days`` days before ``as_of``, which neither has
    seen, and the better one goes into service.  One row per model.
    """
    as_of = as_date(as_of)
    before = feat.with_split(feat.training_table(featured_daily(spark, data_dir))).where(F.col("date") < F.lit(as_of))
    old = F.col("date") < F.lit(as_of - dt.timedelta(days=test_days))
    known = {"current": old & (F.col("split") == "train"), "candidate": old}
    models = {}
    with stored(before, "training_rows") as rows:
        def compared(name: str) -> tuple:
            fitted = rows.where(known[name])
            n, last = fitted.agg(F.count("*"), F.max("date")).first()
            models[name] = mdl.fit(fitted.withColumn("split", F.lit("train"))) if n else None
            tested = mdl.score(models[name], rows.where(~old)) if n else rows.where(~old).withColumn("prediction", F.lit(None).cast("double"))
            m = tested.agg(*metric_aggregates()).select(*finish_metrics()).first()
            return name, n, last, m.n, m.mae, m.rmse, m.r2

        results = mdl.fit_each(spark, compared, known)
        if not models["candidate"]:
            raise ValueError(f"no complete training rows before the last {test_days} days in {data_dir}")
        mae = {r[0]: r[4] for r in results}
        better = mae["candidate"] is not None and (mae["current"] is None or mae["candidate"] < mae["current"])
        chosen = "candidate" if better or not models["current"] else "current"
        split = rows.withColumn("split", F.when(known[chosen], "train").when(~old, "test"))
        put_into_service(_bundles(spark, data_dir), RETRAINED, models[chosen], mdl.holdout_metrics(models[chosen], split))
    return spark.createDataFrame([(*r, r[0] == chosen) for r in results], COMPARISON)


def forecast_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and each of the next seven days: a forecast with an error band fit for its distance.

    Every distance has its own target, model and hold-out error.
    """
    known = feat.with_features(load_daily(spark, data_dir)).select("*", *feat.target_columns(HORIZONS))
    known = known.select("*", *[feat.split_column(feat.all_present([*FEATURES, f"target{h}"])).alias(f"split{h}") for h in HORIZONS])
    root = new_run_dir(spark, "forecast_week")
    with stored(known, "featured_rows") as series:
        latest = materialize(feat.latest_complete(series, extra=FEATURES), os.path.join(root, "latest"))

        def outlook(h: int) -> DataFrame:
            split = series.where(F.col(f"split{h}").isNotNull()).select(
                "site", "date", *feat.feature_columns(), F.col(f"target{h}").alias("target"), F.col(f"split{h}").alias("split"))
            model = mdl.fit(split)
            tested = regression_metrics(mdl.score(model, split.where(F.col("split") == "test"))).select("site", "mae")
            scored = mdl.score(model, latest).withColumnRenamed("prediction", "log_prediction")
            return (scored.join(tested, "site", "left").withColumn("horizon", F.lit(h))
                    .select("site", "horizon", "last_date", "feature_date", "mae", "log_prediction"))

        rows = reduce(DataFrame.unionByName, mdl.fit_each(spark, outlook, HORIZONS))
        rows = materialize(rows, os.path.join(root, "outlook"))
    banded = rows.select("site", "horizon", F.date_add("last_date", F.col("horizon")).alias("prediction_date"), "feature_date",
                         *fc.interval_columns(), "mae")
    return banded.select("site", "horizon", "prediction_date", "feature_date", "predicted_pm25", "pm25_low", "pm25_high",
                         "predicted_aqi", aqi.category("predicted_aqi").alias("category"), "mae")


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the saved bundle: every complete row scored by the fitted model and by the reloaded one.

    ``same`` is true when the reloaded bundle predicts exactly as the model
    did before saving; ``feature_order`` is the order the bundle recorded.
    """
    with stored(feat.with_split(feat.training_table(featured_daily(spark, data_dir))), "training_rows") as split:
        model = mdl.fit(split)
        path = os.path.join(shared_dir(spark), "bundle_round_trip", uuid.uuid4().hex)
        mdl.save_bundle(model, mdl.holdout_metrics(model, split), path)
    rows = feat.complete_rows(featured_daily(spark, data_dir))
    before = mdl.score(model, rows).select("site", "date", F.col("prediction").alias("prediction"))
    reloaded, order, _ = mdl.load_bundle(spark, path)
    after = mdl.score(reloaded, rows).select("site", "date", F.col("prediction").alias("reloaded_prediction"))
    joined = before.join(after, ["site", "date"])
    return joined.select(
        "site", "date", "prediction", "reloaded_prediction",
        (F.col("prediction") == F.col("reloaded_prediction")).alias("same"),
        F.lit(",".join(order)).alias("feature_order"),
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and hold-out day: the model's next-day forecast against the observed value.

    Only 'test' rows of the chronological split are scored, so every
    forecast is out of sample.  ``band_hit`` tells whether the forecast AQI
    band equals the observed one.
    """
    model_, _, _ = trained_bundle(spark, data_dir, kind=SPLIT)
    featured = featured_daily(spark, data_dir).withColumn(
        "target_date", F.lead("date").over(Window.partitionBy("site").orderBy("date")))
    split = feat.with_split(feat.training_table(featured))
    test = split.where(F.col("split") == "test")
    scored = mdl.score(model_, test).join(featured.select("site", "date", "target_date"), ["site", "date"])
    predicted = aqi.round2_half_even(F.expm1("prediction"))
    observed = aqi.round2_half_even(F.expm1("target"))
    out = scored.select(
        "site", F.col("date").alias("feature_date"), "target_date",
        predicted.alias("predicted_pm25"), observed.alias("observed_pm25"),
    )
    out = out.select(
        "*",
        aqi.round_half_even_int("predicted_pm25").alias("predicted_aqi"),
        aqi.round_half_even_int("observed_pm25").alias("observed_aqi"),
        F.abs(F.col("predicted_pm25") - F.col("observed_pm25")).alias("abs_error"),
    )
    return out.select(
        "*",
        aqi.category("predicted_aqi").alias("predicted_category"),
        aqi.category("observed_aqi").alias("observed_category"),
    ).withColumn("band_hit", F.col("predicted_category") == F.col("observed_category"))


def forecast_band_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and observed AQI band: hold-out days, days whose forecast band was right, and the hit rate."""
    bt = forecast_backtest(spark, data_dir)
    agg = bt.groupBy("site", F.col("observed_category").alias("category")).agg(
        F.count(F.lit(1)).alias("n_days"), F.count(F.when(F.col("band_hit"), True)).alias("n_hits"),
        F.avg("abs_error").alias("mae"),
    )
    return agg.withColumn("hit_rate", F.col("n_hits") / F.col("n_days"))
