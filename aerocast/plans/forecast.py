"""Forecast jobs with the persistence stand-in predictor (the 3-day rolling mean).

The stand-in's log prediction is ln(1 + pm25_roll3), so these jobs run
the whole forecast path without a trained model.  The model-based jobs
are in ``aerocast.plans.model``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.operators import features as feat
from aerocast.operators import forecast as fc
from aerocast.operators.metrics import finish_metrics, metric_aggregates
from aerocast.schemas import FEATURES
from aerocast.plans.features import featured_daily


def baseline_summary(featured: DataFrame) -> DataFrame:
    """Per site, in one aggregation: newest complete row, last stored day and hold-out metrics.

    The split is computed with running counts in the series window and the
    metrics only over 'test' rows, so the daily table is scanned and
    shuffled once for the whole forecast.
    """
    flagged = feat.with_split_flags(featured).withColumn("prediction", F.log1p("pm25_roll3"))
    complete = feat.all_present(FEATURES)
    latest = F.max(F.when(complete, F.struct(F.col("date").alias("d"), F.col("prediction").alias("p"))))
    agg = flagged.groupBy("site").agg(
        latest.alias("_latest"), F.max("date").alias("last_date"),
        *metric_aggregates(where=F.col("split") == "test"),
    )
    return agg.select(
        "site", "last_date",
        F.col("_latest.d").alias("feature_date"), F.col("_latest.p").alias("log_prediction"),
        *finish_metrics(),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site hold-out MAE, RMSE and R^2 of the stand-in predictor."""
    summary = baseline_summary(featured_daily(spark, data_dir))
    return summary.where(F.col("n") > 0).select("site", "n", "mae", "rmse", "r2")


def prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: the stand-in estimate with a band of +/- its hold-out MAE."""
    summary = baseline_summary(featured_daily(spark, data_dir))
    ready = summary.where(F.col("feature_date").isNotNull() & F.col("mae").isNotNull())
    return ready.select("site", *fc.interval_columns())


def forecast_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's forecast record per site with the stand-in predictor."""
    summary = baseline_summary(featured_daily(spark, data_dir))
    return fc.record_columns(summary.where(F.col("feature_date").isNotNull()))
