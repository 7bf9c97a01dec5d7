"""First forecasts for sites without a history of their own."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerocast.functions import aqi
from aerocast.operators import features as feat
from aerocast.operators import forecast as fc
from aerocast.operators import gaps
from aerocast.operators import model as mdl
from aerocast.plans.common import DEFAULT_AS_OF, as_date
from aerocast.plans.features import featured_daily
from aerocast.plans.series import assembled_rows
from aerocast.schemas import DAILY, FEATURES, KEY, MEASUREMENTS
from aerocast.session import new_run_dir
from aerocast.sources.snapshots import materialize, read_snapshot, stored, write_snapshot
from aerocast.sources.tables import read_table

FEED_DAYS = 14
GROUPS = 5


def first_series(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """The two weeks before ``as_of`` of every site, from the feeds alone, in the layout of a stored series."""
    rows = assembled_rows(spark, data_dir, as_of - dt.timedelta(days=FEED_DAYS), as_of - dt.timedelta(days=1))
    return gaps.interpolate(rows).select(*KEY, *MEASUREMENTS)


def dealt_sites(sites: DataFrame) -> DataFrame:
    """Each site with one of ``GROUPS`` groups of nearly equal size.

    The sites are numbered in one task: one short text for each, far fewer than days or readings.
    """
    return sites.select("site", ((F.row_number().over(Window.orderBy("site")) - 1) % GROUPS).alias("group"))


def forecast_new_site(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Forecast each site's next day as if it were new: with a series from the feeds and a model from other sites.

    The sites are dealt into groups, and a group's model learns from all sites outside
    it.  The error band is the error of these models on their own groups' test days.
    The new series is written as a snapshot to ``<output>/daily``.
    """
    as_of, root = as_date(as_of), output or new_run_dir(spark, "new_sites")
    series = read_snapshot(spark, write_snapshot(first_series(spark, data_dir, as_of), os.path.join(root, "daily")), DAILY)
    groups = dealt_sites(read_table(spark, data_dir, "sites"))
    latest = materialize(feat.latest_complete(feat.with_features(series), extra=FEATURES).join(groups, "site"), os.path.join(root, "latest"))
    known = feat.with_split(feat.training_table(featured_daily(spark, data_dir))).join(groups, "site", "left")
    with stored(known, "new_sites") as split:
        def scored(group: int) -> DataFrame | None:
            others = split.where(~F.col("group").eqNullSafe(F.lit(group)))
            if others.where("split = 'train'").isEmpty():
                return None
            model = mdl.fit(others)
            tested = mdl.score(model, split.where((F.col("group") == group) & (F.col("split") == "test")))
            ahead = mdl.score(model, latest.where(F.col("group") == group))
            return (tested.select("site", F.lit(None).cast("date").alias("feature_date"), "prediction", "target")
                    .unionByName(ahead.select("site", "feature_date", "prediction"), allowMissingColumns=True))

        used = [r["group"] for r in groups.select("group").distinct().collect()]
        parts = [p for p in mdl.fit_each(spark, scored, used) if p is not None]
        empty = spark.createDataFrame([], "site string, feature_date date, prediction double, target double")
        rows = materialize(reduce(DataFrame.unionByName, parts, empty), os.path.join(root, "scored"))
    error = F.abs(F.exp("prediction") - F.exp("target"))
    mae = rows.where(F.col("feature_date").isNull()).agg(F.avg(error)).first()[0]
    ahead = rows.where(F.col("feature_date").isNotNull()).select(
        "site", "feature_date", F.col("prediction").alias("log_prediction"), F.lit(mae).cast("double").alias("mae"))
    banded = ahead.select("site", F.lit(as_of).alias("prediction_date"), "feature_date", *fc.interval_columns(), "mae")
    return banded.select("site", "prediction_date", "feature_date", "predicted_pm25", "pm25_low", "pm25_high",
                         "predicted_aqi", aqi.category("predicted_aqi").alias("category"), "mae")
