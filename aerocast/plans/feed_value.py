"""What each group of features is worth to the forecaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.operators import features as feat
from aerocast.operators import model as mdl
from aerocast.operators.metrics import finish_metrics, metric_aggregates
from aerocast.plans.features import featured_daily
from aerocast.schemas import FEATURES, INT_FEATURES, WEATHER
from aerocast.sources.snapshots import stored

#: Features that a forecaster loses without a feed.
FEEDS = {
    "none": [],
    "weather": WEATHER,
    "aerosol": ["AOD_055", "aod_lag1", "aod_lag2"],
    "pm25_history": [f for f in FEATURES if f.startswith("pm25_")],
    "calendar": INT_FEATURES,
}
RESULT = ("left_out string, n_features int, n_train long, n_test long, mae double, rmse double, r2 double, mae_rise double")


def feed_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error over all sites of a forecaster that lacks one feed, for each feed, and its rise.

    The models are compared and dropped; the one in service stays.
    """
    with stored(feat.with_split(feat.training_table(featured_daily(spark, data_dir))), "feed_value") as split:
        n_train = split.where("split = 'train'").count()
        if not n_train:
            raise ValueError(f"no complete training rows in {data_dir}; there is nothing to compare")

        def without(feed: str) -> tuple:
            features = [f for f in FEATURES if f not in FEEDS[feed]]
            tested = mdl.score(mdl.fit(split, features=features), split.where(F.col("split") == "test"))
            m = tested.agg(*metric_aggregates()).select(*finish_metrics()).first()
            return feed, len(features), n_train, m.n, m.mae, m.rmse, m.r2

        rows = mdl.fit_each(spark, without, FEEDS)
    full = rows[0][4]
    return spark.createDataFrame([(*r, None if full is None else r[4] - full) for r in rows], RESULT)
