"""The boosted-tree forecaster: training, scoring and the saved bundle.

One model is fitted across all sites on the next-day log PM2.5 target,
using only each site's chronological training rows.  The bundle is a
folder holding the fitted PipelineModel (its VectorAssembler fixes the
feature order) and the per-site hold-out metrics as Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.operators.metrics import regression_metrics
from aerocast.schemas import FEATURES

# Tree settings: depth 5, at least 5 rows per leaf, 80% row and feature
# sampling, seed 42.  The step size is raised from 0.02 because far fewer
# trees than the original 1,500 are fitted.
DEFAULT_TREES = 20
TREE_SETTINGS = dict(
    maxDepth=5,
    minInstancesPerNode=5,
    subsamplingRate=0.8,
    featureSubsetStrategy="0.8",
    lossType="squared",
    seed=42,
)
DEFAULT_STEP = 0.1
PARALLEL_FITS = 8
#: Training rows that one task works on. Each tree takes several short passes over them, so tasks with few rows only cost time.
FIT_ROWS = 100_000
T, R = TypeVar("T"), TypeVar("R")


def forecaster(trees: int = DEFAULT_TREES, step: float = DEFAULT_STEP, features: list[str] = FEATURES) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    gbt = GBTRegressor(featuresCol="features", labelCol="target", predictionCol="prediction",
                       maxIter=trees, stepSize=step, **TREE_SETTINGS)
    return Pipeline(stages=[assembler, gbt])


def fit(split_rows: DataFrame, trees: int = DEFAULT_TREES, step: float = DEFAULT_STEP,
        features: list[str] = FEATURES) -> PipelineModel:
    """Fit on the 'train' rows only (the boosting loop caches its own input)."""
    train = dealt_rows(split_rows.where(F.col("split") == "train")).select(*features, "target")
    return forecaster(trees, step, features).fit(train)


def dealt_rows(rows: DataFrame) -> DataFrame:
    """The rows in as many partitions as their number asks for, whatever the session's shuffle partitions.

    Rows are dealt and ordered by site and date: row sampling goes by partition and place, so a
    repeated fit draws the same rows.
    """
    parts = max(1, -(-rows.count() // FIT_ROWS))
    return rows.repartition(parts, "site", "date").sortWithinPartitions("site", "date")


def fit_each(spark: SparkSession, job: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Run a fitting job for each item, a few at a time: one fit keeps only a part of a cluster busy."""
    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(inheritable_thread_target(spark)(job), items)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Log-scale prediction of each feature row, without the assembled vector."""
    return model.transform(rows).drop("features")


def holdout_metrics(model: PipelineModel, split_rows: DataFrame) -> DataFrame:
    """Per site with a test row: train and test counts and MAE, RMSE, R^2 in PM2.5 units."""
    counts = split_rows.groupBy("site").agg(
        F.count(F.when(F.col("split") == "train", True)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", True)).alias("n_test"),
    )
    tested = score(model, split_rows.where(F.col("split") == "test"))
    m = regression_metrics(tested)
    return m.join(counts, "site").select(
        "site", F.col("n_train").cast("long"), F.col("n_test").cast("long"), "mae", "rmse", "r2"
    )


def save_bundle(model: PipelineModel, metrics: DataFrame, path: str) -> None:
    """Write model and metrics together; the marker file is written last."""
    model.write().save(os.path.join(path, "model"))
    metrics.write.mode("errorifexists").parquet(os.path.join(path, "metrics"))


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str], DataFrame]:
    """Model, its feature order and its metrics table."""
    model = PipelineModel.load(os.path.join(path, "model"))
    order = list(model.stages[0].getInputCols())
    metrics = spark.read.parquet(os.path.join(path, "metrics"))
    return model, order, metrics
