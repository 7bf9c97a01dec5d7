"""Fits and stored rows take as many tasks as their rows ask for."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from aerocast.operators import features as feat
from aerocast.operators import model as mdl
from aerocast.operators import readings as rd
from aerocast.sources.snapshots import stored


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def training_rows(spark, n=300):
    rng = random.Random(2)
    rows = [(f"s{i % 3}", dt.date(2024, 1, 1) + dt.timedelta(days=i), "train", rng.random(), rng.random()) for i in range(n)]
    table = spark.createDataFrame(rows, "site string, date date, split string, a double, b double")
    return table.withColumn("target", F.col("a") + F.col("b"))


def test_a_fit_takes_few_tasks_however_many_shuffle_partitions(spark, many_partitions):
    rows = training_rows(spark).repartition("date").persist()
    spark.sparkContext.setJobGroup("few tasks", "a fit")
    try:
        mdl.fit(rows, trees=3, features=["a", "b"])
        status = spark.sparkContext.statusTracker()
        stages = {s for j in status.getJobIdsForGroup("few tasks") for s in status.getJobInfo(j).stageIds}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        rows.unpersist()
    assert 20 < sum(info.numCompletedTasks for info in map(status.getStageInfo, stages) if info) < 400


def test_rows_are_dealt_by_their_number(spark, monkeypatch):
    rows = training_rows(spark)
    assert mdl.dealt_rows(rows).rdd.getNumPartitions() == 1 and mdl.dealt_rows(rows.limit(0)).count() == 0
    monkeypatch.setattr(mdl, "FIT_ROWS", 70)
    assert mdl.dealt_rows(rows).rdd.getNumPartitions() == 5 and mdl.dealt_rows(rows).count() == 300


def test_a_fit_is_the_same_however_its_rows_lie(spark):
    rows = training_rows(spark)
    fits = [mdl.fit(r, trees=3, features=["a", "b"]) for r in (rows.repartition(7), rows.orderBy(F.desc("b")).coalesce(1))]
    first, second = ([r.prediction for r in mdl.score(m, rows).orderBy("date").collect()] for m in fits)
    assert first == pytest.approx(second, rel=1e-9)


def test_stored_rows_lie_in_few_partitions_and_are_deleted(spark, many_partitions):
    with stored(training_rows(spark).groupBy("site", "date").count(), "test") as rows:
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))
        assert rows.count() == 300 and rows.rdd.getNumPartitions() <= 4 and os.path.exists(folder)
    assert not os.path.exists(folder)


def test_split_within_a_series_is_that_of_its_usable_rows(spark):
    rows = training_rows(spark).drop("split").withColumn("usable", F.col("a") > 0.3)
    whole = rows.withColumn("split", feat.split_column(F.col("usable")))
    wanted = {(r.site, r.date): r.split for r in feat.with_split(rows.where("usable")).collect()}
    assert {(r.site, r.date): r.split for r in whole.where("split is not null").collect()} == wanted
    assert set(wanted.values()) == {"train", "test"}


def test_readings_of_one_file_are_dealt_before_they_are_collapsed(spark):
    columns = "site string, station string, ts timestamp, pollutant string, value double, received_at timestamp"
    plan = rd.distinct_readings(spark.createDataFrame([], columns))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Aggregate") < plan.find("RebalancePartitions")
