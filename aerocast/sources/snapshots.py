"""Snapshots of the daily series and the run log of incremental jobs.

A snapshot is written to a path that does not exist yet, so the previous
snapshot stays readable until the new one is complete.  The run log is a
small Parquet table appended to only after a snapshot is written; it says
which runs are done, so a repeated or resumed run skips them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from aerocast.schemas import CSV_HEADER, DAILY, KEY, MEASUREMENTS
from aerocast.session import new_run_dir

RUN_LOG = T.StructType([
    T.StructField("run_key", T.StringType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])


#: Options that keep spaces, quotes and line breaks of text in CSV files.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write rows ordered by site and date within each file to a new path."""
    df.sortWithinPartitions(*KEY).write.mode("errorifexists").parquet(path)
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a new Parquet folder and return it read back.

    Used for small intermediates that feed more than one output: the
    written table cuts the lineage and is computed exactly once, where an
    uncached eager ``checkpoint()`` would compute it twice.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` written once for many passes, and deleted at the end.

    A persisted table keeps one partition for each of the session's shuffle partitions, however
    few its rows; a written one is read in as many tasks as its size asks for.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    try:
        yield materialize(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType = DAILY) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> str:
    """Write the series as CSV with the forecasting scripts' header and layout.

    Rows are range-partitioned and sorted by site, then date, so the part
    files are written in parallel and their concatenation in name order is
    ordered by site and date.  Each part starts with the header line; dates
    are yyyy-MM-dd, NULL is an empty field and doubles are written in a
    form that reads back to the same value.
    """
    cols = [F.col("site"), F.col("date")] + [F.col(c) for c in MEASUREMENTS]
    out = df.select(*cols).toDF(*CSV_HEADER).orderBy("site", "date")
    out.write.mode("errorifexists").options(**CSV_TEXT).option("dateFormat", "yyyy-MM-dd").csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with its header and declared types; PM2.5 becomes pm25."""
    schema = T.StructType(
        [T.StructField("site", T.StringType()), T.StructField("date", T.DateType())]
        + [T.StructField(c, T.DoubleType()) for c in CSV_HEADER[2:]]
    )
    df = spark.read.schema(schema).options(**CSV_TEXT).option("multiLine", True).option("enforceSchema", False).csv(path)
    return df.toDF("site", "date", *MEASUREMENTS)


class RunLog:
    """Completed runs of an incremental job, kept beside its snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.path = os.path.join(root, "_runs")

    def completed(self) -> dict[str, str]:
        """run key -> snapshot path of every finished run (a small, bounded table)."""
        try:
            rows = self.spark.read.schema(RUN_LOG).parquet(self.path).select("run_key", "snapshot").collect()
        except AnalysisException:
            return {}
        return {r["run_key"]: r["snapshot"] for r in rows}

    def record(self, run_key: str, snapshot: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(run_key, snapshot, now)], RUN_LOG)
        row.coalesce(1).write.mode("append").parquet(self.path)
