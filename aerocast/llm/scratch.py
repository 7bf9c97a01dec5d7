"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.session import new_run_dir


class Scratch:
    """Tables written once and read back, so that a lost executor never costs their lineage.

    Drop a table as soon as nothing that is returned depends on it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, new_run_dir(spark, job)
        self._made: set[str] = set()

    def write(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path, compression=compression)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote."""
        for name in names:
            self._made.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
