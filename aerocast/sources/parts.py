"""A table split by a calendar value, of which an update rewrites only the parts it touches.

Every update writes its parts to a folder of its own and then adds one row to a
log, so a part is always supplied by the newest finished update that holds it.
An update that stopped halfway has no row and is never read.  Parts are days or
months, so their number is bounded by the calendar.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

LOG = "update string, folder string, parts array<string>"
PART = "part"


class PartedTable:
    """The current rows of a table and the log of its updates, below ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark, self.root = spark, root
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self._log = os.path.join(root, "_updates")

    def updates(self) -> list[Row]:
        """Finished updates, oldest first: one small row each."""
        try:
            return sorted(self.spark.read.schema(LOG).parquet(self._log).collect(), key=lambda r: r["update"])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def current(self) -> dict[str, str]:
        """Part -> folder of the update that supplies it."""
        return {part: row["folder"] for row in self.updates() for part in row["parts"]}

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """Current rows, of all parts or of some; only their files are listed and read."""
        paths = [os.path.join(folder, f"{PART}={p}") for p, folder in self.current().items() if parts is None or p in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def new_folder(self, update: str) -> str:
        """A folder for one attempt at an update."""
        return os.path.join(self.root, "updates", f"{update}-{uuid.uuid4().hex}")

    def write(self, rows: DataFrame, part: Column, folder: str) -> set[str]:
        """Write rows to ``folder``, split by the text ``part``; they count once ``finish`` is called.  Returns the parts."""
        split = rows.select(*self.schema.fieldNames(), part.alias(PART)).hint("rebalance", PART)
        split.write.mode("errorifexists").partitionBy(PART).parquet(folder)
        written = self.spark.read.schema(StructType([*self.schema, StructField(PART, StringType())])).parquet(folder)
        return parts_of(written, F.col(PART))

    def replace(self, rows: DataFrame, part: str, update: str) -> None:
        """Make ``rows``, which may be none, the whole content of one part."""
        folder = self.new_folder(update)
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(os.path.join(folder, f"{PART}={part}"))
        self.finish(update, folder, {part})

    def finish(self, update: str, folder: str, parts: set[str]) -> None:
        row = self.spark.createDataFrame([(update, folder, sorted(parts))], LOG)
        row.coalesce(1).write.mode("append").parquet(self._log)


def parts_of(rows: DataFrame, part: Column) -> set[str]:
    """The parts that rows belong to (a handful of calendar values)."""
    return {r[0] for r in rows.select(part).distinct().collect()}
