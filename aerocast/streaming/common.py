"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerocast.session import require_utc, shared_dir, state_key


def landed_stream(spark: SparkSession, folder: str, table: str, schema: StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream of the files of ``table`` landing in ``folder``: files or folders named ``<table>*.parquet``."""
    require_utc(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, f"{table}*.parquet"))


def run_available(df: DataFrame, state: str, handler, output_mode: str = "append") -> None:
    """Process everything that has landed with ``handler(batch_df, batch_id)``, then stop."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", os.path.join(state, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def state_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a stream over one data folder keeps its progress, so that its next run goes on from there."""
    return os.path.join(shared_dir(spark), job, state_key(data_dir))


def update_key(batch_id: int) -> str:
    """Name of a micro-batch; names sort like the batches."""
    return f"batch={batch_id:012d}"
