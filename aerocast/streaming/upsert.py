"""Stream of landed update batches applied to the daily series.

The series is kept in parts by month, and a batch rewrites only the months it
touches.  It carries, for every measurement, the batch id that
supplied its value (``_b_<column>``).  A new value replaces the stored one
only when its batch is at least as new, with the larger value breaking a
tie inside one batch, so the result does not depend on the order or
grouping in which batches arrive, and re-applying a batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from aerocast.operators.merge import latest_supplied
from aerocast.plans.common import load_daily
from aerocast.schemas import DAILY, DAILY_UPDATES, KEY, MEASUREMENTS
from aerocast.sources.parts import PartedTable, parts_of
from aerocast.streaming.common import landed_stream, run_available, state_root, update_key

#: The daily columns, then the batch that supplied each measurement.
STORED = T.StructType([*DAILY, *[T.StructField(f"_b_{c}", T.LongType()) for c in MEASUREMENTS]])
BASE = "base"  # sorts before every batch


def with_provenance(series: DataFrame) -> DataFrame:
    """Stored rows with an unknown (NULL) supplying batch for every value."""
    return series.select(*KEY, *MEASUREMENTS, *[F.lit(None).cast("long").alias(f"_b_{c}") for c in MEASUREMENTS])


def merge_supplied(current: DataFrame, supplied: DataFrame) -> DataFrame:
    """Keep, per key and column, the value of the newest supplying batch."""
    old = current.select(*KEY, *[F.col(c).alias(f"_o_{c}") for c in MEASUREMENTS],
                         *[F.col(f"_b_{c}").alias(f"_ob_{c}") for c in MEASUREMENTS])
    new = supplied.select(*KEY, *[F.col(c).alias(f"_n_{c}") for c in MEASUREMENTS],
                          *[F.col(f"_b_{c}").alias(f"_nb_{c}") for c in MEASUREMENTS])
    joined = old.join(new, KEY, "full_outer")
    picks = []
    for c in MEASUREMENTS:
        o = F.when(F.col(f"_o_{c}").isNotNull(), F.struct(F.col(f"_ob_{c}").alias("b"), F.col(f"_o_{c}").alias("v")))
        n = F.when(F.col(f"_n_{c}").isNotNull(), F.struct(F.col(f"_nb_{c}").alias("b"), F.col(f"_n_{c}").alias("v")))
        picks.append(F.greatest(o, n).alias(c))
    chosen = joined.select(*KEY, *picks)
    return chosen.select(*KEY, *[F.col(c)["v"].alias(c) for c in MEASUREMENTS],
                         *[F.col(c)["b"].alias(f"_b_{c}") for c in MEASUREMENTS])


def apply_update_stream(spark: SparkSession, updates: DataFrame, base: DataFrame, state: str) -> DataFrame:
    """Apply every landed update batch to ``base``; return the series with all of them applied.

    ``base`` is written once, by the first run over ``state``.
    """
    series = PartedTable(spark, os.path.join(state, "series"), STORED)
    month = F.date_format("date", "yyyy-MM")

    def store(rows: DataFrame, key: str) -> None:
        folder = series.new_folder(key)
        series.finish(key, folder, series.write(rows, month, folder))

    def apply(batch: DataFrame, batch_id: int) -> None:
        key = update_key(batch_id)
        if any(u["update"] == key for u in series.updates()):
            return
        supplied = latest_supplied(batch)
        store(merge_supplied(series.read(parts_of(supplied, month)), supplied), key)

    if not series.updates():
        store(with_provenance(base), BASE)
    run_available(updates, state, apply)
    return series.read().select(*KEY, *MEASUREMENTS)


def stream_upsert(spark: SparkSession, data_dir: str, state: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Daily series after applying every landed ``daily_updates`` file as a stream.

    Running it again applies only files that have landed since.
    """
    updates = landed_stream(spark, data_dir, "daily_updates", DAILY_UPDATES, files_per_batch)
    return apply_update_stream(spark, updates, load_daily(spark, data_dir), state or state_root(spark, "stream_upsert", data_dir))
