"""Model features of the daily series.

Shifts count rows, not days: after a missing day "lag 1" is older than
yesterday (see ``aerocast.operators.gaps.calendar_lags`` for day-based
lags).  Every shift and rolling frame uses the same per-site window spec,
so Spark plans a single sort and a single Window operator for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from aerocast.schemas import FEATURES, INT_FEATURES

PM25_LAGS = 7
AOD_LAGS = 2
ROLLING = (3, 7)
# Month sets of the seasonal flags; November is both winter and post-monsoon.
WINTER_MONTHS = [11, 12, 1, 2]
MONSOON_MONTHS = [7, 8, 9]
POST_MONSOON_MONTHS = [10, 11]
TRAIN_FRACTION_NUM, TRAIN_FRACTION_DEN = 4, 5  # first 80% of rows train


def series_window(site: str = "site", date: str = "date"):
    return Window.partitionBy(site).orderBy(date)


def lag_columns(w=None) -> list[Column]:
    w = w if w is not None else series_window()
    cols = [F.lag("pm25", k).over(w).alias(f"pm25_lag{k}") for k in range(1, PM25_LAGS + 1)]
    cols += [F.lag("AOD_055", k).over(w).alias(f"aod_lag{k}") for k in range(1, AOD_LAGS + 1)]
    return cols


def rolling_mean(c: str, n: int, w=None) -> Column:
    """Mean of the current row and the n-1 before it; NULL unless all n exist and are non-null."""
    w = w if w is not None else series_window()
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def rolling_columns(w=None) -> list[Column]:
    return [rolling_mean("pm25", n, w).alias(f"pm25_roll{n}") for n in ROLLING]


def trend_column(w=None) -> Column:
    w = w if w is not None else series_window()
    return (F.lag("pm25", 1).over(w) - F.lag("pm25", 3).over(w)).alias("pm25_trend")


def target_column(w=None, ahead: int = 1) -> Column:
    """ln(1 + PM2.5) of the next row, or of that ``ahead`` rows later; NULL without a value or when 1 + PM2.5 <= 0."""
    w = w if w is not None else series_window()
    nxt = F.lead("pm25", ahead).over(w)
    return F.when(nxt > -1.0, F.log1p(nxt)).alias("target")


def target_columns(distances) -> list[Column]:
    """``target<h>`` for each distance ``h`` in rows."""
    return [target_column(ahead=h).alias(f"target{h}") for h in distances]


def calendar_columns(date: str = "date") -> list[Column]:
    return [
        F.month(date).alias("month"),
        F.dayofyear(date).alias("day_of_year"),
        F.weekday(date).alias("day_of_week"),  # Monday = 0
    ]


def season_columns(date: str = "date") -> list[Column]:
    m = F.month(date)
    return [
        m.isin(WINTER_MONTHS).cast("int").alias("is_winter"),
        m.isin(MONSOON_MONTHS).cast("int").alias("is_monsoon"),
        m.isin(POST_MONSOON_MONTHS).cast("int").alias("is_post_monsoon"),
    ]


def with_features(daily: DataFrame) -> DataFrame:
    """The daily rows with all 25 features and the target added."""
    w = series_window()
    return daily.select(
        "*",
        *lag_columns(w),
        *rolling_columns(w),
        trend_column(w),
        target_column(w),
        *calendar_columns(),
        *season_columns(),
    )


def all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def feature_columns() -> list[Column]:
    return [F.col(c).cast("int" if c in INT_FEATURES else "double").alias(c) for c in FEATURES]


def training_table(featured: DataFrame) -> DataFrame:
    """Rows with all 25 features, the target and the row's own PM2.5 present."""
    keep = all_present(FEATURES + ["target", "pm25"])
    return featured.where(keep).select("site", "date", *feature_columns(), "target")


def complete_rows(featured: DataFrame) -> DataFrame:
    """Rows that can be scored: every feature present (PM2.5 and target may be missing)."""
    return featured.where(all_present(FEATURES)).select("site", "date", *feature_columns())


def with_split(training: DataFrame) -> DataFrame:
    """Add ``split``: the first floor(0.8 n) rows of each site train, the rest test."""
    w = series_window()
    n = F.count(F.lit(1)).over(Window.partitionBy("site"))
    rn = F.row_number().over(w)
    cut = F.floor(n * TRAIN_FRACTION_NUM / TRAIN_FRACTION_DEN)
    return training.withColumn("split", F.when(rn <= cut, F.lit("train")).otherwise(F.lit("test")))


def split_column(usable: Column) -> Column:
    """``with_split``'s value among the usable rows of the whole series, NULL for the others.

    Running counts over the series window need no filter, shuffle or sort of their own.
    """
    row = usable.cast("int")
    running = F.sum(row).over(series_window().rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(row).over(Window.partitionBy("site"))
    cut = F.floor(total * TRAIN_FRACTION_NUM / TRAIN_FRACTION_DEN)
    return F.when(row == 1, F.when(running <= cut, F.lit("train")).otherwise(F.lit("test")))


def with_split_flags(featured: DataFrame) -> DataFrame:
    """Add ``split`` to the featured rows: train/test for training rows, NULL otherwise."""
    return featured.withColumn("split", split_column(all_present(FEATURES + ["target", "pm25"])))


def latest_complete(featured: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per site: newest complete feature row (``feature_date``) and newest stored day.

    One aggregation by site over the featured rows, which are already
    clustered by site, so no further shuffle is needed.  ``extra`` columns
    are taken from the feature_date row.
    """
    extra = extra or []
    complete = all_present(FEATURES)
    row = F.max(F.when(complete, F.struct(F.col("date").alias("d"), *[F.col(c) for c in extra])))
    agg = featured.groupBy("site").agg(row.alias("_latest"), F.max("date").alias("last_date"))
    return agg.where(F.col("_latest").isNotNull()).select(
        "site",
        F.col("_latest.d").alias("feature_date"),
        "last_date",
        *[F.col(f"_latest.{c}").alias(c) for c in extra],
    )

