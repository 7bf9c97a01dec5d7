"""Missing days and missing values of the daily series.

All windows here are per site and ordered by date; one site's series is
bounded by the calendar, so a site never outgrows one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from aerocast.operators.features import series_window

CALENDAR_LAGS = 7


def order_series(daily: DataFrame) -> DataFrame:
    """Number each site's rows from zero in date order."""
    rn = F.row_number().over(series_window()) - 1
    return daily.select("site", "date", rn.cast("long").alias("row_index"))


def date_spine(sites: DataFrame, start, end) -> DataFrame:
    """One row per site and calendar day from start to end inclusive; none if start > end."""
    start, end = _d(start), _d(end)
    if start > end:
        days = F.array().cast("array<date>")
    else:
        days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return sites.select("site", F.explode(days).alias("date"))


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_gaps(daily: DataFrame) -> DataFrame:
    """Each maximal run of missing days inside a site's series."""
    prev = F.lag("date").over(series_window())
    stepped = daily.select("site", "date", prev.alias("prev"))
    gap = F.datediff("date", "prev") - 1
    return stepped.where(gap > 0).select(
        "site",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        gap.cast("long").alias("gap_days"),
    )


def calendar_lags(daily: DataFrame, column: str = "pm25", n: int = CALENDAR_LAGS) -> DataFrame:
    """Value of the same site's row dated exactly k days earlier, k = 1..n.

    A range frame over the day number picks that row when it exists; all n
    frames share one sort.
    """
    w = Window.partitionBy("site").orderBy(F.unix_date("date"))
    cols = [F.max(column).over(w.rangeBetween(-k, -k)).alias(f"{column}_dlag{k}") for k in range(1, n + 1)]
    return daily.select("site", "date", *cols)


def interpolate(daily: DataFrame, column: str = "AOD_055") -> DataFrame:
    """Fill NULLs linearly by row position between known neighbours.

    Leading and trailing NULLs take the nearest known value; a site with no
    known value stays NULL.  The next known value comes from a descending
    window over the past rows instead of a frame reaching to the end of the
    series, which Spark would evaluate in quadratic time.
    """
    w = series_window()
    pos = daily.select("*", F.row_number().over(w).alias("_pos"))
    known = F.when(F.col(column).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(column).alias("v")))
    back = Window.partitionBy("site").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("site").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    framed = pos.select(
        "*",
        F.last(known, ignorenulls=True).over(back).alias("_prev"),
        F.last(known, ignorenulls=True).over(ahead).alias("_next"),
    )
    p, n = F.col("_prev"), F.col("_next")
    slope = (n["v"] - p["v"]) / (n["p"] - p["p"])
    filled = (
        F.when(F.col(column).isNotNull(), F.col(column))
        .when(p.isNotNull() & n.isNotNull(), p["v"] + slope * (F.col("_pos") - p["p"]))
        .when(p.isNotNull(), p["v"])
        .otherwise(n["v"])
    )
    return framed.withColumn(column, filled).drop("_pos", "_prev", "_next")


def recent_mean(daily: DataFrame, column: str = "AOD_055", n: int = 3) -> DataFrame:
    """Per site: mean of the latest n non-null values (fewer if fewer exist)."""
    w = Window.partitionBy("site").orderBy(F.desc("date"))
    ranked = daily.where(F.col(column).isNotNull()).select("site", column, F.row_number().over(w).alias("_rn"))
    return ranked.where(F.col("_rn") <= n).groupBy("site").agg(F.avg(column).alias(column))


def fill_from_latest(stored: DataFrame, satellite: DataFrame, spine: DataFrame, start,
                     mode: str = "forward", column: str = "AOD_055") -> DataFrame:
    """An aerosol value for each window day.

    ``stored`` is the series (site, date, column), ``satellite`` the regional
    values (site, date, column) and ``spine`` the window days starting at
    ``start``.  Forward mode: satellite value, else the stored value of that
    day, else the latest earlier value (stored before the window or filled
    inside it).  Tail mode: satellite value, else the value of the series'
    last row as it grows while window days are appended (see
    ``_tail_fill``).  History before the window is reduced to one seed
    value per site, so the window step only sorts the window's own rows.
    """
    start = _d(start)
    sat = satellite.select("site", "date", F.col(column).alias("_sat"))
    day = spine.join(sat, ["site", "date"], "left")
    if mode == "tail":
        return _tail_fill(stored, day, start, column)
    if mode != "forward":
        raise ValueError("mode must be 'forward' or 'tail'")
    on_day = stored.select("site", "date", F.col(column).alias("_stored"))
    rows = day.join(on_day, ["site", "date"], "left").select(
        "site", "date", F.coalesce("_sat", "_stored").alias("_v"), F.lit(True).alias("_window")
    )
    seed = (
        stored.where((F.col("date") < F.lit(start)) & F.col(column).isNotNull())
        .groupBy("site")
        .agg(F.max(F.struct("date", column)).alias("_s"))
        .select("site", F.col("_s.date").alias("date"), F.col(f"_s.{column}").alias("_v"),
                F.lit(False).alias("_window"))
    )
    w = Window.partitionBy("site").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.unionByName(seed).select(
        "site", "date", "_window", F.last("_v", ignorenulls=True).over(w).alias(column)
    )
    return carried.where("_window").select("site", "date", column)




def _tail_fill(stored: DataFrame, day: DataFrame, start, column: str) -> DataFrame:
    """Tail mode: satellite value, else the value of the series' physically last row.

    Window days are taken in date order and new days are appended, so once
    the window runs past the last stored day, the last row is the previous
    window day and its filled value carries forward.  Until then the last
    row is the stored one.
    """
    last = stored.groupBy("site").agg(F.max(F.struct("date", column)).alias("_last"))
    rows = day.join(last, "site", "left")
    reset = (F.col("date") == F.lit(start)) | (F.col("date") <= F.col("_last.date"))
    base = F.coalesce(F.col("_sat"), F.when(reset, F.col("_last")[column]))
    w = Window.partitionBy("site").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("site", "date", F.last(base, ignorenulls=True).over(w).alias(column))
