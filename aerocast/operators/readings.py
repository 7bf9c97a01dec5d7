"""Aggregations of station values and raw sensor readings.

Raw readings are the largest table and one site may hold a large share of
them.  Every aggregation here is keyed at least by (site, day) or finer,
and Spark's partial aggregation combines rows before the shuffle, so a hot
site is split across many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from aerocast.functions import aqi

HORIZON_DAYS = 7  # a day stays revisable for seven days after it ends

# Guideline limits as the pollutant pages list them: pollutant -> [(period, limit)].
GUIDELINE_LIMITS = {
    "pm25": [("24h", 15.0), ("annual", 5.0)],
    "pm10": [("24h", 45.0), ("annual", 15.0)],
    "no2": [("24h", 25.0), ("annual", 10.0)],
    "so2": [("24h", 40.0), ("10min", 500.0)],
    "co": [("8h", 10.0), ("1h", 35.0)],
    "o3": [("8h", 100.0), ("peak_season", 60.0)],
}
# Concentrations at which a pollutant's sub-index reaches each of these values.
SUB_INDEX_VALUES = [50.0, 100.0, 200.0, 300.0, 400.0]
SUB_INDEX_POINTS = {
    "pm25": [30.0, 60.0, 90.0, 120.0, 250.0],
    "pm10": [50.0, 100.0, 250.0, 350.0, 430.0],
    "no2": [40.0, 80.0, 180.0, 280.0, 400.0],
    "so2": [40.0, 80.0, 380.0, 800.0, 1600.0],
    "co": [1.0, 2.0, 10.0, 17.0, 34.0],
    "o3": [50.0, 100.0, 168.0, 208.0, 748.0],
}
PEAK_SEASON_MONTHS = (4, 9)  # 1 April to 30 September


def usable(c) -> Column:
    """The value when it is neither NULL nor zero (zero means 'no reading')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != 0, col)


def station_mean(readings: DataFrame) -> DataFrame:
    """Per (site, day): unweighted mean of station values, zeros and NULLs skipped."""
    return readings.groupBy("site", "date").agg(
        F.avg(usable("pm25")).alias("pm25"), F.count(usable("pm25")).alias("n_stations")
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading with its first arrival time and copy count.

    Rows are first dealt into parts of even size.  A file that is read in one task would
    otherwise have all its distinct readings in that task's memory.
    """
    key = ["site", "station", "ts", "pollutant", "value"]
    return readings.hint("rebalance").groupBy(*key).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_copies")
    )


def day_of(ts: str = "ts") -> Column:
    return F.to_date(F.col(ts))


def horizon_end(date: Column) -> Column:
    """Instant after which a reading of ``date`` is too late: end of day + 7 days."""
    return F.to_timestamp(F.date_add(date, 1 + HORIZON_DAYS))


def late_reading_audit(readings: DataFrame) -> DataFrame:
    """Per (site, day): rows landed, rows after the revision horizon, longest delay in hours."""
    d = day_of()
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("ts")) / 3.6e9
    return (
        readings.select("site", d.alias("date"), "received_at", "ts")
        .groupBy("site", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("received_at") > horizon_end(F.col("date")), True)).alias("n_late"),
            F.max(delay_hours.cast("double")).alias("max_delay_hours"),
        )
    )


def distinct_pm25(readings: DataFrame, within_horizon: bool = False) -> DataFrame:
    """Distinct PM2.5 readings (station, ts, value) with their UTC day.

    With ``within_horizon`` only readings received before the day's revision
    horizon count.
    """
    pm = readings.where(F.col("pollutant") == "pm25").select("site", day_of().alias("date"), "station", "ts", "value", "received_at")
    if within_horizon:
        pm = pm.where(F.col("received_at") <= horizon_end(F.col("date")))
    return pm.select("site", "date", "station", "ts", "value").distinct()


def mean_of_distinct(distinct: DataFrame) -> DataFrame:
    """Per (site, day): mean and number of the readings that are neither NULL nor zero."""
    return distinct.groupBy("site", "date").agg(
        F.avg(usable("value")).alias("pm25"), F.count(usable("value")).alias("n_readings")
    )


def daily_pm25_mean(readings: DataFrame, within_horizon: bool = False) -> DataFrame:
    """Per (site, UTC day): mean of the distinct PM2.5 readings."""
    return mean_of_distinct(distinct_pm25(readings, within_horizon))


def _limits_array() -> Column:
    expr = None
    for pollutant, limits in GUIDELINE_LIMITS.items():
        arr = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(v).alias("limit")) for p, v in limits])
        cond = F.col("pollutant") == pollutant
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def bucket_start(period: Column, ts: Column) -> Column:
    """Start of the fixed bucket of ``ts`` for a guideline period; NULL outside any bucket."""
    day = F.date_trunc("day", ts)
    hour = F.hour(ts)
    minute = F.minute(ts)
    month = F.month(ts)
    lo, hi = PEAK_SEASON_MONTHS
    return (
        F.when(period == "24h", day)
        .when(period == "annual", F.date_trunc("year", ts))
        .when(period == "8h", day + F.make_dt_interval(F.lit(0), F.floor(hour / 8) * 8))
        .when(period == "1h", F.date_trunc("hour", ts))
        .when(period == "10min", F.date_trunc("hour", ts) + F.make_dt_interval(
            F.lit(0), F.lit(0), F.floor(minute / 10) * 10))
        .when((period == "peak_season") & month.between(lo, hi),
              F.to_timestamp(F.make_date(F.year(ts), F.lit(lo), F.lit(1))))
    )


def guideline_exceedance(distinct: DataFrame) -> DataFrame:
    """Mean per site, pollutant, guideline period and bucket, against the listed limit.

    Each reading fans out to its pollutant's two periods through a literal
    array (no join), then one aggregation computes the bucket means.
    """
    rows = distinct.where(F.col("value").isNotNull()).select(
        "site", "pollutant", "ts", "value", F.explode(_limits_array()).alias("g")
    )
    bucketed = rows.select(
        "site", "pollutant", F.col("g.period").alias("period"),
        bucket_start(F.col("g.period"), F.col("ts")).alias("bucket_start"),
        F.col("g.limit").alias("limit"), "value",
    ).where(F.col("bucket_start").isNotNull())
    agg = bucketed.groupBy("site", "pollutant", "period", "bucket_start").agg(
        F.avg("value").alias("mean"), F.max("limit").alias("limit")
    )
    return agg.select(
        "site", "pollutant", "period", "bucket_start", "mean", "limit", (F.col("mean") > F.col("limit")).alias("exceeds")
    )


def composite_aqi(subindices: DataFrame) -> DataFrame:
    """Per (site, day): the highest sub-index, its pollutant (ties: code sorting first), band."""
    si = F.col("sub_index")
    lead = F.min(F.when(si.isNotNull(), F.struct((-si).alias("neg"), F.col("pollutant").alias("p"))))
    agg = subindices.groupBy("site", "date").agg(F.max(si).alias("aqi"), lead.alias("lead"))
    return agg.select(
        "site", "date", "aqi", F.col("lead.p").alias("leading_pollutant"), aqi.category("aqi").alias("category")
    )


def sub_index(pollutant: str, c: Column) -> Column:
    """Sub-index of a concentration: straight lines between the breakpoints, the last one going on up to 500."""
    points = [(0.0, 0.0), *zip(SUB_INDEX_POINTS[pollutant], SUB_INDEX_VALUES)]
    index = F.when(c <= 0, F.lit(0.0))
    for (c0, v0), (c1, v1) in zip(points, points[1:]):
        slope = (v1 - v0) / (c1 - c0)
        index = index.when(c < c1, v0 + (c - c0) * slope)
    return index.when(c.isNotNull(), F.least(v1 + (c - c1) * slope, F.lit(500.0)))


def aqi_from_means(exceedance: DataFrame) -> DataFrame:
    """Per (site, day): the sub-index of each pollutant's mean, the highest of them (ties: code sorting first) and its band.

    Means are those of the guideline periods: 24 hours, or the day's highest 8 hours for co and o3.
    """
    means = exceedance.where(F.col("period").isin("24h", "8h")).select("site", F.to_date("bucket_start").alias("date"), "pollutant", "mean")
    codes = sorted(SUB_INDEX_POINTS)
    days = means.groupBy("site", "date").agg(*[F.max(F.when(F.col("pollutant") == p, F.col("mean"))).alias(p) for p in codes])
    indexed = days.select("site", "date", *[sub_index(p, F.col(p)).alias(f"{p}_index") for p in codes])
    highest = indexed.withColumn("aqi", F.greatest(*[f"{p}_index" for p in codes]))
    leading = F.coalesce(*[F.when(F.col(f"{p}_index") == F.col("aqi"), p) for p in codes])
    return highest.where(F.col("aqi").isNotNull()).select(
        "site", "date", *[f"{p}_index" for p in SUB_INDEX_POINTS], "aqi", leading.alias("leading_pollutant"), aqi.category("aqi").alias("category"))


def guideline_streaks(exceedance: DataFrame, period: str = "24h") -> DataFrame:
    """Runs of consecutive days whose daily mean exceeds the guideline, per site and pollutant.

    Gaps and islands: within one (site, pollutant) the day number minus the
    rank of exceeding days is constant along a run.  A partition holds at
    most one row per calendar day, so it stays small whatever the data size.
    """
    days = exceedance.where((F.col("period") == period) & F.col("exceeds")).select(
        "site", "pollutant", F.to_date("bucket_start").alias("day"), "mean"
    )
    w = Window.partitionBy("site", "pollutant").orderBy("day")
    keyed = days.select("*", (F.unix_date("day") - F.row_number().over(w)).alias("_run"))
    runs = keyed.groupBy("site", "pollutant", "_run").agg(
        F.min("day").alias("streak_start"), F.max("day").alias("streak_end"),
        F.count(F.lit(1)).alias("n_days"), F.max("mean").alias("peak_mean"),
    )
    return runs.select("site", "pollutant", "streak_start", "streak_end", "n_days", "peak_mean")


def late_reading_impact(readings: DataFrame) -> DataFrame:
    """Per (site, UTC day): the daily PM2.5 mean with all readings and with on-time readings only.

    A distinct reading is on time when its first copy arrived before the
    day's revision horizon, which is exactly what the streaming mean counts.
    ``revision`` is how much the late readings move the mean.
    """
    pm = readings.where(F.col("pollutant") == "pm25").select(
        "site", day_of().alias("date"), "station", "ts", "value", "received_at")
    distinct = pm.groupBy("site", "date", "station", "ts", "value").agg(F.min("received_at").alias("first"))
    on_time = F.col("first") <= horizon_end(F.col("date"))
    v = usable("value")
    agg = distinct.groupBy("site", "date").agg(
        F.avg(v).alias("pm25_all"), F.count(v).alias("n_all"),
        F.avg(F.when(on_time, v)).alias("pm25_on_time"), F.count(F.when(on_time, v)).alias("n_on_time"),
    )
    return agg.select(
        "site", "date", "pm25_all", "pm25_on_time", "n_all", "n_on_time",
        (F.col("pm25_all") - F.col("pm25_on_time")).alias("revision"),
    )
