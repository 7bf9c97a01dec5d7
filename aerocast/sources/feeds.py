"""Landed feed payloads: station PM2.5 responses and point-weather responses.

Payloads are parsed once into VARIANT.  A malformed or error payload gives
NULL values or no row; it never fails the job.  Where a key was fetched more
than once, the latest fetch wins, chosen with a partial/final ``max`` over a
struct so only one candidate per key and partition crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from aerocast.functions import json as js
from aerocast.functions.units import FEED_FIELDS

STATION_KEY = ["site", "station", "date"]
WEATHER_KEY = ["site", "date"]
HOURLY_PATH = "$.data.forecast.hourly.pm25"
CURRENT_PM25_PATH = "$.data.iaqi.pm25.v"
HOURLY_WINDOW = 24  # the hourly mean uses the last 24 entries of the array


def _status_ok(v: Column) -> Column:
    return F.coalesce(js.get(v, "$.status", "string") == "ok", F.lit(False))


def parsed(payloads: DataFrame, payload: str = "payload") -> DataFrame:
    """The rows with their payload parsed once into the VARIANT column ``v``.

    Field extraction then reads ``v``; parsing inside each extraction would
    repeat the parse per field, since conditional branches are not shared.
    """
    return payloads.withColumn("v", js.parse(payload))


def current_pm25(v: str = "v") -> Column:
    """data.iaqi.pm25.v of a valid 'ok' payload when it is a JSON number, else NULL."""
    var = F.col(v)
    return F.when(_status_ok(var), js.number(var, CURRENT_PM25_PATH))


def station_readings(payloads: DataFrame) -> DataFrame:
    """One current PM2.5 value per (site, station, credited day).

    The latest fetch wins; among different payloads fetched at the same
    instant the largest value wins.  Zero is kept here.
    """
    parsed_rows = parsed(payloads).select(*STATION_KEY, "fetched_at", current_pm25().alias("pm25"))
    best = F.max(F.struct("fetched_at", "pm25")).alias("best")
    return parsed_rows.groupBy(*STATION_KEY).agg(best).select(*STATION_KEY, F.col("best.pm25").alias("pm25"))


def latest_payload(payloads: DataFrame, key: list[str]) -> DataFrame:
    """The payload of each key with the latest fetched_at; ties go to the text sorting last."""
    best = F.max(F.struct("fetched_at", "payload")).alias("best")
    return payloads.groupBy(*key).agg(best).select(
        *key, F.col("best.fetched_at").alias("fetched_at"), F.col("best.payload").alias("payload")
    )


def hourly_values(payloads: DataFrame) -> DataFrame:
    """(site, station, date, values): the hourly PM2.5 array of each latest valid payload.

    Only 'ok' payloads with a non-empty array give a row.  An entry without
    a numeric ``v`` is NULL in ``values``.
    """
    latest = parsed(latest_payload(payloads, STATION_KEY))
    v = F.col("v")
    arr = js.get(v, HOURLY_PATH, "array<variant>")
    values = F.transform(arr, lambda e: js.number(e, "$.v"))
    return (
        latest.select(*STATION_KEY, F.when(_status_ok(v), values).alias("values"))
        .where(F.size("values") > 0)
    )


def hourly_readings(payloads: DataFrame) -> DataFrame:
    """One row per hourly array entry: its 0-based position and value."""
    return hourly_values(payloads).select(*STATION_KEY, F.posexplode("values").alias("pos", "v"))


def tail_mean(values: Column, n: int = HOURLY_WINDOW) -> Column:
    """Mean of the non-null values among the last ``n`` entries; zeros count."""
    start = F.greatest(F.size(values) - (n - 1), F.lit(1))
    kept = F.filter(F.slice(values, start, n), lambda x: x.isNotNull())
    total = F.aggregate(kept, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(kept) > 0, total / F.size(kept))


def hourly_tail_mean(payloads: DataFrame) -> DataFrame:
    """Per station payload: mean of the last 24 hourly entries that carry a value.

    Computed on each array in place with higher-order functions, so it
    needs no explode, sort or extra shuffle.
    """
    return hourly_values(payloads).select(*STATION_KEY, tail_mean(F.col("values")).alias("pm25"))


def weather_fields(v: str = "v") -> list[Column]:
    """Element 0 of the six daily arrays, as doubles in feed units."""
    return [js.get(F.col(v), f"$.daily.{f}[0]", "double").alias(f) for f in FEED_FIELDS]


def _weather_usable(v: Column) -> Column:
    error = F.coalesce(js.get(v, "$.error", "boolean"), F.lit(False))
    daily = js.get(v, "$.daily", "variant")
    has_daily = F.coalesce(F.schema_of_variant(daily).startswith("OBJECT"), F.lit(False))
    return v.isNotNull() & ~error & has_daily


def weather_readings(payloads: DataFrame) -> DataFrame:
    """One point-weather record per (site, day), in feed units.

    The latest fetch wins (ties: payload text sorting last).  Malformed,
    error or daily-less payloads give no row; a missing or empty array or
    a null element gives NULL for that field.
    """
    latest = parsed(latest_payload(payloads, WEATHER_KEY))
    return latest.where(_weather_usable(F.col("v"))).select(*WEATHER_KEY, *weather_fields())


def station_quarantine(payloads: DataFrame) -> DataFrame:
    """Landed station payloads with no usable value, with the first failing reason."""
    payloads = parsed(payloads)
    v = F.col("v")
    value = js.number(v, CURRENT_PM25_PATH)
    hourly = js.get(v, HOURLY_PATH, "array<variant>")
    reason = (
        F.when(v.isNull(), "malformed")
        .when(~_status_ok(v), "error_status")
        .when(value.isNull(), "no_pm25")
        .when(value == 0, "zero_pm25")
        .when(F.coalesce(F.size(hourly), F.lit(0)) <= 0, "no_hourly")
    )
    return payloads.select(
        F.lit("station").alias("source"), "site", "station", "date", "fetched_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def weather_quarantine(payloads: DataFrame) -> DataFrame:
    """Landed weather payloads with no usable record, with the first failing reason."""
    payloads = parsed(payloads)
    v = F.col("v")
    incomplete = F.lit(False)
    for f in FEED_FIELDS:
        incomplete = incomplete | js.get(v, f"$.daily.{f}[0]", "double").isNull()
    reason = (
        F.when(v.isNull(), "malformed")
        .when(~_weather_usable(v), "error_status")
        .when(incomplete, "incomplete")
    )
    return payloads.select(
        F.lit("weather").alias("source"), "site", F.lit(None).cast("string").alias("station"), "date",
        "fetched_at", reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def quarantine(station_payloads: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """Every bad landed payload row of both feeds (repeats kept), with its reason."""
    return station_quarantine(station_payloads).unionByName(weather_quarantine(weather_payloads))


def station_health(payloads: DataFrame) -> DataFrame:
    """Per station: fetches, credited days, and days whose latest value is usable, zero or missing.

    ``n_bad_payloads`` counts landed rows that are malformed or carry an
    error status.  Two aggregation levels, (station, day) then station,
    each with a partial step before its shuffle.
    """
    rows = parsed(payloads).select(
        "site", "station", "date", "fetched_at", current_pm25().alias("pm25"),
        (F.col("v").isNull() | ~_status_ok(F.col("v"))).alias("bad"),
    )
    per_day = rows.groupBy(*STATION_KEY).agg(
        F.max(F.struct("fetched_at", "pm25")).alias("best"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("bad"), True)).alias("n_bad"),
    )
    value = F.col("best.pm25")
    return per_day.groupBy("site", "station").agg(
        F.sum("n_fetches").cast("long").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(value != 0, True)).alias("n_usable_days"),
        F.count(F.when(value == 0, True)).alias("n_zero_days"),
        F.count(F.when(value.isNull(), True)).alias("n_missing_days"),
        F.sum("n_bad").cast("long").alias("n_bad_payloads"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
