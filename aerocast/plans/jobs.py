"""End-to-end jobs that produce new snapshots of the daily series.

Each job returns the snapshot it wrote, read back.  Snapshots go to new
folders below the shared folder (``spark.checkpoint.dir``) unless a root
is given, and the input is never overwritten.  Jobs that run per run day
keep a run log beside their snapshots, so a repeated run changes nothing
and a stopped replay resumes at the next run day.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerocast.operators import gaps, merge, raster
from aerocast.operators.readings import daily_pm25_mean, station_mean as station_mean_of
from aerocast.functions.units import converted_weather
from aerocast.plans.common import DEFAULT_AS_OF, as_date, load_daily
from aerocast.plans.feeds import point_weather
from aerocast.plans.series import backfill_rows, window_bounds
from aerocast.schemas import KEY, MEASUREMENTS, WEATHER
from aerocast.session import new_run_dir, shared_dir, state_key
from aerocast.sources import feeds, grid
from aerocast.sources.daily import daily_table, read_daily_csv, unparsed_lines
from aerocast.sources.snapshots import (
    RunLog, export_csv, materialize, read_csv_export, read_snapshot, write_snapshot,
)
from aerocast.sources.tables import read_table

CATCH_UP_WIND_FACTOR = 0.1


def _state_root(spark: SparkSession, job: str, data_dir: str, *settings: object) -> str:
    """Stable state folder of a run-once job over one data folder."""
    return os.path.join(shared_dir(spark), job, state_key(data_dir, *settings))


# ---------------------------------------------------------------- snapshots

def write_daily_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the typed series as a new snapshot ordered by site and date; return it read back."""
    path = output or os.path.join(new_run_dir(spark, "daily_snapshot"), "daily")
    write_snapshot(load_daily(spark, data_dir), path)
    return read_snapshot(spark, path)


def export_daily_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export the series as headed CSV in the forecasting scripts' layout; return it read back.

    The export is a folder of part files written in parallel, ordered by
    site and date across parts, each with the header line.
    """
    path = output or os.path.join(new_run_dir(spark, "daily_csv"), "daily_csv")
    export_csv(load_daily(spark, data_dir), path)
    return read_csv_export(spark, path)


def import_daily_csv(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Load a series delivered as CSV files with headers; write and return it as a new snapshot.

    ``path`` is a file or a folder.  The snapshot goes to ``<output>/daily``;
    lines whose date doesn't parse are set aside in ``<output>/set_aside``.
    """
    root = output or new_run_dir(spark, "daily_import")
    raw = read_daily_csv(spark, path)
    unparsed_lines(raw).write.mode("errorifexists").parquet(os.path.join(root, "set_aside"))
    return read_snapshot(spark, write_snapshot(daily_table(raw), os.path.join(root, "daily")))


# ---------------------------------------------------------------- refresh

class Refreshed(NamedTuple):
    """Result of one refresh: the merged series, the per-day source report, and the
    interpolated history they share (persisted; call ``release`` after writing both)."""

    series: DataFrame
    report: DataFrame
    history: DataFrame

    def release(self) -> None:
        self.history.unpersist()


def refresh_series(spark: SparkSession, data_dir: str, series: DataFrame, as_of,
                   wind_factor: float = 1.0) -> Refreshed:
    """Re-derive the window before ``as_of`` from every feed and merge it into ``series``.

    Returns the merged series and a report of which source supplied the
    aerosol and weather values of each window day.  Feed tables are read
    only for the window, so their scans prune by time.  The interpolated
    history feeds both the window and the merge, so it is persisted for the
    duration of the run instead of being scanned and sorted twice.
    """
    as_of = as_date(as_of)
    start, end = window_bounds(as_of)
    y = as_of - dt.timedelta(days=1)
    sites = read_table(spark, data_dir, "sites")
    boundaries = read_table(spark, data_dir, "boundaries")

    stored = gaps.interpolate(series.select(*KEY, *MEASUREMENTS)).persist(StorageLevel.MEMORY_AND_DISK)
    spine = gaps.date_spine(sites, start, end)

    aer_px = grid.scan_grid(spark, data_dir, "aerosol", start=start, end=as_of)
    aer_mask = raster.clip_to_region(sites, boundaries, aer_px)
    satellite = raster.zonal_aod_mean(aer_mask, raster.daily_composite(aer_px))
    aerosol = gaps.fill_from_latest(stored.select(*KEY, "AOD_055"), satellite, spine, start, "forward")

    wx_px = grid.scan_grid(spark, data_dir, "weather", start=start, end=as_of)
    wx_grid = raster.zonal_weather_mean(raster.clip_to_region(sites, boundaries, wx_px), wx_px)
    point = point_weather(spark, data_dir, wind_factor).where(F.col("date").between(F.lit(start), F.lit(end)))
    weather = merge.weather_fallback(wx_grid, point)

    on_day = stored.select(*KEY, F.col("AOD_055").alias("_stored"))
    updates = (
        spine.join(aerosol, KEY, "left")
        .join(satellite.select(*KEY, F.lit(True).alias("_sat")), KEY, "left")
        .join(on_day, KEY, "left")
        .join(weather, KEY, "left")
        .select(
            *KEY, F.lit(None).cast("double").alias("pm25"), "AOD_055", *WEATHER,
            F.when(F.col("_sat"), "satellite")
            .when(F.col("_stored").isNotNull(), "stored")
            .when(F.col("AOD_055").isNotNull(), "carried_forward")
            .alias("aerosol_source"),
            F.col("source").alias("weather_source"),
        )
    )
    # One row per site and window day: written once to the shared folder so
    # the merge and the source report do not both re-run the feeds.
    updates = materialize(updates, os.path.join(new_run_dir(spark, "refresh_updates"), "updates"))
    merged = merge.upsert(stored, updates.select(*KEY, *MEASUREMENTS))

    payloads = read_table(spark, data_dir, "station_payloads").where(F.col("date") == F.lit(y))
    listed = read_table(spark, data_dir, "sites").select("site")
    means = station_mean_of(feeds.station_readings(payloads)).join(listed, "site", "left_semi")
    patched = merge.patch_pm25(merged, means, y)
    report = updates.select(*KEY, "aerosol_source", "weather_source")
    return Refreshed(patched, report, stored)


def refresh_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, wind_factor: float = 1.0,
                  output: str | None = None) -> DataFrame:
    """Daily refresh: re-derive the seven days before ``as_of``, merge, write a new snapshot.

    The snapshot goes to ``<output>/daily`` and the per-day source report
    to ``<output>/sources``.
    """
    root = output or new_run_dir(spark, "refresh")
    run = refresh_series(spark, data_dir, load_daily(spark, data_dir), as_of, wind_factor)
    try:
        path = write_snapshot(run.series, os.path.join(root, "daily"))
        run.report.write.mode("errorifexists").parquet(os.path.join(root, "sources"))
    finally:
        run.release()
    return read_snapshot(spark, path)


def replay_refresh_days(spark: SparkSession, data_dir: str, first="2024-12-26", last="2025-01-01",
                        output: str | None = None) -> DataFrame:
    """Run the daily refresh for each run day in order, each on the previous run's snapshot.

    Every run's snapshot is kept and logged; a stopped replay of the same
    data from the same first day resumes after the last completed run day.
    """
    root = output or _state_root(spark, "replay", data_dir, as_date(first))
    log = RunLog(spark, root)
    done = log.completed()
    series = load_daily(spark, data_dir)
    day, last = as_date(first), as_date(last)
    while day <= last:
        key = day.isoformat()
        if key in done:
            series = read_snapshot(spark, done[key])
        else:
            run = refresh_series(spark, data_dir, series, day)
            try:
                path = write_snapshot(run.series, os.path.join(root, f"as_of={key}", uuid.uuid4().hex))
            finally:
                run.release()
            log.record(key, path)
            series = read_snapshot(spark, path)
        day += dt.timedelta(days=1)
    return series


# ---------------------------------------------------------------- catch-up

def catch_up_series(spark: SparkSession, data_dir: str, series: DataFrame, as_of,
                    wind_factor: float = CATCH_UP_WIND_FACTOR) -> tuple[DataFrame, DataFrame]:
    """Repair each site's incomplete last row and append yesterday, from fresh feeds.

    A fresh row needs PM2.5 (mean of the stations' hourly tail means),
    aerosol (regional value, else the mean of the last three stored values)
    and all six point-weather values.  If any row a site needs cannot be
    made complete, the site is left unchanged and reported.
    """
    as_of = as_date(as_of)
    y = as_of - dt.timedelta(days=1)
    sites = read_table(spark, data_dir, "sites")
    boundaries = read_table(spark, data_dir, "boundaries")
    series = series.select(*KEY, *MEASUREMENTS)

    last = series.groupBy("site").agg(F.max(F.struct("date", *MEASUREMENTS)).alias("_l")).select(
        "site", F.col("_l.date").alias("last_date"), merge_any_null("_l").alias("repair")
    )
    plan = sites.select("site").join(last, "site", "left")
    needed = plan.select(
        "site",
        F.explode(F.filter(
            F.array(
                F.when(F.col("repair"), F.struct(F.col("last_date").alias("date"), F.lit("repair").alias("kind"))),
                F.when(F.col("last_date").isNull() | (F.col("last_date") < F.lit(y)),
                       F.struct(F.lit(y).alias("date"), F.lit("append").alias("kind"))),
            ),
            lambda x: x.isNotNull(),
        )).alias("n"),
    ).select("site", F.col("n.date").alias("date"), F.col("n.kind").alias("kind"))

    # Only the days some site needs; at most one per calendar day of the period, so the list is bounded.
    # Their ranges reach the scans, which then skip all other files and row groups.
    listed = sorted(r["date"] for r in needed.select("date").distinct().collect())
    days = F.broadcast(spark.createDataFrame([(d,) for d in listed], "date date"))
    ranges = day_ranges(listed)
    payloads = read_table(spark, data_dir, "station_payloads").where(within(ranges, "date")).join(days, "date", "left_semi")
    station_tail = feeds.hourly_tail_mean(payloads)
    pm25 = station_tail.where(F.col("pm25").isNotNull()).groupBy(*KEY).agg(F.avg("pm25").alias("pm25"))
    aer_px = read_table(spark, data_dir, "aerosol_pixels").where(within(ranges, "ts"))
    aer_px = aer_px.join(days, F.to_date(aer_px["ts"]) == days["date"], "left_semi")
    satellite = raster.zonal_aod_mean(raster.clip_to_region(sites, boundaries, aer_px), raster.daily_composite(aer_px))
    fallback = gaps.recent_mean(series).withColumnRenamed("AOD_055", "_aod_fallback")
    weather_payloads = read_table(spark, data_dir, "weather_payloads").where(within(ranges, "date")).join(days, "date", "left_semi")
    point = feeds.weather_readings(weather_payloads).select("site", "date", *converted_weather(wind_factor))

    fresh = (
        needed.join(pm25, KEY, "left")
        .join(satellite, KEY, "left")
        .join(fallback, "site", "left")
        .join(point, KEY, "left")
        .select("site", "date", "kind", "pm25",
                F.coalesce("AOD_055", "_aod_fallback").alias("AOD_055"), *WEATHER)
    )
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in MEASUREMENTS]
    fresh = fresh.withColumn("_missing", F.filter(F.array(*missing), lambda x: x.isNotNull()))
    # At most two rows per site: written once for the result and the site report.
    fresh = materialize(fresh, os.path.join(new_run_dir(spark, "catch_up_fresh"), "fresh"))
    per_site = fresh.groupBy("site").agg(
        F.min(F.size("_missing") == 0).alias("ok"),
        F.array_distinct(F.flatten(F.collect_list("_missing"))).alias("missing"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    good = fresh.join(per_site.where("ok").select("site"), "site", "left_semi")
    repairs = good.where(F.col("kind") == "repair").select(*KEY, *MEASUREMENTS)
    appends = good.where(F.col("kind") == "append").select(*KEY, *MEASUREMENTS)

    kept = series.join(repairs.select(*KEY), KEY, "left_anti")
    result = kept.unionByName(repairs).unionByName(appends)
    report = sites.select("site").join(per_site, "site", "left").select(
        "site",
        F.when(F.col("n_rows").isNull(), "up_to_date").when(F.col("ok"), "updated").otherwise("unchanged")
        .alias("status"),
        F.when(~F.col("ok"), F.concat(F.lit("fresh row incomplete: "), F.array_join("missing", ", ")))
        .alias("reason"),
    )
    return result, report


def day_ranges(days: list[dt.date], gap: int = 7) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each run of sorted days; runs up to ``gap`` days apart are one."""
    ranges = []
    for day in days:
        if ranges and (day - ranges[-1][1]).days <= gap:
            ranges[-1] = (ranges[-1][0], day)
        else:
            ranges.append((day, day))
    return ranges


def within(ranges: list[tuple[dt.date, dt.date]], column: str) -> Column:
    """Does a date or time lie in one of the ranges of days?"""
    moment = (lambda d: F.lit(d)) if column == "date" else (lambda d: F.lit(dt.datetime.combine(d, dt.time(), dt.timezone.utc)))
    inside = [(F.col(column) >= moment(a)) & (F.col(column) < moment(b + dt.timedelta(days=1))) for a, b in ranges]
    return reduce(Column.__or__, inside, F.lit(False))


def merge_any_null(struct_col: str):
    cond = F.lit(False)
    for c in MEASUREMENTS:
        cond = cond | F.col(f"{struct_col}.{c}").isNull()
    return cond


def catch_up_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   wind_factor: float = CATCH_UP_WIND_FACTOR, state: str | None = None) -> DataFrame:
    """Catch-up run: at most once per run day; returns that run's snapshot.

    The run day is recorded only after its snapshot and site report are
    written; running again for the same day returns the recorded snapshot
    without recomputing anything.
    """
    root = state or _state_root(spark, "catch_up", data_dir)
    log = RunLog(spark, root)
    key = as_date(as_of).isoformat()
    done = log.completed()
    if key in done:
        return read_snapshot(spark, done[key])
    run = os.path.join(root, f"as_of={key}", uuid.uuid4().hex)  # a fresh folder per attempt
    # The typed series feeds the last-row check, the aerosol fallback and the
    # result; keep it for the run instead of reading and shuffling it again.
    series = load_daily(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result, report = catch_up_series(spark, data_dir, series, as_of, wind_factor)
        path = write_snapshot(result, os.path.join(run, "daily"))
        report.write.mode("errorifexists").parquet(os.path.join(run, "sites"))
    finally:
        series.unpersist()
    log.record(key, path)
    return read_snapshot(spark, path)


def backfill_weather(spark: SparkSession, data_dir: str, start="2024-12-20",
                     wind_factor: float = CATCH_UP_WIND_FACTOR, output: str | None = None) -> DataFrame:
    """One-off repair of stored weather from ``start`` on; writes and returns a new snapshot."""
    path = output or os.path.join(new_run_dir(spark, "backfill"), "daily")
    write_snapshot(backfill_rows(spark, data_dir, start, wind_factor), path)
    return read_snapshot(spark, path)


def backfill_pm25(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fill missing days and missing PM2.5 inside each stored series from the raw readings; a new snapshot.

    ``pm25_source`` says where a value comes from.  No stored value changes and no
    series gets longer.
    """
    path = output or os.path.join(new_run_dir(spark, "backfill_pm25"), "daily")
    means = daily_pm25_mean(read_table(spark, data_dir, "pollutant_readings"))
    write_snapshot(merge.backfill_pm25(load_daily(spark, data_dir), means), path)
    return spark.read.parquet(path)
