"""Merging fresh values into the daily series.

Every merge is a keyed join on (site, date) that returns a new DataFrame;
nothing is updated in place.  A NULL in an update means "not supplied" and
never erases a stored value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from aerocast.schemas import KEY, MEASUREMENTS, WEATHER
from aerocast.sources.daily import null_if_nan


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def latest_supplied(updates: DataFrame, columns=MEASUREMENTS) -> DataFrame:
    """Per (site, date) and column: the non-null value of the largest batch (then the largest value).

    Also returns ``_b_<column>``, the batch that supplied each value, so a
    later merge can keep the newest batch whatever order batches arrive in.
    """
    clean = updates.select("batch_id", *KEY, *[null_if_nan(c) for c in columns])
    picks = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("batch_id").alias("b"), F.col(c).alias("v")))).alias(c)
        for c in columns
    ]
    agg = clean.groupBy(*KEY).agg(*picks)
    return agg.select(
        *KEY, *[F.col(c)["v"].alias(c) for c in columns], *[F.col(c)["b"].alias(f"_b_{c}") for c in columns]
    )


def fresh_rows(updates: DataFrame, columns=MEASUREMENTS) -> DataFrame:
    """Per (site, date): the row of the largest batch holding that key.

    Repeated rows within that batch merge, each column taking its largest
    non-null value; NULLs of that batch stay NULL.
    """
    clean = updates.select("batch_id", *KEY, *[null_if_nan(c) for c in columns])
    per_batch = clean.groupBy(*KEY, "batch_id").agg(*[F.max(c).alias(c) for c in columns])
    best = per_batch.groupBy(*KEY).agg(F.max(F.struct("batch_id", *columns)).alias("_r"))
    return best.select(*KEY, *[F.col("_r")[c].alias(c) for c in columns])


def upsert(stored: DataFrame, supplied: DataFrame, columns=MEASUREMENTS) -> DataFrame:
    """Existing days take supplied values column by column; new days are appended."""
    s = stored.select(*KEY, *[F.col(c).alias(f"_old_{c}") for c in columns])
    u = supplied.select(*KEY, *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = s.join(u, KEY, "full_outer")
    return joined.select(*KEY, *[F.coalesce(f"_new_{c}", f"_old_{c}").alias(c) for c in columns])


def patch_pm25(stored: DataFrame, means: DataFrame, day) -> DataFrame:
    """Write the station mean onto each site's row for ``day`` when it is usable (not NULL, not 0)."""
    day = _d(day)
    m = means.where(F.col("date") == F.lit(day)).select("site", "date", F.col("pm25").alias("_mean"))
    joined = stored.join(m, KEY, "left")
    usable = F.col("_mean").isNotNull() & (F.col("_mean") != 0)
    return joined.select(
        *KEY, *[F.when(usable, F.col("_mean")).otherwise(F.col(c)).alias(c) if c == "pm25" else F.col(c)
                for c in MEASUREMENTS]
    )


def any_null(columns=MEASUREMENTS) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def repair_last_row(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """If a site's latest row has a NULL measurement, take all eight from the fresh row."""
    last = F.max("date").over(Window.partitionBy("site"))
    flagged = stored.select("*", ((F.col("date") == last) & any_null()).alias("_repair"))
    f = fresh.select(*KEY, *[F.col(c).alias(f"_f_{c}") for c in MEASUREMENTS], F.lit(True).alias("_has"))
    joined = flagged.join(f, KEY, "left")
    take = F.col("_repair") & F.coalesce(F.col("_has"), F.lit(False))
    return joined.select(*KEY, *[F.when(take, F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c) for c in MEASUREMENTS])


def append_day(stored: DataFrame, fresh: DataFrame, day) -> DataFrame:
    """Append each site's fresh row for ``day`` when ``day`` is after its last stored day."""
    day = _d(day)
    last = stored.groupBy("site").agg(F.max("date").alias("_last"))
    new = (
        fresh.where(F.col("date") == F.lit(day))
        .join(last, "site", "inner")
        .where(F.col("_last") < F.lit(day))
        .select(*KEY, *MEASUREMENTS)
    )
    return stored.select(*KEY, *MEASUREMENTS).unionByName(new)


def usable_point(point: DataFrame) -> DataFrame:
    """Point-weather records with all six values present."""
    cond = F.lit(True)
    for c in WEATHER:
        cond = cond & F.col(c).isNotNull()
    return point.where(cond)


def backfill_weather(stored: DataFrame, point: DataFrame, start) -> DataFrame:
    """Overwrite the weather of stored days from ``start`` on with usable point records."""
    start = _d(start)
    p = usable_point(point).where(F.col("date") >= F.lit(start)).select(
        *KEY, *[F.col(c).alias(f"_p_{c}") for c in WEATHER], F.lit(True).alias("_has")
    )
    joined = stored.join(p, KEY, "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    return joined.select(
        *KEY, *[F.when(has, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c) if c in WEATHER else F.col(c)
                for c in MEASUREMENTS]
    )


def backfill_pm25(stored: DataFrame, means: DataFrame) -> DataFrame:
    """Stored rows with missing PM2.5 taken from ``means``, and rows for missing days between a site's first and last.

    Means that are NULL or zero are no values.  ``pm25_source`` is stored,
    readings or NULL; the other measurements of added rows are NULL.
    """
    span = stored.groupBy("site").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    inside = means.where(F.col("pm25") != 0).join(span, "site").where(F.col("date").between(F.col("_first"), F.col("_last")))
    old = stored.select(*KEY, F.col("pm25").alias("_old"), *MEASUREMENTS[1:])
    joined = old.join(inside.select(*KEY, F.col("pm25").alias("_mean")), KEY, "full_outer")
    source = F.when(F.col("_old").isNotNull(), "stored").when(F.col("_mean").isNotNull(), "readings")
    return joined.select(*KEY, F.coalesce("_old", "_mean").alias("pm25"), *MEASUREMENTS[1:], source.alias("pm25_source"))


def weather_fallback(grid: DataFrame, point: DataFrame) -> DataFrame:
    """Per (site, date): the whole grid record if any, else a complete point record; with its source."""
    g = grid.select(*KEY, F.struct(*WEATHER).alias("_g"))
    p = usable_point(point).select(*KEY, F.struct(*WEATHER).alias("_p"))
    joined = g.join(p, KEY, "full_outer")
    chosen = F.when(F.col("_g").isNotNull(), F.col("_g")).otherwise(F.col("_p"))
    source = F.when(F.col("_g").isNotNull(), F.lit("grid")).otherwise(F.lit("point"))
    return joined.select(*KEY, chosen.alias("_w"), source.alias("source")).select(
        *KEY, *[F.col("_w")[c].alias(c) for c in WEATHER], "source"
    )


def assemble(spine: DataFrame, aerosol: DataFrame, weather: DataFrame, pm25: DataFrame) -> DataFrame:
    """One row per spine day with aerosol, weather and PM2.5 from their sources (NULL if absent)."""
    rows = (
        spine.join(pm25.select(*KEY, "pm25"), KEY, "left")
        .join(aerosol.select(*KEY, "AOD_055"), KEY, "left")
        .join(weather.select(*KEY, *WEATHER), KEY, "left")
    )
    return rows.select(*KEY, *MEASUREMENTS)
