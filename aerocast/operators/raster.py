"""Pixel grids clipped to site regions and reduced to daily regional means.

Point-in-polygon runs on the distinct grid cells only, never on the pixel
rows, and once per boundary feature however many sites share it.  Each
feature's bounding box is covered by coarse tiles, so matching cells to
candidate features is an equi-join on the tile key.  The even-odd ray test
then runs per (cell, feature) with higher-order functions inside the JVM,
over only the ring edges that span the cell's latitude band.  The
resulting (site, x, y) mask is small and joins back onto the pixels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TILE_DEGREES = 0.25

AEROSOL_BAND = "Optical_Depth_055"
# Reanalysis band -> stored column (the wind components are combined separately).
WEATHER_BANDS = {
    "temperature_2m": "temp_2m_K",
    "dewpoint_temperature_2m": "dewpoint_K",
    "total_precipitation_sum": "precipitation_m",
    "surface_solar_radiation_downwards_sum": "solar_radiation_Jm2",
    "surface_pressure": "surface_pressure_Pa",
}
U_BAND = "u_component_of_wind_10m"
V_BAND = "v_component_of_wind_10m"


def select_region(sites: DataFrame, boundaries: DataFrame) -> DataFrame:
    """(site, feature_id) for boundary features whose country and state names equal the site's."""
    s = sites.select("site", "ADM0_NAME", "ADM1_NAME")
    b = boundaries.select("feature_id", "ADM0_NAME", "ADM1_NAME")
    return s.join(b, ["ADM0_NAME", "ADM1_NAME"], "inner").select("site", "feature_id")


def grid_cells(pixels: DataFrame) -> DataFrame:
    """Distinct (x, y) cells of a pixel table with their centre lon/lat."""
    return pixels.groupBy("x", "y").agg(F.min("lon").alias("lon"), F.min("lat").alias("lat"))


BAND_MARGIN = 1e-9  # degrees; edges within this of a band still belong to it


def _ring_edges(ring: Column) -> Column:
    """The edges of a closed ring as structs (x1, y1, x2, y2)."""
    def edge(i):
        a, b = F.get(ring, i), F.get(ring, i + 1)
        return F.struct(a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2"))

    return F.transform(F.sequence(F.lit(0), F.size(ring) - 2), edge)


def _odd_crossings(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd ray test: does a ray from (px, py) towards +x cross an odd number of edges?"""
    def step(acc, e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        # a horizontal edge straddles no latitude; its division gives NULL
        x_cross = F.try_divide((e["x2"] - e["x1"]) * (py - e["y1"]), e["y2"] - e["y1"]) + e["x1"]
        return acc != (straddles & F.coalesce(px < x_cross, F.lit(False)))

    return F.aggregate(edges, F.lit(False), step)


def inside_feature(rings_edges: Column, px: Column, py: Column) -> Column:
    """Inside a feature: inside an odd number of its rings (later rings cut holes)."""
    hits = F.size(F.filter(rings_edges, lambda edges: _odd_crossings(edges, px, py)))
    return (hits % 2) == 1


def feature_tiles(features: DataFrame, tile: float = TILE_DEGREES) -> DataFrame:
    """Tiles (tx, ty) covering each feature's bounding box, each with the box and its band's edges.

    A horizontal ray at a latitude inside band ``ty`` can only cross edges
    whose latitude range reaches into that band, so a tile carries, per
    ring, just those edges.  Everything is computed within each feature's
    row (no shuffle); a tile holds at most the feature's own edges.
    """
    points = F.flatten("rings")
    lons = F.transform(points, lambda p: p["lon"])
    lats = F.transform(points, lambda p: p["lat"])
    boxed = features.select(
        "feature_id", F.transform("rings", _ring_edges).alias("edges"),
        F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"),
    )
    ty = F.sequence(F.floor(F.col("min_lat") / tile), F.floor(F.col("max_lat") / tile))
    banded = boxed.select("*", F.explode(ty).alias("ty"))
    low = F.col("ty") * tile - BAND_MARGIN
    high = (F.col("ty") + 1) * tile + BAND_MARGIN
    rings = F.transform("edges", lambda ring: F.filter(
        ring, lambda e: (F.least(e["y1"], e["y2"]) <= high) & (F.greatest(e["y1"], e["y2"]) >= low)))
    tx = F.sequence(F.floor(F.col("min_lon") / tile), F.floor(F.col("max_lon") / tile))
    return banded.select(
        "feature_id", "min_lon", "max_lon", "min_lat", "max_lat", "ty", rings.alias("rings"),
        F.explode(tx).alias("tx"),
    )


def clip_to_region(sites: DataFrame, boundaries: DataFrame, pixels: DataFrame,
                   tile: float = TILE_DEGREES) -> DataFrame:
    """(site, x, y) of the grid cells whose centre lies inside the site's region.

    Each needed feature is tested once per candidate cell, however many
    sites share it; cells meet features through an equi-join on tiles of
    the feature's bounding box, and the ray test uses only the edges of the
    cell's latitude band.
    """
    names = sites.select("ADM0_NAME", "ADM1_NAME").distinct()
    features = boundaries.join(names, ["ADM0_NAME", "ADM1_NAME"], "left_semi").select("feature_id", "rings")
    cells = grid_cells(pixels).select(
        "x", "y", "lon", "lat",
        F.floor(F.col("lon") / tile).alias("tx"), F.floor(F.col("lat") / tile).alias("ty"),
    )
    cand = cells.join(feature_tiles(features, tile), ["tx", "ty"]).where(
        F.col("lon").between(F.col("min_lon"), F.col("max_lon"))
        & F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
    )
    inside = cand.where(inside_feature(F.col("rings"), F.col("lon"), F.col("lat"))).select("feature_id", "x", "y")
    return inside.join(select_region(sites, boundaries), "feature_id").select("site", "x", "y").distinct()


def daily_composite(aerosol: DataFrame, band: str = AEROSOL_BAND, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per (UTC day, x, y): mean of the non-null passes; copies of a pass count once.

    ``keep`` names columns that are the same in all rows of a cell.
    """
    same = [F.min(c).alias(c) for c in keep]
    passes = aerosol.where(F.col(band).isNotNull()).groupBy("ts", "x", "y").agg(F.max(band).alias("v"), *same)
    return passes.groupBy(F.to_date("ts").alias("date"), "x", "y").agg(F.avg("v").alias("value"), *same)


def zonal_aod_mean(mask: DataFrame, composite: DataFrame) -> DataFrame:
    """Per (site, day): unweighted mean of the region cells' daily composites."""
    return (
        composite.join(mask, ["x", "y"])
        .groupBy("site", "date")
        .agg(F.avg("value").alias("AOD_055"))
    )


def spread_over_cells(mask: DataFrame, composite: DataFrame, means: DataFrame) -> DataFrame:
    """Each day's station mean of a site, spread over its region's cells in proportion to their aerosol.

    The plain mean over the cells of a day is the station mean again.  Days without
    a usable station mean or without aerosol have no rows, nor have cells without a
    value.  ``composite`` carries lon and lat.
    """
    cells = composite.join(mask, ["x", "y"]).join(means.where(F.col("pm25") != 0).select("site", "date", "pm25"), ["site", "date"])
    region = F.avg("value").over(Window.partitionBy("site", "date"))
    spread = cells.withColumn("_region", region).where(F.col("_region") > 0)
    return spread.select("site", "date", "x", "y", "lon", "lat", (F.col("pm25") * F.col("value") / F.col("_region")).alias("pm25"))


def weather_cells(weather: DataFrame) -> DataFrame:
    """One row per image cell (copies of (ts, x, y) collapse) with its UTC day."""
    bands = list(WEATHER_BANDS) + [U_BAND, V_BAND]
    return weather.groupBy("ts", "x", "y").agg(*[F.max(b).alias(b) for b in bands]).withColumn(
        "date", F.to_date("ts")
    )


def zonal_wind(mask: DataFrame, weather: DataFrame) -> DataFrame:
    """Per (site, day): regional means of all bands, including the wind components."""
    cells = weather_cells(weather).join(mask, ["x", "y"])
    aggs = [F.avg(b).alias(c) for b, c in WEATHER_BANDS.items()]
    aggs += [F.avg(U_BAND).alias("u_mean"), F.avg(V_BAND).alias("v_mean")]
    means = cells.groupBy("site", "date").agg(*aggs)
    return means.withColumn("wind_speed_10m", F.sqrt(F.col("u_mean") ** 2 + F.col("v_mean") ** 2))


def zonal_weather_mean(mask: DataFrame, weather: DataFrame) -> DataFrame:
    """Per (site, day): regional weather in stored units; wind from the mean components."""
    return zonal_wind(mask, weather).select("site", "date", *WEATHER_BANDS.values(), "wind_speed_10m")
