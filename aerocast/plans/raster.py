"""Jobs over satellite and reanalysis pixels: regions, clipping, composites, zonal means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.functions import aqi
from aerocast.operators import raster
from aerocast.plans.feeds import station_mean
from aerocast.sources import grid as grids
from aerocast.sources.tables import read_table

PIXEL_TABLES = {"aerosol": "aerosol_pixels", "weather": "weather_pixels"}


def _sites(spark, data_dir):
    return read_table(spark, data_dir, "sites")


def _boundaries(spark, data_dir):
    return read_table(spark, data_dir, "boundaries")


def region_mask(spark: SparkSession, data_dir: str, grid: str = "aerosol", pixels: DataFrame | None = None):
    """(site, x, y) cells of a grid inside each site's region."""
    px = pixels if pixels is not None else read_table(spark, data_dir, PIXEL_TABLES[grid])
    return raster.clip_to_region(_sites(spark, data_dir), _boundaries(spark, data_dir), px)


def select_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary features whose country and state names equal each site's."""
    return raster.select_region(_sites(spark, data_dir), _boundaries(spark, data_dir))


def clip_to_region(spark: SparkSession, data_dir: str, grid: str = "aerosol") -> DataFrame:
    """Grid cells (aerosol or weather grid) whose centres lie inside each site's region."""
    return region_mask(spark, data_dir, grid)


def daily_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aerosol pixel and UTC day: mean of the day's passes."""
    return raster.daily_composite(read_table(spark, data_dir, "aerosol_pixels"))


def zonal_aod_mean(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per site and day: mean over the region's cells of their daily aerosol composites."""
    px = grids.scan_grid(spark, data_dir, "aerosol", start=start, end=end)
    mask = region_mask(spark, data_dir, "aerosol", px)
    return raster.zonal_aod_mean(mask, raster.daily_composite(px))


def _weather_pixels(spark, data_dir, start=None, end=None):
    return grids.scan_grid(spark, data_dir, "weather", start=start, end=end)


def zonal_weather_mean(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per site and day: regional reanalysis weather in stored units."""
    px = _weather_pixels(spark, data_dir, start, end)
    return raster.zonal_weather_mean(region_mask(spark, data_dir, "weather", px), px)


def wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: mean wind components and the speed derived from them."""
    px = _weather_pixels(spark, data_dir)
    wind = raster.zonal_wind(region_mask(spark, data_dir, "weather", px), px)
    return wind.select("site", "date", "u_mean", "v_mean", "wind_speed_10m")


def aqi_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, day and aerosol cell of its region: the station PM2.5 spread by aerosol, with AQI and band."""
    pixels = read_table(spark, data_dir, "aerosol_pixels")
    composite = raster.daily_composite(pixels, keep=("lon", "lat"))
    cells = raster.spread_over_cells(region_mask(spark, data_dir, "aerosol", pixels), composite, station_mean(spark, data_dir))
    return cells.withColumn("aqi_int", aqi.aqi_int(aqi.pm25_to_aqi("pm25"))).withColumn("category", aqi.category("aqi_int"))


def scan_grid(spark: SparkSession, data_dir: str, collection: str = "aerosol", bands=None,
              start="2024-12-25", end="2025-01-01") -> DataFrame:
    """Chosen bands of a pixel collection for start <= ts < end (UTC)."""
    return grids.scan_grid(spark, data_dir, collection, bands, start, end)
