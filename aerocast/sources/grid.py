"""Pixel collections: chosen bands over a half-open time range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.sources.tables import read_table

COLLECTIONS = {
    "aerosol": ("aerosol_pixels", ["Optical_Depth_055"]),
    "weather": ("weather_pixels", [
        "temperature_2m", "dewpoint_temperature_2m", "u_component_of_wind_10m", "v_component_of_wind_10m",
        "surface_pressure", "total_precipitation_sum", "surface_solar_radiation_downwards_sum",
    ]),
}
PIXEL_KEY = ["ts", "x", "y", "lon", "lat"]


def scan_grid(spark: SparkSession, data_dir: str, collection: str, bands=None, start=None, end=None) -> DataFrame:
    """Pixel rows with start <= ts < end and the chosen bands.

    The time range and the column list reach the Parquet scan, so only the
    needed row groups and columns are read.
    """
    table, all_bands = COLLECTIONS[collection]
    chosen = list(bands) if bands else all_bands
    unknown = set(chosen) - set(all_bands)
    if unknown:
        raise ValueError(f"unknown bands for {collection}: {sorted(unknown)}")
    df = read_table(spark, data_dir, table)
    if start is not None:
        df = df.where(F.col("ts") >= F.to_timestamp(F.lit(str(start))))
    if end is not None:
        df = df.where(F.col("ts") < F.to_timestamp(F.lit(str(end))))
    return df.select(*PIXEL_KEY, *chosen)
