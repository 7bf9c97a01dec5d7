"""The exported daily series: date parsing, typing, de-duplication and quality report."""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from aerocast.functions.dates import parse_date_text
from aerocast.schemas import CSV_HEADER, DAILY_RAW, MEASUREMENTS
from aerocast.sources.snapshots import CSV_TEXT

#: Header of the delivered CSV -> column of the series; other headers keep their names.
CSV_NAMES = dict(zip(CSV_HEADER, DAILY_RAW.fieldNames()))
#: Not in any file, so that an empty text in quotes isn't taken for a missing value.
NOT_A_VALUE = "\x00"


def csv_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """First line -> the CSV files below ``path`` that start with it.

    Lines are only scanned, not parsed, and one row per file reaches the driver.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min(F.struct("at", "value")).alias("first"))
    files = first.groupBy("first.value").agg(F.collect_list("file_path")).collect()
    # paths are given as URIs, and read as patterns
    return {header: [re.sub(r"([][{}*?\\])", r"\\\1", unquote(f)) for f in found] for header, found in files}


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """The daily series from CSV files, in the raw layout of the Parquet export.

    Each file starts with a header line, and a value belongs to the column that its
    own file's header names.  Files are read together with those of the same header.
    ``PM2.5`` and ``pm25`` are the same column; unknown columns are ignored; missing
    ones, empty fields and text that is no number are NULL.  Site text, empty text in
    quotes included, stays as it is.  Feed the result to ``daily_table`` for typed rows.
    """
    result = spark.createDataFrame([], DAILY_RAW)
    for header, files in sorted(csv_headers(spark, path).items()):
        names = [CSV_NAMES.get(n, n) for n in next(csv.reader([header.removeprefix("\ufeff")]), [])]
        columns = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        text = spark.read.schema(columns).options(**CSV_TEXT, nullValue=NOT_A_VALUE).option("multiLine", True).csv(files)
        result = result.unionByName(text.select(*[
            (F.col(f"_{names.index(f.name)}") if f.name in names else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in DAILY_RAW]))
    return result


def unparsed_lines(raw: DataFrame) -> DataFrame:
    """Lines that have no place in the series because their date doesn't parse."""
    return raw.where(parse_date_text("date").isNull())


def null_if_nan(c: str):
    """NaN and NULL both mean 'no value'; keep only NULL."""
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def normalize_dates(raw: DataFrame) -> DataFrame:
    """One row per exported line: site, the date text as stored and the parsed date."""
    return raw.select("site", F.col("date").alias("date_text"), parse_date_text("date").alias("date"))


def parsed_lines(raw: DataFrame) -> DataFrame:
    """Every exported line with a parsed date (NULL if unparsed) and NaN read as NULL."""
    return raw.select("site", parse_date_text("date").alias("date"), *[null_if_nan(c) for c in MEASUREMENTS])


def daily_table(raw: DataFrame) -> DataFrame:
    """One typed row per (site, calendar day) from the exported lines.

    Lines whose date does not parse are dropped.  Lines that share a site
    and day collapse into one row whose measurements are the largest
    non-null value among them, so the result does not depend on line order
    or repeats.  The aggregation is keyed by (site, day) with a map-side
    partial step, so repeated lines collapse before the shuffle and a site
    with a huge share of the lines is still spread over many tasks; later
    per-site windows shuffle only the de-duplicated rows.
    """
    lines = parsed_lines(raw).where(F.col("date").isNotNull())
    return lines.groupBy("site", "date").agg(*[F.max(c).alias(c) for c in MEASUREMENTS])


def quality_report(raw: DataFrame) -> DataFrame:
    """Per site: line counts, unparsed dates, repeats, conflicts, gaps and missing PM2.5.

    Two aggregation levels: (site, date) with a map-side partial step, so
    repeated lines collapse before the shuffle, then site over per-day rows.
    """
    lines = parsed_lines(raw)
    differs = []
    for c in MEASUREMENTS:
        mixed_nulls = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        differs.append((~F.max(c).eqNullSafe(F.min(c))) | mixed_nulls)
    conflict = differs[0]
    for d in differs[1:]:
        conflict = conflict | d
    per_day = (
        lines.groupBy("site", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            conflict.alias("conflicting"),
            F.max("pm25").isNull().alias("null_pm25"),
        )
    )
    parsed = F.col("date").isNotNull()
    report = per_day.groupBy("site").agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(~parsed, F.col("n")).otherwise(0)).alias("n_bad_date"),
        F.sum(F.when(parsed, F.col("n") - 1).otherwise(0)).alias("n_repeated"),
        F.count(F.when(parsed & F.col("conflicting"), True)).alias("n_conflicting"),
        F.count(F.when(parsed, True)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.when(parsed & F.col("null_pm25"), True)).alias("n_null_pm25"),
    )
    gap_days = F.coalesce(
        (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("long"), F.lit(0).cast("long")
    )
    return report.select(
        "site",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_bad_date").cast("long").alias("n_bad_date"),
        F.col("n_repeated").cast("long").alias("n_repeated"),
        F.col("n_conflicting").cast("long").alias("n_conflicting"),
        F.col("n_days").cast("long").alias("n_days"),
        "first_date",
        "last_date",
        gap_days.alias("n_gap_days"),
        F.col("n_null_pm25").cast("long").alias("n_null_pm25"),
    )
