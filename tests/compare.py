"""Comparison of Spark results with DuckDB results or hand-built expectations."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, types as T

SQL_DIR = Path(__file__).resolve().parent.parent / "aerocast" / "plans" / "sql"
TABLES = [
    "sites", "boundaries", "daily_history", "daily_updates", "station_payloads", "weather_payloads",
    "aerosol_pixels", "weather_pixels", "pollutant_readings", "subindex_reports", "chat_messages",
]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm_value(v, dtype):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(dtype, T.DateType):
        return pd.Timestamp(v).date().isoformat()
    if isinstance(dtype, T.TimestampType):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.isoformat()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(v)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return int(v)
    if isinstance(dtype, T.BooleanType):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame, schema: T.StructType) -> list[tuple]:
    cols = [f.name for f in schema.fields]
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v, f.dataType) for v, f in zip(rec, schema.fields)))
    return out


def _sort_key(row, schema):
    key = []
    for v, f in zip(row, schema.fields):
        if v is None:
            key.append((0, ""))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            key.append((1, f"{round(v, 6):+.6e}"))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_equal(actual: list[tuple], expected: list[tuple], schema: T.StructType,
                      rel: float = 1e-9, abs_: float = 1e-9, context: str = ""):
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows vs {len(expected)} expected"
    a_sorted = sorted(actual, key=lambda r: _sort_key(r, schema))
    e_sorted = sorted(expected, key=lambda r: _sort_key(r, schema))
    for i, (ra, re) in enumerate(zip(a_sorted, e_sorted)):
        for v1, v2, f in zip(ra, re, schema.fields):
            assert _close(v1, v2, rel, abs_), f"{context}: row {i} column {f.name}: {v1!r} != {v2!r}\n{ra}\n{re}"


def assert_matches_sql(df: DataFrame, data_dir: str, name: str, **kw):
    expected_pdf = duck(data_dir).execute(oracle_sql(name)).fetchdf()
    schema = df.schema
    assert list(expected_pdf.columns) == [f.name for f in schema.fields], (
        f"{name}: columns {list(expected_pdf.columns)} vs {[f.name for f in schema.fields]}")
    actual = rows_of(df.toPandas(), schema)
    expected = rows_of(expected_pdf, schema)
    assert_rows_equal(actual, expected, schema, context=name, **kw)


def assert_df_rows(df: DataFrame, expected: list[tuple], **kw):
    schema = df.schema
    actual = [tuple(_norm_value(v, f.dataType) for v, f in zip(r, schema.fields)) for r in df.collect()]
    exp = [tuple(_norm_value(v, f.dataType) for v, f in zip(r, schema.fields)) for r in expected]
    assert_rows_equal(actual, exp, schema, **kw)
