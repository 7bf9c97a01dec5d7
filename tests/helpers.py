"""Small DataFrames built by the tests themselves."""

import datetime as dt


from aerocast.schemas import DAILY, MEASUREMENTS


def day(n: int, start=dt.date(2024, 1, 1)) -> dt.date:
    return start + dt.timedelta(days=n - 1)


def daily_rows(spark, pm25_values, aod_values=None, site="S1", start=dt.date(2024, 1, 1), weather=280.0):
    """A daily series with the given PM2.5 (and aerosol) values on consecutive days; weather complete."""
    aod_values = aod_values if aod_values is not None else [500.0] * len(pm25_values)
    rows = []
    for i, (p, a) in enumerate(zip(pm25_values, aod_values)):
        rows.append((site, start + dt.timedelta(days=i), p, a) + (weather,) * 6)
    return spark.createDataFrame(rows, DAILY)


def one_row(spark, site, date, **values):
    row = (site, date) + tuple(values.get(c) for c in MEASUREMENTS)
    return spark.createDataFrame([row], DAILY)


def col_values(df, column, order="date"):
    return [r[column] for r in df.orderBy(order).select(column).collect()]

