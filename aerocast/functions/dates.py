"""Parsing of date text whose lines differ in format."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted date layouts, tried in this order; the first valid calendar date wins.
# Each layout is recognised by its shape first, so a line is parsed only with
# the formats that can fit it.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
]


def parse_date_text(c, formats=DATE_FORMATS) -> Column:
    """Trim the text and parse it with each fitting format in turn; NULL if none gives a date.

    Parsing is strict, so impossible dates such as 31/02/2024 give NULL
    rather than rolling over, and a failure never raises.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    attempts = [F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(fmt))) for shape, fmt in formats]
    return F.coalesce(*attempts).cast("date")
