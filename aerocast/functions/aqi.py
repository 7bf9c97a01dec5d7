"""AQI value, band, colour and band-edge warning as Column expressions.

The project's AQI is the PM2.5 value itself rounded to two decimals (no
breakpoint table).  Bands and warnings are read from the integer AQI.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# AQI bands: (upper bound inclusive, name, display colour); above the last bound is Severe.
BANDS = [
    (50, "Good", "#00e400"),
    (100, "Satisfactory", "#9cff00"),
    (200, "Moderate", "#ffff00"),
    (300, "Poor", "#ff7e00"),
    (400, "Very Poor", "#ff0000"),
]
TOP_BAND = ("Severe", "#7e0023")
UNKNOWN = "Unknown"
TRANSITION_MARGIN = 15
TRANSITION_TEXT = "Air quality is in the {lower} to {upper} transition zone"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2_half_even(c) -> Column:
    """Round to two decimals, ties to even: rint(x * 100) / 100."""
    return F.rint(_col(c) * 100.0) / 100.0


def round_half_even_int(c) -> Column:
    """Round to a whole number, ties to even, as an integer."""
    return F.rint(_col(c)).cast("int")


def pm25_to_aqi(pm25) -> Column:
    """The AQI value of a PM2.5 reading: the reading rounded half-even to two decimals."""
    return round2_half_even(pm25)


def aqi_int(aqi) -> Column:
    """The whole-number AQI that bands and warnings are read from."""
    return round_half_even_int(aqi)


def category(aqi) -> Column:
    """Band name of an AQI; a missing value is Unknown."""
    a = _col(aqi)
    expr = F.when(a.isNull(), F.lit(UNKNOWN))
    for bound, name, _ in BANDS:
        expr = expr.when(a <= bound, F.lit(name))
    return expr.otherwise(F.lit(TOP_BAND[0]))


def color(aqi) -> Column:
    """Display colour of an AQI band; a missing value has no colour."""
    a = _col(aqi)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for bound, _, colour in BANDS:
        expr = expr.when(a <= bound, F.lit(colour))
    return expr.otherwise(F.lit(TOP_BAND[1]))


def transition_message(aqi, margin: int = TRANSITION_MARGIN) -> Column:
    """Warning when an AQI lies within ``margin`` of a band edge, but not on it.

    Edges are tried from the lowest up and the first match wins.
    """
    a = _col(aqi)
    names = [name for _, name, _ in BANDS] + [TOP_BAND[0]]
    expr = None
    for i, (bound, _, _) in enumerate(BANDS):
        text = F.lit(TRANSITION_TEXT.format(lower=names[i], upper=names[i + 1]))
        near = a.between(bound - margin, bound - 1) | a.between(bound + 1, bound + margin)
        expr = F.when(near, text) if expr is None else expr.when(near, text)
    return expr.otherwise(F.lit(None).cast("string"))
