"""Window features against pandas' own shift, rolling and interpolate on generated series."""

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings, strategies as st

from aerocast.operators import features as feat
from aerocast.operators import gaps
from aerocast.schemas import DAILY

values = st.one_of(st.none(), st.floats(min_value=-5, max_value=500, allow_nan=False).map(lambda v: round(v, 2)))
series = st.lists(values, min_size=1, max_size=40)
day_steps = st.lists(st.integers(min_value=1, max_value=3), min_size=40, max_size=40)


def _frame(spark, pm, aod, steps):
    d = dt.date(2023, 1, 1)
    rows = []
    for i, (p, a) in enumerate(zip(pm, aod)):
        rows.append(("S", d, p, a) + (1.0,) * 6)
        d += dt.timedelta(days=steps[i])
    return spark.createDataFrame(rows, DAILY)


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(map(_none, got), map(_none, want)):
        if w is None:
            assert g is None
        else:
            assert g is not None and math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pm=series, steps=day_steps, data=st.data())
def test_row_features_match_pandas(spark, pm, steps, data):
    aod = data.draw(st.lists(values, min_size=len(pm), max_size=len(pm)))
    out = feat.with_features(_frame(spark, pm, aod, steps)).orderBy("date").toPandas()
    s = pd.Series(pm, dtype=float)
    a = pd.Series(aod, dtype=float)
    for k in range(1, 8):
        _same(out[f"pm25_lag{k}"].tolist(), s.shift(k).tolist())
    _same(out["aod_lag2"].tolist(), a.shift(2).tolist())
    _same(out["pm25_roll3"].tolist(), s.rolling(3).mean().tolist())
    _same(out["pm25_roll7"].tolist(), s.rolling(7).mean().tolist())
    _same(out["pm25_trend"].tolist(), (s.shift(1) - s.shift(3)).tolist())
    nxt = s.shift(-1)
    _same(out["target"].tolist(), [math.log1p(v) if v == v and v > -1 else None for v in nxt])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(aod=series, steps=day_steps)
def test_interpolation_matches_pandas(spark, aod, steps):
    pm = [1.0] * len(aod)
    out = gaps.interpolate(_frame(spark, pm, aod, steps)).orderBy("date").toPandas()
    want = pd.Series(aod, dtype=float).interpolate(limit_direction="both")
    _same(out["AOD_055"].tolist(), want.tolist())
