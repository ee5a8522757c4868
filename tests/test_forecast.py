"""Forecasts against a line fitted by NumPy, and their accuracy on years already known."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.plans import dynamics
from serieslake.plans.clean import QUARTERS
from tests.conftest import data_dir

SCHEMA = "series_id string, year int, period string, value double"


def full_years(rows):
    out = defaultdict(lambda: defaultdict(dict))
    for r in rows:
        if r.period in QUARTERS and not math.isnan(r.value):
            out[r.series_id][r.year][r.period] = r.value
    return {s: {y: [q[p] for p in QUARTERS] for y, q in sorted(years.items()) if len(q) == 4} for s, years in out.items()}


def plain_forecast(years, year):
    used = sorted(y for y in years if y < year)[-6:]
    values = np.array([years[y] for y in used])
    slope = np.polyfit(np.array(used) - year, values.mean(axis=1), 1)[0]
    return values.mean(axis=0) + slope * (year - np.mean(used))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_forecasts_are_right_and_beat_repeating_the_last_year(spark, sample):
    current = jobs.upsert_current_observations(spark, data_dir(sample)).collect()
    known = {s: years for s, years in full_years(current).items() if len(years) >= 6}
    got = defaultdict(dict)
    for r in jobs.forecast_next_year(spark, data_dir(sample)).collect():
        assert math.isfinite(r.forecast)
        got[r.series_id, r.kind, r.year][r.period] = (r.actual, r.forecast)
    assert set(got) == {(s, kind, max(y) + (kind == "forecast")) for s, y in known.items() for kind in ("test", "forecast")}
    errors, repeated = [], []
    for (series, kind, year), quarters in got.items():
        years = known[series]
        actual, forecast = zip(*[quarters[q] for q in QUARTERS])
        assert forecast == pytest.approx(plain_forecast(years, year), rel=1e-6, abs=1e-6)
        assert list(actual) == (years[year] if kind == "test" else [None] * 4)
        before = np.array([v for y, v in years.items() if y < max(years)])
        change = np.abs(np.diff(before, axis=0)).mean()
        if kind == "test" and change:
            errors.append(np.abs(np.subtract(forecast, actual)).mean() / change)
            repeated.append(np.abs(before[-1] - actual).mean() / change)
    assert statistics.median(errors) <= 0.85 * statistics.median(repeated)


def test_the_last_full_year_does_not_change_its_own_test(spark):
    rows = [("s", 2000 + y, q, 10.0 * y + i) for y in range(8) for i, q in enumerate(QUARTERS)]
    rows += [("s", 2008, "Q01", 1.0), ("s", 2007, "Q05", 9.0), ("short", 2000, "Q01", 1.0)]
    rows += [("gap", y, q, float("nan") if (y, q) == (2003, "Q02") else 5.0) for y in range(2000, 2006) for q in QUARTERS]
    current = spark.createDataFrame(rows, SCHEMA)
    other = current.withColumn("value", F.when(F.col("year") == 2007, -1e6).otherwise(F.col("value")))
    tests = [{r.period: r.forecast for r in dynamics.forecast_next_year(df).filter("kind = 'test'").collect()} for df in (current, other)]
    assert tests[0] == tests[1] == pytest.approx({q: 70.0 + i for i, q in enumerate(QUARTERS)})
    assert {r.series_id for r in dynamics.forecast_next_year(current).collect()} == {"s"}
