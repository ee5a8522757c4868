"""As-of population, totals at every level and series' movements against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.operators.as_of import last_known
from serieslake.plans import analytics, clean, dynamics
from serieslake.plans.clean import QUARTERS
from tests.compare import as_counter
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def totals(spark, sample):
    return jobs.current_annual_totals(spark, sample).collect()


def test_population_known_at_landing(spark, sample):
    history = jobs.population_history(spark, sample).collect()
    by_year = defaultdict(list)
    for r in history:
        by_year[r.year].append(r)
    answers, want = {}, Counter()
    for r in clean.clean_observations(jobs.source_observations(spark, sample), keep=["source_file", "landed_at"]).collect():
        key = (r.year, r.landed_at)
        if key not in answers:
            known = max(((h.fetched_at, h.fetch_id) for h in by_year[r.year] if h.fetched_at <= r.landed_at), default=None)
            found = [(h.fetch_id, h.nation_id, h.population) for h in by_year[r.year] if known and h.fetch_id == known[1]]
            answers[key] = found or [(None, None, None)]
        row = (r.series_id, r.year, r.period, r.value, r.source_file, r.landed_at)
        want.update(as_counter([row + answer for answer in answers[key]]))
    got = jobs.population_known_at_landing(spark, sample)
    assert as_counter(got.collect()) == want


def test_last_known_across_buckets(spark):
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    events = [("a", day(3), 1), ("a", day(3), 2), ("a", day(40), 3), ("b", day(0), 4)]
    moments = [("a", day(n)) for n in (0, 3, 4, 35, 40, 400)] + [("b", day(0)), ("b", day(99)), ("c", day(1)), ("a", day(4))]
    got = last_known(
        spark.createDataFrame(moments, "k string, at timestamp"), spark.createDataFrame(events, "k string, at timestamp, id int"), ["k"], [], "id", F.date_trunc("month", "at")
    ).collect()
    assert sorted(tuple(r) for r in got) == [
        ("a", day(0), None), ("a", day(3), 2), ("a", day(4), 2), ("a", day(35), 2), ("a", day(40), 3), ("a", day(400), 3),
        ("b", day(0), 4), ("b", day(99), 4), ("c", day(1), None),
    ]


def test_totals_at_every_level(spark, sample, totals):
    codes = defaultdict(set)
    for r in jobs.clean_series_rows(spark, sample).collect():
        codes[r.series_id].add((r.sector_code, r.measure_code))
    sums, ids = defaultdict(list), defaultdict(set)
    for r in totals:
        for sector, measure in codes.get(r.series_id, {(None, None)}):
            values = {"sector_code": sector, "measure_code": measure, "year": r.year}
            for n in range(4):
                for level in itertools.combinations(values, n):
                    key = (",".join(level), *[values[c] if c in level else None for c in values])
                    sums[key].append(r.total_value)
                    ids[key].add(r.series_id)
    got = {tuple(r)[:4]: r for r in jobs.totals_at_every_level(spark, sample).collect()}
    assert set(got) == set(sums)
    for key, values in sums.items():
        assert got[key].n_series == len(ids[key])
        assert got[key].total_value == pytest.approx(math.fsum(values), rel=1e-9, abs=1e-6, nan_ok=True)


def test_a_null_code_is_no_subtotal(spark):
    totals = spark.createDataFrame([("x", 2020, 1.0, 4), ("y", 2020, 2.0, 4)], "series_id string, year int, total_value double, n_quarters long")
    series = spark.createDataFrame([("x", "10", None)], "series_id string, sector_code string, measure_code string")
    got = {(r.level, r.sector_code): r.total_value for r in analytics.totals_at_every_level(totals, series).collect() if r.level in ("", "sector_code")}
    assert got == {("", None): 3.0, ("sector_code", "10"): 1.0, ("sector_code", None): 2.0}


def plain_adjustment(values):
    """Trend, season, rest and adjusted value of each (year, quarter from 1)."""
    at = lambda year, quarter, k: values.get(divmod(year * 4 + quarter - 1 + k, 4)[0:1] + (divmod(year * 4 + quarter - 1 + k, 4)[1] + 1,))
    trend, out = {}, {}
    for year, quarter in values:
        near = [at(year, quarter, k) for k in range(-2, 3)]
        if None not in near:
            trend[year, quarter] = (near[0] / 2 + near[1] + near[2] + near[3] + near[4] / 2) / 4
    for year, quarter in values:
        raw = []
        for q in range(1, 5):
            around = [values[y, q] - trend[y, q] for y in range(year - 3, year + 4) if (y, q) in trend]
            raw.append(math.fsum(around) / len(around) if around else None)
        season = None if None in raw else raw[quarter - 1] - math.fsum(raw) / 4
        own = trend.get((year, quarter))
        adjusted = None if season is None else values[year, quarter] - season
        out[year, quarter] = (own, season, None if None in (own, adjusted) else adjusted - own, adjusted)
    return out


def test_seasonal_adjustment(spark, sample):
    unadjusted = {r.series_id for r in jobs.clean_series_rows(spark, sample).collect() if r.seasonal == "U"}
    series = defaultdict(dict)
    for r in jobs._current_rows(spark, sample).collect():
        if r.series_id in unadjusted and r.period in QUARTERS and not math.isnan(r.value):
            series[r.series_id][r.year, int(r.period[2])] = r.value
    rows = jobs.seasonal_adjustment(spark, sample).collect()
    assert len(rows) == sum(map(len, series.values())) > 0
    want = {s: plain_adjustment(v) for s, v in series.items()}
    for r in rows:
        small = 1e-9 * max(map(abs, series[r.series_id].values()))
        expected = want[r.series_id][r.year, int(r.period[2])]
        for got, value in zip((r.trend, r.season, r.rest, r.adjusted), expected):
            assert (got is None) == (value is None) and (got is None or abs(got - value) <= small)


def test_a_planted_season_is_found(spark):
    season = [5.0, -3.0, 1.0, -3.0]
    rows = [("s", y, q, 100 + 4 * (y - 2000) + i + season[i], None, None) for y in range(2000, 2010) for i, q in enumerate(QUARTERS)]
    current = spark.createDataFrame(rows, "series_id string, year int, period string, value double, footnote_codes string, landed_at timestamp")
    series = spark.createDataFrame([("s", "U"), ("s", "U")], "series_id string, seasonal string")
    got = dynamics.seasonal_adjustment(current, series).collect()
    assert len(got) == 40 and all(r.season == pytest.approx(season[int(r.period[2]) - 1]) for r in got)
    assert all(r.rest == pytest.approx(0, abs=1e-9) for r in got if r.trend is not None)


def criterion(years, logs, cuts):
    total = 0.0
    for a, b in zip(cuts, cuts[1:]):
        x, y = np.array(years[a:b], float), np.array(logs[a:b])
        slope, base = np.polyfit(x - x.mean(), y, 1)
        total += float(((y - base - slope * (x - x.mean())) ** 2).sum())
    n = len(years)
    return n * math.log(max(total / n, 1e-12)) + 3 * (len(cuts) - 2) * math.log(n)


def all_cuts(n, start=0):
    if start == n:
        yield [n]
    for end in range(start + 5, n + 1):
        for rest in all_cuts(n, end):
            yield [start, *rest]


def test_trend_breaks_cost_as_little_as_any_cuts(spark, totals):
    """Over 18 years of each series, so that all cuts can be tried."""
    short = [r for r in totals if 2000 <= r.year < 2018]
    series = defaultdict(dict)
    for r in short:
        if r.n_quarters == 4:
            series[r.series_id][r.year] = r.total_value
    wanted = {s: v for s, v in series.items() if len(v) >= 5 and all(t > 0 for t in v.values())}
    found = defaultdict(list)
    for r in dynamics.trend_breaks(spark.createDataFrame(short, "series_id string, year int, total_value double, n_quarters long")).collect():
        found[r.series_id].append(r)
    assert set(found) == set(wanted)
    for series_id in sorted(wanted)[:25]:
        years = sorted(wanted[series_id])
        logs = [math.log(wanted[series_id][y]) for y in years]
        runs = sorted(found[series_id], key=lambda r: r.first_year)
        cuts = [years.index(r.first_year) for r in runs] + [len(years)]
        assert all(r.n_years == b - a and r.last_year == years[b - 1] for r, a, b in zip(runs, cuts, cuts[1:]))
        best = min(criterion(years, logs, c) for c in all_cuts(len(years)))
        assert criterion(years, logs, cuts) <= best + 1e-6


def test_a_planted_break_is_found():
    years = np.arange(1990.0, 2010)
    values = np.where(years < 2000, 100 * 1.02 ** (years - 1990), 100 * 1.02**9 * 1.1 ** (years - 1999))
    (a, b, first), (c, d, second) = dynamics.break_trend(years, values)
    assert b + 1 == c in (9, 10) and math.exp(first) == pytest.approx(1.02) and math.exp(second) == pytest.approx(1.1)


def test_series_moving_alike(spark):
    """Groups of made-up series around common movements, some of them in other units."""
    rng = np.random.default_rng(4)
    levels = {}
    for group in range(30):
        common = rng.normal(size=12)
        for k in range(8):
            changes = common + rng.normal(size=12) * rng.choice([0, 0.2, 0.5])
            levels[f"s{group}-{k}"] = np.cumsum([50, *changes]) * 10.0 ** (k % 3)
    levels["steady"] = np.arange(13.0)
    rows = [(s, 2005 + i, float(4 * v), 4) for s, own in levels.items() for i, v in enumerate(own)]
    rows += [("short", 2005, 1.0, 4), *[("nan", y, math.nan if y == 2010 else y * 1.5, 4) for y in range(2005, 2018)]]
    totals = spark.createDataFrame(rows, "series_id string, year int, total_value double, n_quarters long")
    names = sorted(set(levels) - {"steady"})
    between = np.corrcoef([np.diff(levels[s]) for s in names])
    want = {(a, b): between[i, j] for i, a in enumerate(names) for j, b in enumerate(names) if i < j and between[i, j] >= 0.9}
    found = dynamics.moving_alike(dynamics.yearly_profiles(totals, 2005, 2017), 12, 0.9).collect()
    got = {(r.series_a, r.series_b): r.correlation for r in found}
    assert len(want) > 300 and len(got) == len(found) and set(got) <= set(want) and len(got) >= 0.99 * len(want)
    assert all(c == pytest.approx(want[pair], abs=1e-9) for pair, c in got.items())


def test_profiles_of_several_blocks_are_all_compared(spark, monkeypatch, work_dir):
    """Random profiles in small blocks and tiles: every pair is found once, and no table is sent whole to all tasks."""
    monkeypatch.setattr(dynamics, "BLOCK_PROFILES", 30)
    monkeypatch.setattr(dynamics, "TILE", 7)
    vectors = np.random.default_rng(8).normal(size=(400, 4))
    vectors -= vectors.mean(1, keepdims=True)
    vectors /= np.sqrt((vectors**2).sum(1, keepdims=True))
    rows = [(f"s{i}", v.tolist()) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "series_id string, profile array<double>").write.parquet(f"{work_dir}/profiles")
    found = dynamics.moving_alike(spark.read.parquet(f"{work_dir}/profiles"), 4, 0.9)
    between = vectors @ vectors.T
    want = Counter(tuple(sorted((f"s{i}", f"s{j}"))) for i, j in zip(*np.nonzero(between >= 0.9)) if i < j)
    assert len(want) > 1000 and Counter((r.series_a, r.series_b) for r in found.collect()) == want
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
