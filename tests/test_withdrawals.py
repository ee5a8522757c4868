"""Withdrawn landings: the repaired tables equal tables built without them."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.plans import analytics, clean, withdrawals
from serieslake.sources.tables import read_table
from tests.compare import as_counter, canon
from tests.conftest import data_dir


def current_values(rows):
    """The winning (landed_at, value, footnote) of each key, found row by row."""
    rank = lambda r: (r.landed_at, r.value != r.value, 0.0 if r.value != r.value else r.value, r.footnote_codes is not None, r.footnote_codes or "")
    out = {}
    for r in rows:
        key = (r.series_id, r.year, r.period)
        if key not in out or rank(r) > rank(out[key]):
            out[key] = r
    return {key: (r.value, r.footnote_codes, r.landed_at) for key, r in out.items()}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_withdraw_landings(spark, sample):
    source = data_dir(sample)
    changes = jobs.withdraw_landings(spark, source).collect()
    rows = clean.clean_observations(jobs.source_observations(spark, source), keep=["source_file", "landed_at"])
    faulty = (F.col("source_file") == jobs.FAULTY_FILE) & (F.col("landed_at") >= F.lit(jobs.FAULTY_SINCE))
    kept = rows.filter(~faulty)
    old, new = current_values(rows.collect()), current_values(kept.collect())
    want = [
        (*key, "restored" if key in new else "removed", row[0], row[2], *(new[key][::2] if key in new else (None, None)))
        for key, row in old.items()
        if key not in new or canon(row) != canon(new[key])
    ]
    assert want and as_counter(changes) == as_counter(want)

    labels = [f(spark, source) for f in (jobs.clean_series_rows, jobs.clean_sector_rows, jobs.clean_measure_rows)]
    current = read_table(spark, withdrawals.CURRENT)
    expected = {
        withdrawals.OBSERVATIONS: as_counter(kept.collect()),
        withdrawals.WITHDRAWN: as_counter(rows.filter(faulty).collect()),
        withdrawals.CURRENT: as_counter([(*key, *row) for key, row in new.items()]),
        withdrawals.BEST_YEAR: as_counter(analytics.best_year_per_series(current, *labels).collect()),
    }
    tables = lambda: {name: as_counter(read_table(spark, name).collect()) for name in withdrawals.TABLES}
    assert tables() == expected
    assert withdrawals.withdraw(spark, jobs.FAULTY_FILE, jobs.FAULTY_SINCE, *labels).count() == 0
    assert tables() == expected


def test_only_values_landed_since_the_fault_move(spark, small_dir, monkeypatch):
    # Made-up rows: a full history, then a faulty file with two recent years.
    good, bad = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2021, 2022))
    rows = [("S", y, "Q01", float(y), None, "all", good) for y in range(1990, 2021)]
    rows += [("S", y, p, 1.0, None, "recent", bad) for y in (2019, 2020) for p in ("Q01", None)]
    columns = "series_id string, year int, period string, value double, footnote_codes string, source_file string, landed_at timestamp"
    labels = [f(spark, small_dir) for f in (jobs.clean_series_rows, jobs.clean_sector_rows, jobs.clean_measure_rows)]
    withdrawals.build_tables(spark.createDataFrame(rows, columns), *labels)

    plans, replace = {}, withdrawals.replace_table

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return replace(df, name)

    monkeypatch.setattr(withdrawals, "replace_table", noted)
    changes = withdrawals.withdraw(spark, "recent", bad, *labels).collect()
    assert {(r.year, r.period, r.action, r.new_value) for r in changes} == {
        (2019, "Q01", "restored", 2019.0), (2020, "Q01", "restored", 2020.0), (2019, None, "removed", None), (2020, None, "removed", None)
    }
    assert {(r.year, r.value) for r in read_table(spark, withdrawals.CURRENT).collect()} == {(y, float(y)) for y in range(1990, 2021)}
    assert re.search(r"Filter .*landed_at#\d+ >= 2022-01-01", plans[withdrawals.CURRENT])
