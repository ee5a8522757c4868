"""Tables built from surveys' landed files, and reports on current values.

The small files are made up for the tests; the others are compared with plain
Python over the sample tables.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from serieslake import jobs
from serieslake.plans import revisions
from serieslake.plans.raw import land_observations, read_observation_files
from serieslake.sources.tsv import read_tsv, write_landings
from tests.compare import as_counter
from tests.conftest import data_dir

HEADER = b"series_id   \tyear\tperiod\t value\tfootnote_codes\n"
FILES = "file_id long, path string, landed_at timestamp, content binary"


def day(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def made_up_files():
    data = "aa/aa.data.1.AllData"
    return [
        (1, data, day(0), HEADER + b"OLD\t2020\tQ01\t1\t\n"),
        (2, data, day(1), HEADER.replace(b"\n", b"\r\n") + b"S1  \t2020\tQ01\t 1.5\tR\textra\r\n\r\nS1\t2020\tQ02\t2\r\nS\xff\t2021\tQ01\t3\t\r\n\t2020\tQ01\t1\t\r\nS1\t2020\tQ03\t-\t"),
        (3, data, day(2), HEADER.replace(b"year", b"Year") + b"NEW\t2020\tQ01\t1\t\n"),
        (4, data, day(3), b""),
        (5, "aa/archive/aa.data.1.AllData", day(4), HEADER + b"X\t2020\tQ01\t1\t\n"),
        (6, "bb/bb.data.1.AllData", day(1), HEADER + b"S1\t2019\tQ01\t7\t\n"),
        (7, "aa/aa.series", day(0), b"measure_code\tseries_id\tother\tsector_code\n01\tS1  \tx\t10 \n"),
        (8, "aa/aa.sector", day(0), b"anything\tname\tlevel\n10\tFarms\t0\n"),
        (9, "aa/aa.sector", day(1), b"<html>refused</html>\n"),
        (10, "bb/bb.sector", day(0), b"sector_code\tsector_text\n10\tMines\n"),
        (11, "aa/aa.measure", day(0), b"code\ttext\n01\tOutput\n"),
    ]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def landed(spark, sample):
    """Per series the quarterly rows in landing order."""
    by_series = defaultdict(list)
    for row in jobs.landed_clean_rows(spark, sample).filter("period IN ('Q01', 'Q02', 'Q03', 'Q04')").collect():
        by_series[row["series_id"]].append(row)
    return by_series


def current(rows):
    """Latest value per year and quarter, the greatest of one landing (NaN above numbers)."""
    best = {}
    for row in rows:
        rank = (row["landed_at"], math.isnan(row["value"]), 0.0 if math.isnan(row["value"]) else row["value"])
        key = (row["year"], row["period"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row["value"])
    return {key: value for key, (_, value) in best.items()}


def test_best_year_history(spark, sample, landed):
    want = []
    smallest = sorted(landed, key=lambda s: len(landed[s]))[: len(landed) * 9 // 10]
    for series_id in smallest:
        rows, previous = landed[series_id], None
        for at in sorted({row["landed_at"] for row in rows}):
            totals = defaultdict(float)
            for (year, _), value in sorted(current([r for r in rows if r["landed_at"] <= at]).items()):
                totals[year] += value
            year = max(totals, key=lambda y: (math.isnan(totals[y]), 0 if math.isnan(totals[y]) else round(totals[y], 6), -y))
            if year != previous:
                want.append((series_id, at, year, totals[year], previous))
            previous = year
    got = [row for row in jobs.best_year_history(spark, sample).collect() if row["series_id"] in set(smallest)]
    assert as_counter(got) == as_counter(want)


def test_series_population_correlation(spark, sample, landed):
    population = defaultdict(list)
    for row in jobs.clean_population_rows(spark, sample).collect():
        population[row["year"]].append(row["population"])
    want = {}
    for series_id, rows in landed.items():
        firsts = {y: v for (y, q), v in current(rows).items() if q == "Q01" and not math.isnan(v)}
        if pairs := [(v, p) for y, v in firsts.items() for p in population.get(y, [])]:
            want[series_id] = pairs
    got = {r["series_id"]: r for r in jobs.series_population_correlation(spark, sample).collect()}
    assert set(got) == set(want)
    for series_id, pairs in want.items():
        values, people = zip(*pairs)
        assert got[series_id]["n_pairs"] == len(pairs)
        if min(values) == max(values) or min(people) == max(people):
            assert got[series_id]["correlation"] is None
            continue
        mv, mp = math.fsum(values) / len(pairs), math.fsum(people) / len(pairs)
        product = math.fsum((v - mv) * (p - mp) for v, p in pairs)
        size = math.sqrt(math.fsum((v - mv) ** 2 for v in values) * math.fsum((p - mp) ** 2 for p in people))
        assert got[series_id]["correlation"] == pytest.approx(product / size, abs=1e-9)


def test_rebased_index_series(spark, sample, landed):
    indexes = {r["series_id"] for r in jobs.clean_series_rows(spark, sample).filter("duration_code = '1'").collect()}
    want = []
    for series_id in indexes & set(landed):
        values = current(landed[series_id])
        base = [v for (year, _), v in values.items() if year == jobs.INDEX_BASE_YEAR]
        if len(base) == 4 and sum(base) and not math.isnan(sum(base)):
            want += [(series_id, y, q, v, 100 * v / (sum(base) / 4)) for (y, q), v in values.items()]
    assert as_counter(jobs.rebased_index_series(spark, sample).collect()) == as_counter(want)


def test_number_of_landed_files_ignores_input_tasks(spark, small_dir, work_dir):
    rows = jobs.source_observations(spark, small_dir)
    landings = rows.select("source_file", "landed_at").distinct().count()
    write_landings(rows.repartition(40), f"{work_dir}/landed")
    files = read_tsv(spark, f"{work_dir}/landed", with_file_path=True).select("_file_path").distinct().count()
    assert files <= landings + 8


def test_revisions_move_rows_once(spark, small_dir):
    plan = revisions.observation_revisions(jobs.landed_clean_rows(spark, small_dir))
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_best_year_history_moves_landed_rows_once(spark, small_dir):
    """Comparing versions needs no further shuffle after the rows have moved to their series and year."""
    rows = jobs.landed_clean_rows(spark, small_dir)
    plan = revisions.best_year_history(rows)._jdf.queryExecution().executedPlan().toString()
    by_key = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "period" in line.split("hashpartitioning(")[1].split("),")[0]]
    assert "REPARTITION_BY_COL" in plan and not by_key


def test_landings_are_checked_against_their_header(spark, small_dir, work_dir):
    header = land_observations(jobs.source_observations(spark, small_dir), work_dir)
    looked_up, given = (read_observation_files(spark, work_dir, names) for names in (None, header))
    assert given.columns == looked_up.columns and as_counter(given.collect()) == as_counter(looked_up.collect())
    with pytest.raises(Exception, match="header"):
        read_observation_files(spark, work_dir, ["other", *header[1:]]).collect()
