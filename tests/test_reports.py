"""Reports on small made-up tables, against results computed by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from serieslake import refresh
from serieslake.operators.hierarchy import parent_links, root_paths
from serieslake.plans import analytics, quality_reports

FIRST, SECOND = dt.datetime(2020, 1, 1), dt.datetime(2020, 4, 1)
CLEAN = "series_id string, year int, period string, value double, footnote_codes string"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(
        [
            ("A  ", "2019", "Q01", "  1.5", None, "f", FIRST),
            ("A  ", "2019", "Q01", "  1.5", None, "f", FIRST),
            ("A", "2020", "Q02", "NaN", None, "f", FIRST),
            ("B", "2013.0", "Q01", "-", "P", "f", FIRST),
            (None, "2018", "M13", "2", None, "f", SECOND),
            ("B", "2021", None, "3", None, "f", SECOND),
        ],
        "series_id string, year string, period string, value string, footnote_codes string, source_file string, landed_at timestamp",
    )


@pytest.fixture(scope="module")
def observations(spark):
    return spark.createDataFrame(
        [("A", 2019, "Q01", 1.0, None), ("A", 2019, "Q03", 2.0, None), ("A", 2019, "Q05", 9.0, None)]
        + [("B", 2020, f"Q0{q}", 1.0, None) for q in range(1, 5)]
        + [("B", 2022, "Q05", 4.0, None)],
        CLEAN,
    )


def test_rule_counts(raw):
    assert rows(quality_reports.quality_rule_counts(raw)) == [
        ("period_missing", False, 1, 6),
        ("period_unknown", False, 1, 6),
        ("series_id_missing", True, 1, 6),
        ("value_invalid", True, 1, 6),
        ("value_nan", False, 1, 6),
        ("year_invalid", True, 1, 6),
    ]


def test_quarantine_keeps_cells_as_read(raw):
    kept, quarantined = quality_reports.quarantine_observations(raw)
    assert kept.count() == 4
    assert rows(quarantined, "series_id", "year", "value", "reasons") == [
        ("B", "2013.0", "-", "year_invalid,value_invalid"),
        (None, "2018", "2", "series_id_missing"),
    ]


def test_duplicates_and_landings(raw):
    assert rows(quality_reports.duplicate_observations(raw), "series_id", "year", "copies") == [("A  ", "2019", 2)]
    stats = quality_reports.landing_batch_stats(raw).orderBy("landed_at")
    assert [tuple(r)[2:] for r in stats.collect()] == [(4, 2, 2019, 2020, 1), (2, 1, 2018, 2021, 1)]


def test_series_against_metadata(spark, observations):
    series = spark.createDataFrame(
        [("B", "10", "01", "2020", "2022"), ("C", "99", "77", "2000", "-"), ("D", "10", "1", "2001", "2002")],
        "series_id string, sector_code string, measure_code string, begin_year string, end_year string",
    )
    assert rows(quality_reports.orphan_observations(observations, series)) == [("A", 3, 2019, 2019)]
    assert rows(quality_reports.series_span_check(series, observations)) == [
        ("B", 2020, 2022, 2020, 2022, True),
        ("C", 2000, None, None, None, False),
        ("D", 2001, 2002, None, None, False),
    ]
    sector = spark.createDataFrame([("10", "Farms")], "sector_code string, sector_text string")
    measure = spark.createDataFrame([("01", "Output")], "measure_code string, measure_text string")
    assert rows(quality_reports.unlabeled_series(series, sector, measure), "series_id", "missing") == [("C", "both"), ("D", "measure")]


def test_partial_years(observations):
    assert rows(analytics.partial_years(observations)) == [("A", 2019, 2, ["Q02", "Q04"])]


def test_sector_totals_and_ranges(spark):
    totals = spark.createDataFrame(
        [("A", 2019, 1.0), ("A", 2020, 3.0), ("B", 2019, 4.0), ("B", 2020, 2.0), ("C", 2019, 7.0)],
        "series_id string, year int, total_value double",
    )
    # the repeated metadata row of A counts once
    series = spark.createDataFrame([("A", "10"), ("A", "10"), ("B", "10"), ("C", "20")], "series_id string, sector_code string")
    by_sector = analytics.sector_year_totals(totals, series)
    assert rows(by_sector, "sector_code", "year", "total_value", "n_series") == [("10", 2019, 5.0, 2), ("10", 2020, 5.0, 2), ("20", 2019, 7.0, 1)]
    assert rows(analytics.best_year_by_sector(by_sector), "sector_code", "year", "total_value") == [("10", 2019, 5.0), ("20", 2019, 7.0)]

    stats = {r["series_id"]: r for r in analytics.series_range_stats(totals, 2019, 2020).collect()}
    assert stats["A"]["n_years"] == 2 and stats["A"]["mean_total"] == 2.0
    assert math.isclose(stats["A"]["stddev_total"], math.sqrt(2))
    assert stats["C"]["stddev_total"] is None

    people = spark.createDataFrame([(2019, "N", 2_000_000), (2020, "N", 0)], "year int, nation_id string, population bigint")
    assert rows(analytics.series_per_capita(totals, people), "series_id", "year", "per_million") == [("A", 2019, 0.5), ("B", 2019, 2.0), ("C", 2019, 3.5)]


def test_stats_of_each_nation(spark):
    people = spark.createDataFrame(
        [("N", 2013, 10), ("N", 2018, 14), ("N", 2019, 99), ("M", 2015, 5)], "nation_id string, year int, population bigint"
    )
    got = {r[0]: tuple(r)[1:] for r in analytics.population_stats_by_nation(people, 2013, 2018).collect()}
    assert got["N"][:2] == (2, 12.0) and math.isclose(got["N"][2], math.sqrt(8))
    assert got["M"] == (1, 5.0, None)


def test_paths_from_the_root(spark):
    codes = spark.createDataFrame([(1, "A", 0), (2, "B", 1), (3, "C", 2), (4, "D", 1), (5, "E", 0)], "seq int, code string, lvl int")
    paths = root_paths(parent_links(codes, "seq", "lvl"), "seq", "code", 3)
    assert rows(paths, "path", "depth") == [("A", 0), ("A/B", 1), ("A/B/C", 2), ("A/D", 1), ("E", 0)]


def test_refresh_stops_before_tables_when_files_fail(spark, small_dir, work_dir):
    with pytest.raises(refresh.SyncFailures):
        refresh.refresh_all(spark, small_dir, work_dir, database="halted_refresh", stop_on_failure=True)
    assert not spark.catalog.tableExists("halted_refresh.raw_observations")
