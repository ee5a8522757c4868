"""Small hand-built inputs with the edge cases of the cleaning and reports.

All values are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from serieslake.plans import analytics, clean, raw
from serieslake.sources import tsv

OBS_HEADER = ["series_id   ", "year", "period", "     value", "footnote_codes"]
OBS_ROWS = [
    ["A1  ", "2013", "Q01", "  1.0", ""],
    ["A1  ", "2013", "Q02", "  2.0", ""],
    ["A1  ", "2013", "Q05", " 99.0", ""],
    ["A1  ", "2014", "Q01", "  4.0", "R "],
    ["A1  ", "2020", "Q01", "  0.5", ""],
    ["A1", "2015", "", "50.0", ""],
    ["B2", "2014", "Q01", "5.0", ""],
    ["B2", "2013", "Q01", "5.0", ""],
    ["C3", "2013", "Q01", "-1.0", ""],
    ["C3", "2013", "Q02", "-1.0", ""],
    ["C3", "2014", "Q01", "-1.5", ""],
    ["D4", "2013", "Q01", "3.0", ""],
    ["D4", "2013", "Q01", "3.0", ""],
    ["E5", "2013", "Q05", "7.0", ""],
    ["   ", "2013", "Q01", "8.0", ""],
    ["", "2013", "Q01", "1.0", ""],
    ["A1", "", "Q01", "1.0", ""],
    ["A1", "2015", "Q01", "-", ""],
]
SERIES_HEADER = ["series_id   ", "sector_code", "class_code", "measure_code", "duration_code"]
SERIES_ROWS = [
    ["A1  ", "10", "6", "01 ", "1"],
    ["B2", "10", "6", "1", "1"],
    ["C3", "99", "6", "99", "1"],
    ["E5", "10", "6", "01", "1"],
    ["", "10", "6", "01", "1"],
]


def write_tsv_file(path, header, rows):
    with open(path, "w") as f:
        f.write("\t".join(header) + "\n")
        for r in rows:
            f.write("\t".join(r) + "\n")


@pytest.fixture()
def tables(spark, work_dir):
    write_tsv_file(f"{work_dir}/obs.tsv", OBS_HEADER, OBS_ROWS)
    write_tsv_file(f"{work_dir}/series.tsv", SERIES_HEADER, SERIES_ROWS)
    write_tsv_file(f"{work_dir}/sector.tsv", ["sector_code", "sector_text", "extra"], [["10 ", " Manufacturing ", "x"]])
    write_tsv_file(f"{work_dir}/measure.tsv", ["measure_code", "measure_text"], [["01", "Output"]])
    doc = (
        '{"note": "ignored", "data": ['
        '{"Nation ID": " N1 ", "Nation": "Testland", "Year": 2012, "Population": 90.0},'
        '{"Nation ID": "N1", "Nation": "Testland", "Year": 2013, "Population": 100.0},'
        '{"Nation ID": "N1", "Nation": "Testland", "Year": 2014, "Population": 110.0},'
        '{"Nation ID": "N1", "Nation": "Testland", "Year": 2018, "Population": 120.0},'
        '{"Nation ID": "N1", "Nation": "Testland", "Year": 2019, "Population": 130.0},'
        '{"Nation ID": "N1", "Nation": "Testland", "Year": 2015, "Population": null},'
        '{"Nation ID": "N1", "Nation": "Testland", "Year": null, "Population": 5.0}]}'
    )
    fetches = spark.createDataFrame(
        [(1, "x", None, 200, doc)], "fetch_id long, endpoint string, fetched_at timestamp, http_status int, body string"
    ).withColumn("fetched_at", F.current_timestamp())
    return {
        "obs": clean.clean_observations(tsv.read_tsv(spark, f"{work_dir}/obs.tsv")),
        "series": clean.clean_series(tsv.read_tsv(spark, f"{work_dir}/series.tsv")),
        "sector": clean.clean_sector(tsv.read_tsv(spark, f"{work_dir}/sector.tsv")),
        "measure": clean.clean_measure(tsv.read_tsv(spark, f"{work_dir}/measure.tsv")),
        "population": clean.clean_population(raw.raw_population_records(fetches)),
    }


def test_header_is_stripped(spark, work_dir):
    write_tsv_file(f"{work_dir}/obs.tsv", OBS_HEADER, OBS_ROWS)
    df = tsv.read_tsv(spark, f"{work_dir}/obs.tsv")
    assert df.columns == ["series_id", "year", "period", "value", "footnote_codes"]
    first = df.first()
    assert first["series_id"] == "A1  " and first["value"] == "  1.0" and first["footnote_codes"] is None


def test_sanitised_names_collide(spark, work_dir):
    write_tsv_file(f"{work_dir}/bad.tsv", ["a b", "a_b"], [["1", "2"]])
    with pytest.raises(ValueError):
        tsv.read_tsv(spark, f"{work_dir}/bad.tsv")


def test_sanitise_replaces_special_characters(spark):
    df = spark.createDataFrame([(1,)], "`x y,z;{a}(b)=c` int")
    assert tsv.sanitize_columns(df).columns == ["x_y_z__a__b__c"]


def test_clean_observations_keeps_fifteen(tables):
    rows = tables["obs"].collect()
    assert len(rows) == 15
    ids = {r["series_id"] for r in rows}
    assert "" in ids
    assert {r["footnote_codes"] for r in rows if r["series_id"] == "A1" and r["year"] == 2014} == {"R"}


def test_clean_series_keeps_four(tables):
    assert tables["series"].count() == 4


def test_clean_population_keeps_five(tables):
    rows = tables["population"].collect()
    assert len(rows) == 5
    assert {r["nation_id"] for r in rows} == {"N1"}


def test_range_stats(tables):
    row = analytics.range_stats(tables["population"], 2013, 2018).first()
    assert row["mean_population"] == pytest.approx(110.0)
    assert row["stddev_population"] == pytest.approx(10.0)


def test_range_stats_empty_and_single(tables):
    empty = analytics.range_stats(tables["population"], 1900, 1901).collect()
    assert len(empty) == 1 and empty[0]["mean_population"] is None and empty[0]["stddev_population"] is None
    one = analytics.range_stats(tables["population"], 2013, 2013).first()
    assert one["mean_population"] == 100.0 and one["stddev_population"] is None


EXPECTED_BEST = {
    ("", 2013, 8.0, None, None, None),
    ("A1", 2014, 4.0, "Output", "Manufacturing", "Manufacturing - Output"),
    ("B2", 2013, 5.0, None, "Manufacturing", "Manufacturing"),
    ("C3", 2014, -1.5, None, None, ""),
    ("D4", 2013, 6.0, None, None, None),
}


def test_best_year_per_series(tables):
    df = analytics.best_year_per_series(tables["obs"], tables["series"], tables["sector"], tables["measure"])
    assert {tuple(r) for r in df.collect()} == EXPECTED_BEST


def test_nan_is_the_best_year(spark):
    obs = spark.createDataFrame(
        [("S", 2001, "Q01", 5.0), ("S", 2002, "Q01", float("nan")), ("S", 2003, "Q01", 9.0)],
        "series_id string, year int, period string, value double",
    )
    best = analytics.best_years(analytics.annual_totals(obs)).first()
    assert best["year"] == 2002 and math.isnan(best["total_value"])


def test_parsing_rules(spark):
    df = spark.createDataFrame(
        [(" 2013 ", " 12.500 "), ("2013.0", "NaN"), ("+7", "-"), ("x", "1e3"), ("-3", ".5"), (None, "")],
        "y string, v string",
    )
    rows = df.select(clean.parse_int(F.col("y")).alias("y"), clean.parse_decimal(F.col("v")).alias("v")).collect()
    assert [r["y"] for r in rows] == [2013, None, 7, None, -3, None]
    values = [r["v"] for r in rows]
    assert values[0] == 12.5 and math.isnan(values[1]) and values[2:] == [None, None, 0.5, None]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("\tA  ",)], "s string")
    assert df.select(clean.clean_text("s").alias("s")).first()["s"] == "\tA "


def test_tsv_round_trip_keeps_cells(spark, work_dir):
    # Made-up cells with padding, quotes, tabs and backslashes.
    rows = [
        ("  padded  ", 'say "hi"', "a\tb"),
        ('"quoted"', "back\\slash", "   "),
        ("", None, "x"),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    tsv.write_tsv(df, f"{work_dir}/t", header={"a": "a   ", "b": " b", "c": "c"})
    back = tsv.read_tsv(spark, f"{work_dir}/t")
    assert back.columns == ["a", "b", "c"]
    want = {tuple(None if v == "" else v for v in r) for r in rows}
    assert {tuple(r) for r in back.collect()} == want


def test_annual_consistency_and_growth(spark):
    current = spark.createDataFrame(
        [
            ("S", 2020, "Q01", 1.0), ("S", 2020, "Q02", 2.0), ("S", 2020, "Q03", 3.0), ("S", 2020, "Q04", 4.0),
            ("S", 2020, "Q05", 2.5),
            ("S", 2021, "Q01", 2.0), ("S", 2021, "Q02", 2.0), ("S", 2021, "Q03", 3.0), ("S", 2021, "Q04", 4.0),
            ("S", 2021, "Q05", 3.0),
            ("S", 2023, "Q01", 4.0),
            ("T", 2020, "Q01", 0.0), ("T", 2021, "Q01", 5.0),
        ],
        "series_id string, year int, period string, value double",
    )
    cons = {r["year"]: r for r in analytics.annual_quarter_consistency(current.filter("series_id = 'S'"), 0.005).collect()}
    assert set(cons) == {2020, 2021}
    assert cons[2020]["consistent"] and cons[2020]["difference"] == 0.0
    assert not cons[2021]["consistent"] and cons[2021]["relative_difference"] == pytest.approx(0.25 / 2.75)
    growth = {(r["series_id"], r["year"], r["period"]): r for r in analytics.year_over_year_growth(current).collect()}
    assert growth[("S", 2021, "Q01")]["growth"] == pytest.approx(1.0)
    assert growth[("S", 2023, "Q01")]["previous_value"] is None
    assert growth[("T", 2021, "Q01")]["previous_value"] == 0.0 and growth[("T", 2021, "Q01")]["growth"] is None
    assert ("S", 2020, "Q05") not in growth
