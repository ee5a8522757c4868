"""Interface validation of feed requests and header drift of landed files.

Requests, responses and file contents are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from serieslake.plans.feed_interface import validate_against_interface
from serieslake.plans.file_schemas import header_drift

GOOD_URL = "https://stats.example.org/api/v2/data.jsonrecords?cube=pop_total_1&drilldowns=Year%2CNation&measures=Population"
GOOD_BODY = '{"data":[{"Nation ID":"N","Nation":"X","Year":2013,"Population":5,"Slug Nation":"x"}]}'


def test_interface_validation(spark):
    fetches = spark.createDataFrame(
        [
            (1, GOOD_URL, 200, GOOD_BODY),
            (2, GOOD_URL + "&locale=en", 200, GOOD_BODY),
            (3, GOOD_URL.replace("Year%2CNation", "Year"), 200, GOOD_BODY),
            (4, GOOD_URL + "&debug=1", 200, GOOD_BODY),
            (5, "http://stats.example.org/api/v1/data.jsonrecords?cube=pop_total_1", 200, GOOD_BODY),
            (6, GOOD_URL, 200, GOOD_BODY.replace('"Slug Nation"', '"Extra"')),
            (7, GOOD_URL, 200, '{"data":[{"Nation ID":"N","Nation":"X","Year":"2013","Population":5}]}'),
            (8, GOOD_URL, 503, "<html>busy</html>"),
        ],
        "fetch_id long, endpoint string, http_status int, body string",
    ).withColumn("fetched_at", F.current_timestamp())
    out = {r["fetch_id"]: r for r in validate_against_interface(fetches).collect()}
    assert out[1]["conforms"] and out[2]["conforms"]
    assert out[3]["request_violations"] == ["param:drilldowns"] and out[3]["landable"]
    assert out[4]["request_violations"] == ["param:unknown"]
    assert set(out[5]["request_violations"]) >= {"scheme", "path", "param:drilldowns", "param:measures"}
    assert out[6]["unexpected_fields"] == ["Extra"] and not out[6]["conforms"] and out[6]["landable"]
    assert out[7]["response_violation"] == "bad_type" and not out[7]["landable"]
    assert out[8]["response_violation"] == "http_error"


def test_header_drift(spark):
    files = spark.createDataFrame(
        [
            ("pr/pr.data.1.AllData", b"series_id        \tyear\tperiod\t       value\tfootnote_codes\nA\t2013\tQ01\t1\t\n"),
            ("pr/pr.data.9.Cut", b"series_id\tyear\tperiod\tvalue\t"),
            ("pr/pr.series", b"series_id\tseasonal\tsector_code\tclass_code\tmeasure_code\tduration_code\tbase_year\tfootnote_codes\tbegin_year\tbegin_period\tend_year\tend_period\n"),
            ("pr/pr.sector", b"sector_code\tsector_text\tdisplay_level\tselectable\tsort_sequence\r\n"),
            ("pr/pr.measure", b"code\ttext\tdisplay_level\tselectable\tsort_sequence\n"),
            ("pr/pr.class", b"code\ttext\n"),
            ("pr/pr.empty", b""),
            ("pr/pr.txt", b"free text"),
        ],
        "path string, content binary",
    )
    out = {r["path"]: r for r in header_drift(files).collect()}
    assert "pr/pr.txt" not in out
    assert out["pr/pr.data.1.AllData"]["schema_version"] == 1 and not out["pr/pr.data.1.AllData"]["drifted"]
    assert out["pr/pr.data.9.Cut"]["reason"] == "column_names"
    assert not out["pr/pr.series"]["drifted"]
    assert out["pr/pr.sector"]["schema_version"] == 1
    assert out["pr/pr.measure"]["schema_version"] == 2
    assert out["pr/pr.class"]["reason"] == "column_count"
    assert out["pr/pr.empty"]["reason"] == "empty"
