"""Sync plans and copying, on small made-up manifests and a scratch folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from serieslake.plans import sync

# name, remote bytes, remote size, landed bytes, expected by size, expected by hash
CASES = [
    ("new", b"abc", 3, None, "DOWNLOADED", "DOWNLOADED"),
    ("same", b"abc", 3, b"abc", "SKIPPED", "SKIPPED"),
    ("edited", b"abd", 3, b"abc", "SKIPPED", "DOWNLOADED"),
    ("grown", b"abcd", 4, b"abc", "DOWNLOADED", "DOWNLOADED"),
    ("nosize", b"abc", None, b"abc", "DOWNLOADED", "SKIPPED"),
    ("empty", b"", 0, b"", "DOWNLOADED", "SKIPPED"),
]
BASE = "https://example.org/pub/time.series/pr/"


def frames(spark):
    manifest = spark.createDataFrame(
        [(BASE, n, BASE + n, "pr/" + n) for n, *_ in CASES] + [(BASE, "gone", BASE + "gone", "pr/gone")],
        "page_url string, name string, source_url string, target_path string",
    )
    remote = spark.createDataFrame(
        [(i, BASE + n, n, size, 200, data) for i, (n, data, size, *_) in enumerate(CASES)]
        + [(99, BASE + "gone", "gone", None, 404, None)],
        "file_id long, file_url string, name string, content_length long, http_status int, content binary",
    )
    landed = spark.createDataFrame(
        [("pr/" + n, len(data), data) for n, _, _, data, *_ in CASES if data is not None]
        + [("pr/pr.retired.1", 3, b"old")],
        "path string, size long, content binary",
    )
    return manifest, remote, landed


def test_plan_by_size(spark):
    manifest, remote, landed = frames(spark)
    got = {r["target_path"]: r["status"] for r in sync.plan_by_size(manifest, remote, landed).collect()}
    want = {"pr/" + c[0]: c[4] for c in CASES} | {"pr/gone": "FAILED"}
    assert got == want


def test_plan_by_hash(spark):
    manifest, remote, landed = frames(spark)
    got = {r["target_path"]: r["status"] for r in sync.plan_by_hash(manifest, remote, landed).collect()}
    want = {"pr/" + c[0]: c[5] for c in CASES} | {"pr/gone": "FAILED"}
    assert got == want


def test_payload_change_log(spark):
    fetches = spark.createDataFrame(
        [
            (1, "2020-01-01 00:00:00", 200, "a"),
            (2, "2020-01-02 00:00:00", 500, "<html>"),
            (3, "2020-01-02 00:00:00", 200, "a"),
            (4, "2020-03-01 00:00:00", 200, "b"),
            (5, "2020-03-01 00:00:00", None, None),
            (6, "2021-01-01 00:00:00", 200, "b"),
            (7, "2021-01-01 00:00:00", 200, "a"),
        ],
        "fetch_id long, fetched_at string, http_status int, body string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    initial = spark.createDataFrame([("a",)], "s string").select(F.md5("s")).first()[0]
    got = {r["fetch_id"]: r["status"] for r in sync.payload_change_log(fetches, initial).collect()}
    assert got == {1: "SKIPPED", 2: "FAILED", 3: "SKIPPED", 4: "DOWNLOADED", 5: "FAILED", 6: "SKIPPED", 7: "DOWNLOADED"}
    first = {r["fetch_id"]: r["status"] for r in sync.payload_change_log(fetches, None).collect()}
    assert first[1] == "DOWNLOADED"


def test_landing_freshness(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    manifest = spark.createDataFrame(
        [(BASE, n, BASE + n, "pr/" + n) for n in ["fresh", "old", "missing", "broken"]],
        "page_url string, name string, source_url string, target_path string",
    )
    remote = spark.createDataFrame(
        [(BASE + "fresh", t0, 200), (BASE + "old", t0 + dt.timedelta(hours=2), 200),
         (BASE + "missing", t0, 200), (BASE + "broken", None, 500)],
        "file_url string, last_modified timestamp, http_status int",
    )
    landed = spark.createDataFrame(
        [("pr/fresh", t0 + dt.timedelta(hours=1)), ("pr/old", t0), ("pr/broken", t0)],
        "path string, modified_at timestamp",
    )
    out = {r["target_path"]: r for r in sync.landing_freshness(manifest, remote, landed).collect()}
    assert [out[p]["stale"] for p in ["pr/fresh", "pr/old", "pr/missing", "pr/broken"]] == [False, True, True, False]
    assert out["pr/old"]["lag_seconds"] == 7200.0 and out["pr/fresh"]["lag_seconds"] == -3600.0
    assert out["pr/missing"]["lag_seconds"] is None
