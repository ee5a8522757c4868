"""Late and missing copies over two streams that stop and resume."""

from __future__ import annotations

import datetime as dt

from serieslake.streaming.late_copies import late_copies, start_landing_log
from serieslake.streaming.listings import LISTING_SCHEMA, start_first_seen
from serieslake.streaming.sinks import run_available

START = dt.datetime(2024, 1, 1)
URL = "https://example.org/pub/pr/"


def test_late_and_missing_copies_are_told_apart(spark, work_dir):
    day = lambda n: START + dt.timedelta(days=n)
    page = lambda i, n, *names: (i, URL, day(n), 200, "".join(f'<a href="/pub/pr/{x}">{x}</a>' for x in names))
    listings = [[page(1, 0, "a", "b", "c"), page(2, 5, "a", "d")], [page(3, 9, "a", "b", "e", "A")]]
    moment = dt.timedelta(microseconds=1)
    landings = [
        [("pr/a", day(30)), ("pr/e", day(-400)), ("pr/other", day(1))],
        [("pr/b", day(30) + moment), ("pr/d", day(4000)), ("pr/a", day(90)), ("xx/c", day(1))],
    ]
    for step, (pages, copies) in enumerate(zip(listings, landings)):
        spark.createDataFrame(pages, LISTING_SCHEMA).write.parquet(f"{work_dir}/pages/{step}")
        spark.createDataFrame(copies, "path string, modified_at timestamp").write.parquet(f"{work_dir}/files/{step}")
        run_available(start_first_seen(spark, f"{work_dir}/pages", f"{work_dir}/seen", f"{work_dir}/seen-checkpoint"))
        run_available(start_landing_log(spark, f"{work_dir}/files", f"{work_dir}/landed", f"{work_dir}/landed-checkpoint"))
        report = late_copies(spark, f"{work_dir}/seen", f"{work_dir}/landed")
        got = {r.name: (r.first_seen_at, r.landed_at, r.status) for r in report.collect()}
        if step == 0:
            assert {name: row[2] for name, row in got.items()} == {"a": "on_time", "b": "missing", "c": "missing", "d": "missing"}
    assert got == {
        "a": (day(0), day(30), "on_time"),
        "b": (day(0), day(30) + moment, "late"),
        "c": (day(0), None, "missing"),
        "d": (day(5), day(4000), "late"),
        "e": (day(9), day(-400), "on_time"),
        "A": (day(9), None, "missing"),
    }
