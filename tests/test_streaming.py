"""Streaming loads: exactly-once output across stops and restarts.

Input rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math


from serieslake.streaming.observations import RAW_OBSERVATION_SCHEMA, start_annual_totals, start_incremental_load
from serieslake.streaming.sinks import latest_per_key, read_batch_log, run_available


def landing(i: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=i)


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, RAW_OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_incremental_load_resumes_without_duplicates(spark, work_dir):
    src, out, chk = f"{work_dir}/src", f"{work_dir}/out", f"{work_dir}/chk"
    first = [("S1 ", "2020", "Q01", " 1.0", None, "pr/a", landing(0)), ("S1", "2020", "Q01", "1.0", None, "pr/a", landing(0)),
             ("   ", "2020", "Q01", "2.0", None, "pr/a", landing(0)), ("S2", "x", "Q01", "3.0", None, "pr/a", landing(0))]
    deliver(spark, src, first)
    run_available(start_incremental_load(spark, src, out, chk))
    assert spark.read.parquet(out).count() == 3
    # Restarting with nothing new appends nothing.
    run_available(start_incremental_load(spark, src, out, chk))
    assert spark.read.parquet(out).count() == 3
    deliver(spark, src, [("S3", "2021", "Q02", "NaN", "P", "pr/b", landing(1))])
    run_available(start_incremental_load(spark, src, out, chk))
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 4
    assert {r["source_file"] for r in rows} == {"pr/a", "pr/b"}


def test_streaming_totals_replace_revised_values(spark, work_dir):
    src, log, chk = f"{work_dir}/src", f"{work_dir}/log", f"{work_dir}/chk"
    deliver(spark, src, [("S", "2020", "Q01", "1.0", None, "f", landing(0)), ("S", "2020", "Q02", "2.0", None, "f", landing(0))])
    run_available(start_annual_totals(spark, src, log, chk))
    # A revision of Q01 and a late old row of Q02 that must not win.
    deliver(spark, src, [("S", "2020", "Q01", "5.0", "R", "f", landing(2)), ("S", "2020", "Q02", "9.0", None, "f", landing(-5)),
                         ("T", "2019", "Q03", "NaN", None, "f", landing(1))])
    run_available(start_annual_totals(spark, src, log, chk))
    got = {(r["series_id"], r["year"]): r for r in latest_per_key(read_batch_log(spark, log), ["series_id", "year"]).collect()}
    assert got[("S", 2020)]["total_value"] == 7.0 and got[("S", 2020)]["n_quarters"] == 2
    assert math.isnan(got[("T", 2019)]["total_value"])


def test_streaming_merge_into_current_values(spark, work_dir):
    from serieslake.plans import revisions
    from serieslake.streaming.observations import start_current_values

    src, table, chk = f"{work_dir}/src", f"{work_dir}/current", f"{work_dir}/chk"
    first = [("S", "2020", "Q01", "1.0", None, "f", landing(0)), ("S", "2020", "Q02", "2.0", "P", "f", landing(0))]
    second = [("S", "2020", "Q01", "5.0", "R", "f", landing(2)), ("S", "2020", "Q02", "9.0", None, "f", landing(-5)),
              ("T", "2019", None, "3.0", None, "f", landing(1))]
    deliver(spark, src, first)
    run_available(start_current_values(spark, src, table, chk))
    deliver(spark, src, second)
    run_available(start_current_values(spark, src, table, chk))
    got = {(r["series_id"], r["year"], r["period"]): (r["value"], r["footnote_codes"])
           for r in spark.read.parquet(table).collect()}
    assert got == {("S", 2020, "Q01"): (5.0, "R"), ("S", 2020, "Q02"): (2.0, "P"), ("T", 2019, None): (3.0, None)}
    assert set(revisions.CURRENT_COLUMNS) <= set(spark.read.parquet(table).columns)


def test_first_seen_files_across_deliveries(spark, work_dir):
    from serieslake.streaming.listings import FIRST_SEEN_KEYS, LISTING_SCHEMA, start_first_seen

    # Made-up listing pages of one directory.
    url = "https://example.org/pub/time.series/pr/"
    page = '<a href="/pub/time.series/">[To Parent Directory]</a><a href="{0}">{0}</a><a href="{1}">{1}</a><a href="{1}">dup</a>'
    src, log, chk = f"{work_dir}/src", f"{work_dir}/log", f"{work_dir}/chk"

    def put(rows):
        spark.createDataFrame(rows, LISTING_SCHEMA).coalesce(1).write.mode("append").parquet(src)

    put([(1, url, landing(0), 200, page.format("a.txt", "b.txt")), (2, url, landing(1), 403, page.format("x", "y"))])
    run_available(start_first_seen(spark, src, log, chk))
    put([(3, url, landing(5), 200, page.format("b.txt", "c.txt"))])
    run_available(start_first_seen(spark, src, log, chk))
    got = {r["name"]: (r["first_seen_at"], r["last_seen_at"], r["n_listings"])
           for r in latest_per_key(read_batch_log(spark, log), FIRST_SEEN_KEYS).collect()}
    assert got == {
        "a.txt": (landing(0), landing(0), 1),
        "b.txt": (landing(0), landing(5), 2),
        "c.txt": (landing(5), landing(5), 1),
    }
