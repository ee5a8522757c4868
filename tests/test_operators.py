"""Operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from serieslake.operators.hierarchy import parent_links
from serieslake.operators.sequences import version_changes, with_previous
from serieslake.plans import revisions

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 400), st.integers(0, 3)),
    min_size=1,
    max_size=40,
    unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_bucketed_lag_equals_plain_lag(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, v int")
    bucket = F.floor(F.col("t") / 50)
    got = {(r["k"], r["t"]): r["previous"] for r in with_previous(df, ["k"], ["t"], "v", bucket).collect()}
    plain = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    assert got == {(r["k"], r["t"]): r["p"] for r in plain.collect()}


def test_version_changes(spark):
    df = spark.createDataFrame(
        [("x", 1, 1.0), ("x", 2, 2.0), ("x", 3, 2.0), ("x", 9, float("nan")), ("x", 10, float("nan")), ("y", 1, 5.0)],
        "k string, t int, v double",
    )
    out = {r["k"]: r for r in version_changes(df, ["k"], ["t"], "v", F.col("t") % 1).collect()}
    assert out["x"]["n_versions"] == 5 and out["x"]["n_changes"] == 2
    assert out["x"]["first_v"] == 1.0 and math.isnan(out["x"]["last_v"])
    assert out["y"]["n_changes"] == 0


def test_parent_links(spark):
    rows = spark.createDataFrame(
        [(1, "A", 0), (2, "B", 1), (3, "C", 2), (4, "D", 1), (5, "E", 3), (6, "F", 0), (7, "G", 2)],
        "seq int, code string, lvl int",
    )
    got = {r["code"]: r["parent_order"] for r in parent_links(rows, "seq", "lvl").collect()}
    assert got == {"A": None, "B": 1, "C": 2, "D": 1, "E": 3, "F": None, "G": 4}


def test_merge_is_order_free_and_idempotent(spark):
    random.seed(3)
    stamps = ["2020-01-01", "2020-02-01", "2020-03-01"]
    rows = [
        ("s", 2000 + (i % 3), "Q0" + str(1 + i % 2), float(i % 5), random.choice([None, "R"]), random.choice(stamps))
        for i in range(30)
    ]
    df = spark.createDataFrame(rows, "series_id string, year int, period string, value double, footnote_codes string, landed_at string")
    df = df.withColumn("landed_at", F.to_timestamp("landed_at"))
    once = revisions.current_observations(df)
    current = df.limit(0).select(*revisions.CURRENT_COLUMNS)
    for stamp in stamps:
        batch = df.filter(F.col("landed_at") == F.to_timestamp(F.lit(stamp)))
        current = revisions.merge_current(current, batch)
        again = revisions.merge_current(current, batch)
        assert sorted(again.collect()) == sorted(current.collect())
    assert sorted(current.collect()) == sorted(once.select(*revisions.CURRENT_COLUMNS).collect())


def test_merge_into_table_batch_by_batch(spark, work_dir):
    stamps = ["2020-01-01", "2020-02-01", "2020-03-01"]
    rows = [
        (f"s{i % 4}", 2000 + (i % 3), "Q0" + str(1 + i % 2), float(i % 5), [None, "R"][i % 2], stamps[i % 3])
        for i in range(40)
    ]
    df = spark.createDataFrame(rows, "series_id string, year int, period string, value double, footnote_codes string, landed_at string")
    df = df.withColumn("landed_at", F.to_timestamp("landed_at"))
    table = f"{work_dir}/current"
    for i, stamp in enumerate(stamps):
        batch = df.filter(F.col("landed_at") == F.to_timestamp(F.lit(stamp)))
        revisions.merge_into_table(batch, table, f"{work_dir}/staging{i}")
    merged = spark.read.parquet(table).select(*revisions.CURRENT_COLUMNS)
    once = revisions.current_observations(df).select(*revisions.CURRENT_COLUMNS)
    assert sorted(merged.collect()) == sorted(once.collect())
    last = df.filter(F.col("landed_at") == F.to_timestamp(F.lit(stamps[-1])))
    again = revisions.merge_into_table(last, table, f"{work_dir}/staging-again")
    assert sorted(again.select(*revisions.CURRENT_COLUMNS).collect()) == sorted(once.collect())
