"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

EXPECTED_DIR = os.path.join(os.path.dirname(__file__), "..", "serieslake", "expected")

SOURCE_TABLES = [
    "observations",
    "series_catalog",
    "sector_codes",
    "measure_codes",
    "population_fetches",
    "listing_pages",
    "remote_files",
    "landed_files",
]


def expected_sql(name: str) -> str:
    with open(os.path.join(EXPECTED_DIR, f"{name}.sql")) as f:
        return f.read()


def has_expected(name: str) -> bool:
    return os.path.exists(os.path.join(EXPECTED_DIR, f"{name}.sql"))


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def as_counter(rows) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in rows)


def assert_same_rows(spark_df, source_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = as_counter(spark_df.collect())
    want = as_counter(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
