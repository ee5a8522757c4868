"""Files overwritten in place against plain Python; the small files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from serieslake.streaming import file_refresh
from serieslake.streaming.sinks import run_available
from tests.compare import as_counter

HEADER = b"series_id\tyear\tperiod\tvalue\tfootnote_codes\n"
ONE, TWO = b"S1\t2020\tQ01\t1\t\n", b"S1\t2020\tQ02\t2\tR\n"
DATA = "aa/aa.data.1.AllData"


def made_up_versions():
    """Versions by day: file_id, path, day, content."""
    return [
        (1, DATA, 0, HEADER + ONE + ONE + TWO),
        (2, DATA, 1, HEADER + ONE + ONE + ONE),
        (3, DATA, 1, HEADER + ONE + ONE + ONE),
        (4, DATA, 2, b""),
        (5, "bb/bb.data.1.AllData", 2, b"<html>refused</html>"),
        (6, DATA, 3, HEADER + ONE + ONE + ONE),
        (7, DATA, 4, HEADER + TWO + b"S1\t2021\tQ01\tNaN\t\n"),
        (8, DATA, 5, HEADER + b"S1\t2021\tQ01\tNaN\t\n" + TWO),
        (9, "bb/bb.data.1.AllData", 5, HEADER),
        (10, "bb/bb.sector", 5, b"sector_code\tsector_text\n"),
        (11, "bb/bb.data.1.AllData", 6, HEADER + TWO),
    ]


WANTED = {
    1: ("loaded", 3, 0), 2: ("loaded", 1, 1), 3: ("unchanged", 0, 0), 4: ("quarantined", 0, 0), 5: ("quarantined", 0, 0),
    6: ("unchanged", 0, 0), 7: ("loaded", 2, 3), 8: ("loaded", 0, 0), 9: ("loaded", 0, 0), 11: ("loaded", 1, 0),
}


def as_frame(spark, versions):
    start = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, path, start + dt.timedelta(days=day), content) for i, path, day, content in versions], file_refresh.FILES)


@pytest.mark.parametrize("cuts", [[11], [1, 2, 4, 5, 7, 10, 11]])
def test_versions_are_applied_once_across_restarts(spark, work_dir, cuts):
    start = 0
    for end in cuts:
        as_frame(spark, made_up_versions()[start:end]).write.parquet(f"{work_dir}/source/{end:03d}")
        run_available(file_refresh.start_file_refresh(spark, f"{work_dir}/source", f"{work_dir}/target", f"{work_dir}/checkpoint"))
        start = end
    log = file_refresh.version_log(spark, f"{work_dir}/target").collect()
    assert {r.file_id: (r.status, r.rows_added, r.rows_removed) for r in log} == WANTED and len(log) == len(WANTED)
    rows = as_counter(file_refresh.current_rows(spark, f"{work_dir}/target").collect())
    assert rows == as_counter([("aa", 8, "S1", 2021, "Q01", math.nan, None), ("aa", 8, "S1", 2020, "Q02", 2.0, "R"), ("bb", 11, "S1", 2020, "Q02", 2.0, "R")])


def test_a_repeated_batch_changes_nothing(spark, work_dir):
    versions = made_up_versions()
    for batch_id, part in enumerate([versions[:6], versions[6:], versions[6:]]):
        file_refresh.apply_versions(as_frame(spark, part), work_dir, min(batch_id, 1))
    log = file_refresh.version_log(spark, work_dir).collect()
    assert {r.file_id: (r.status, r.rows_added, r.rows_removed) for r in log} == WANTED and len(log) == len(WANTED)
