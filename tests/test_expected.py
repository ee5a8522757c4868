"""Every job that has a DuckDB statement returns exactly its rows.

Run on the smallest sample and on the odd sample, whose nulls, repeats and
malformed cells exercise the edge rules.
"""

from __future__ import annotations

import pytest

from serieslake import jobs
from tests.compare import assert_same_rows, expected_sql, has_expected
from tests.conftest import data_dir

JOB_NAMES = sorted(
    n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and has_expected(n)
)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_expected(spark, name, sample):
    source = data_dir(sample)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, source, expected_sql(name))
