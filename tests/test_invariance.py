"""Results do not depend on how the input is split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.operators.sequences import version_changes
from serieslake.plans import analytics, revisions
from tests.compare import as_counter


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_best_year_ignores_partitioning(spark, odd_dir, parts):
    obs = jobs.clean_observation_rows(spark, odd_dir)
    args = (
        jobs.clean_series_rows(spark, odd_dir),
        jobs.clean_sector_rows(spark, odd_dir),
        jobs.clean_measure_rows(spark, odd_dir),
    )
    base = as_counter(analytics.best_year_per_series(obs, *args).collect())
    split = as_counter(analytics.best_year_per_series(obs.repartition(parts), *args).collect())
    assert split == base


@pytest.mark.parametrize("unit", ["hour", "day", "month", "year"])
def test_revisions_ignore_bucket_size(spark, odd_dir, unit):
    rows = jobs.landed_clean_rows(spark, odd_dir)
    versions = rows.groupBy(*revisions.KEY, "landed_at").agg(F.max("value").alias("value"))
    got = version_changes(versions, revisions.KEY, ["landed_at"], "value", F.date_trunc(unit, "landed_at"))
    single = version_changes(versions, revisions.KEY, ["landed_at"], "value", F.lit(0))
    assert as_counter(got.collect()) == as_counter(single.collect())


def test_current_values_ignore_arrival_order(spark, odd_dir):
    rows = jobs.landed_clean_rows(spark, odd_dir)
    forward = revisions.current_observations(rows.orderBy("landed_at"))
    backward = revisions.current_observations(rows.orderBy(F.col("landed_at").desc()).repartition(5))
    assert as_counter(forward.collect()) == as_counter(backward.collect())
