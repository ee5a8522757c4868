"""Rows move to their keys in tasks whose memory doesn't depend on how well the rows compress."""

from __future__ import annotations

import pytest

from serieslake import jobs
from serieslake.operators.moves import MOST_ROWS_PER_TASK, move_to_keys
from tests.test_plans import physical


def test_number_of_tasks_follows_the_rows(spark):
    rows = spark.range(100)
    tasks = {n: move_to_keys(rows, ["id"], n).rdd.getNumPartitions() for n in (100, 20_000_000, 300_000_000, 1_200_000_000)}
    assert tasks == {100: 4, 20_000_000: 44, 300_000_000: 200, 1_200_000_000: 1_200_000_000 // MOST_ROWS_PER_TASK}


def test_orphans_are_counted_before_they_are_looked_up(spark, small_dir):
    plan = physical(jobs.orphan_observations(spark, small_dir))
    assert "LeftAnti" not in plan and plan.index("LeftOuter") < plan.index("partial_count")


@pytest.mark.parametrize("name, moves", [
    ("duplicate_observations", 1), ("observation_revisions", 1), ("series_trend_fit", 1), ("totals_at_every_level", 2)
])
def test_tasks_have_a_bounded_number_of_rows(spark, small_dir, name, moves):
    assert physical(getattr(jobs, name)(spark, small_dir)).count("REPARTITION_BY_NUM") == moves
