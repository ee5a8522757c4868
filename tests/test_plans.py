"""The physical plans have the intended shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.plans import analytics, revisions, sync
from serieslake.sources.tables import read_source


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_best_year_is_a_partial_aggregate(spark, small_dir):
    df = analytics.best_year_per_series(
        jobs.clean_observation_rows(spark, small_dir),
        jobs.clean_series_rows(spark, small_dir),
        jobs.clean_sector_rows(spark, small_dir),
        jobs.clean_measure_rows(spark, small_dir),
    )
    plan = physical(df)
    assert "Window" not in plan
    assert "partial_sum" in plan and "partial_max" in plan
    assert "BroadcastHashJoin" in plan


def test_top_years_uses_group_limit(spark, small_dir):
    plan = physical(jobs.top_years_per_series(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_observation_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical(jobs.annual_totals(spark, small_dir))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "landed_at" not in read_schema and "source_file" not in read_schema and "footnote_codes" not in read_schema


def test_filters_reach_the_scan(spark, small_dir):
    plan = physical(jobs.validate_population_payload(spark, small_dir).filter("valid"))
    assert "FileScan" in plan
    plan = physical(sync.extract_links(read_source(spark, small_dir, "listing_pages")))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)]" in plan


def test_current_values_shuffle_once(spark, small_dir):
    plan = physical(revisions.current_observations(jobs.landed_clean_rows(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_only_the_copy_step_runs_python(spark, small_dir):
    for name in ["best_year_per_series_sql", "observation_revisions", "extract_links", "build_manifest",
                 "plan_sync_by_hash", "validate_population_payload", "population_schema_drift"]:
        plan = physical(getattr(jobs, name)(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name
    remote = read_source(spark, small_dir, "remote_files")
    plan_rows = sync.plan_by_size(
        jobs.build_manifest(spark, small_dir), remote, read_source(spark, small_dir, "landed_files")
    ).filter(F.lit(False))
    assert "MapInArrow" in physical(sync.apply_plan(plan_rows, remote, "/nonexistent-root"))
