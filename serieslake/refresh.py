"""The full refresh: land changed files, then rebuild every table in layer order.

``refresh_all`` runs ``plans.sync.ingest`` and then stores the five raw, five
clean and six analytical tables, raw before clean before analytical.  Clean
tables are built from the stored raw tables and analytical tables from the
stored clean tables, so each layer is computed once and read back from
storage.  Every step overwrites its table: a refresh that stops part-way
leaves earlier layers written, and running it again repairs the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake import jobs
from serieslake.plans import analytics, clean, raw, sql_reports, sync
from serieslake.sources.tables import (
    DEFAULT_DATABASE,
    append_table,
    read_source,
    read_table,
    scratch_path,
    store_table,
)

AUDIT_TABLE = "ingestion_audit"
# Share of failed syncs or dropped rows above which the refresh raises an alert.
ALERT_THRESHOLD = 0.05


class SyncFailures(RuntimeError):
    """Raised by ``refresh_all(stop_on_failure=True)`` when files failed to sync."""


def run_ingest(spark: SparkSession, source_dir: str, landing_root: str) -> DataFrame:
    """Syncs the landing folder from the listings, files and feed in ``source_dir``."""
    return sync.ingest(
        spark,
        read_source(spark, source_dir, "listing_pages"),
        read_source(spark, source_dir, "remote_files"),
        read_source(spark, source_dir, "population_fetches"),
        landing_root,
        scratch_path(spark, "sync-run"),
    )


def _store(df: DataFrame, name: str, database: str) -> DataFrame:
    return store_table(df, name, jobs.COMMENTS[name], database)


def rebuild_tables(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> None:
    """Stores the raw, clean and analytical tables, one layer after the other."""
    # Raw layer: files landed as published, read back as text.
    path = scratch_path(spark, "landing-observations")
    header = raw.land_observations(jobs.source_observations(spark, source_dir), path)
    _store(raw.read_observation_files(spark, path, header), "raw_observations", database)
    for table, name in (
        ("series_catalog", "raw_series"),
        ("sector_codes", "raw_sector"),
        ("measure_codes", "raw_measure"),
    ):
        path = scratch_path(spark, f"landing-{table}")
        raw.land_table(read_source(spark, source_dir, table), path)
        _store(raw.read_table_file(spark, path), name, database)
    _store(jobs.raw_population_rows(spark, source_dir), "raw_population", database)

    # Clean layer, from the stored raw tables.
    obs = clean.clean_observations(read_table(spark, "raw_observations", database))
    _store(obs, "clean_observations", database)
    _store(clean.clean_series(read_table(spark, "raw_series", database)), "clean_series", database)
    _store(clean.clean_sector(read_table(spark, "raw_sector", database)), "clean_sector", database)
    _store(clean.clean_measure(read_table(spark, "raw_measure", database)), "clean_measure", database)
    _store(clean.clean_population(read_table(spark, "raw_population", database)), "clean_population", database)

    # Analytical layer, from the stored clean tables.
    o = read_table(spark, "clean_observations", database)
    s = read_table(spark, "clean_series", database)
    sec = read_table(spark, "clean_sector", database)
    m = read_table(spark, "clean_measure", database)
    p = read_table(spark, "clean_population", database)
    lo, hi = jobs.POPULATION_YEARS
    _store(analytics.range_stats(p, lo, hi), "range_stats", database)
    _store(analytics.best_year_per_series(o, s, sec, m), "best_year_per_series", database)
    _store(
        analytics.series_with_annual(o, p, jobs.HEADLINE_SERIES, jobs.FIRST_QUARTER),
        "series_with_annual",
        database,
    )
    _store(sql_reports.range_stats_sql(p, lo, hi), "range_stats_sql", database)
    _store(sql_reports.best_year_per_series_sql(o, s, sec, m), "best_year_per_series_sql", database)
    _store(
        sql_reports.series_with_annual_sql(o, p, jobs.HEADLINE_SERIES, jobs.FIRST_QUARTER),
        "series_with_annual_sql",
        database,
    )


def refresh_all(
    spark: SparkSession,
    source_dir: str,
    landing_root: str,
    database: str = DEFAULT_DATABASE,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Lands changed files, rebuilds every table and returns the landing summary.

    With ``stop_on_failure`` a sync that reports failed files raises
    ``SyncFailures`` before any table is rebuilt.
    """
    summary = run_ingest(spark, source_dir, landing_root).cache()
    counts = summary.first()
    if stop_on_failure and counts["failed"]:
        raise SyncFailures(f"{counts['failed']} files failed to sync")
    rebuild_tables(spark, source_dir, database)
    return summary


def row_counts(raw_observations: DataFrame) -> DataFrame:
    """One pass over raw rows: raw, clean, dropped and quarantined counts."""
    from serieslake.operators.quality import failing_any
    from serieslake.plans.clean import observation_rules, parse_observations

    bad = failing_any(observation_rules())
    counts = parse_observations(raw_observations).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(~bad).alias("clean_rows")
    )
    return counts.select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows"),
        (F.col("raw_rows") - F.col("clean_rows")).alias("quarantined_rows"),
    )


def ingestion_audit(
    spark: SparkSession,
    source_dir: str,
    landing_root: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Runs an ingest, appends one audit row and returns that row.

    The audit table is only ever appended to; earlier rows are never changed.
    """
    summary = run_ingest(spark, source_dir, landing_root).first()
    counts = row_counts(jobs.source_observations(spark, source_dir)).first()
    run = scratch_path(spark, "audit-row")
    # Fix the row (and its run time) once, then append exactly that row.
    row = spark.createDataFrame(
        [(summary["skipped"], summary["downloaded"], summary["failed"], counts["raw_rows"],
          counts["clean_rows"], counts["dropped_rows"], counts["quarantined_rows"])],
        "skipped bigint, downloaded bigint, failed bigint, raw_rows bigint, clean_rows bigint, "
        "dropped_rows bigint, quarantined_rows bigint",
    ).select(F.current_timestamp().alias("run_at"), "*")
    row.write.parquet(run)
    row = spark.read.parquet(run)
    append_table(row, AUDIT_TABLE, database)
    return row


def failure_rate_alert(audit_row: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One row: failed-sync share, dropped-row share and whether either exceeds ``threshold``."""
    total = F.col("skipped") + F.col("downloaded") + F.col("failed")
    failed_share = F.when(total > 0, F.col("failed") / total)
    dropped_share = F.when(F.col("raw_rows") > 0, F.col("dropped_rows") / F.col("raw_rows"))
    return audit_row.select(
        failed_share.cast("double").alias("sync_failed_share"),
        dropped_share.cast("double").alias("dropped_share"),
        F.coalesce(
            (F.coalesce(failed_share > threshold, F.lit(False)))
            | (F.coalesce(dropped_share > threshold, F.lit(False))),
            F.lit(False),
        ).alias("alert"),
    )
