"""Current values and revision history of the observations.

The same series, year and period is republished in every later file
version, and values are revised.  ``current_observations`` keeps the latest
landing of each key; ``observation_revisions`` summarises how each key's
value moved across landings.  ``merge_current`` applies a batch of landed rows
to a current-values table, giving the same table whether rows arrive at once
or batch by batch, and leaving it unchanged when a batch is merged twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from serieslake.operators.moves import move_to_keys
from serieslake.operators.sequences import with_previous
from serieslake.plans.clean import QUARTERS, clean_observations

KEY = ["series_id", "year", "period"]
CURRENT_COLUMNS = KEY + ["value", "footnote_codes", "landed_at"]
CURRENT_SCHEMA = (
    "series_id string, year int, period string, value double, footnote_codes string, landed_at timestamp"
)


def landed_clean_rows(raw: DataFrame) -> DataFrame:
    """Clean observation rows with the ``landed_at`` of their file."""
    return clean_observations(raw, keep=["landed_at"])


def current_observations(rows: DataFrame) -> DataFrame:
    """One row per key: the latest landing wins.

    Among rows of the latest landing the greater value wins (NaN above all
    numbers), then the greater footnote (null lowest).  The choice is a
    maximum, so it runs as a partial aggregate before the shuffle and is the
    same in any order of arrival.
    """
    winner = F.max(F.struct("landed_at", "value", "footnote_codes")).alias("_w")
    return rows.groupBy(*KEY).agg(winner).select(
        *KEY, "_w.value", "_w.footnote_codes", "_w.landed_at"
    )


def current_annual_totals(rows: DataFrame) -> DataFrame:
    """Sum and number of the current quarterly values of each series and year.

    The latest landing of every quarter is a maximum kept beside the others, so
    rows are shuffled once and a stream can hold the same state.
    """
    version = F.struct("landed_at", "value", "footnote_codes")
    current = rows.filter(F.col("period").isin(QUARTERS)).groupBy("series_id", "year").agg(
        *[F.max(F.when(F.col("period") == quarter, version)).alias(quarter) for quarter in QUARTERS]
    )
    values = [F.col(f"{quarter}.value") for quarter in QUARTERS]
    return current.select(
        "series_id",
        "year",
        sum((F.coalesce(value, F.lit(0.0)) for value in values), F.lit(0.0)).alias("total_value"),
        sum((value.isNotNull().cast("bigint") for value in values), F.lit(0)).cast("bigint").alias("n_quarters"),
    )


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current-values table after merging ``batch`` into ``current``.

    Unseen keys are inserted and a key's row is replaced when a newer row
    wins.  Merging is idempotent: a batch merged again changes nothing.
    """
    both = current.select(*CURRENT_COLUMNS).unionByName(batch.select(*CURRENT_COLUMNS))
    return current_observations(both).select(*CURRENT_COLUMNS)


def observation_revisions(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Keys whose value changed across landings: first, last and change counts.

    A version is a distinct landing of a key, valued at the greatest value
    among its rows at that landing.  Rows move once, to their key; versions,
    the comparison with the version before and the summary all stay there.
    ``n_rows``, a bound on the number of rows, bounds the memory of a task.
    """
    versions = move_to_keys(rows, KEY, n_rows).groupBy(*KEY, "landed_at").agg(F.max("value").alias("value"))
    before = F.lag(F.struct("value")).over(Window.partitionBy(*KEY).orderBy("landed_at"))
    compared = versions.withColumn("_before", before)
    summary = compared.groupBy(*KEY).agg(
        F.min("landed_at").alias("first_landed_at"),
        F.min_by("value", "landed_at").alias("first_value"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by("value", "landed_at").alias("last_value"),
        F.count("*").alias("n_versions"),
        F.count_if(F.col("_before").isNotNull() & (F.col("value") != F.col("_before.value"))).alias("n_changes"),
    )
    return summary.filter(F.col("n_changes") > 0)


def best_year_history(rows: DataFrame) -> DataFrame:
    """When each series' best year by quarterly total changed, landing by landing.

    Most landings repeat known values, so only versions that changed a value
    are replayed.  At each such time every year of the series has the sum of
    the values then current; sums are compared rounded to 6 decimals, NaN is
    greatest and equal sums go to the earliest year.  Columns ``series_id,
    changed_at, year, total_value, previous_year``.
    """
    day = F.date_trunc("day", "landed_at")
    quarters = rows.filter(F.col("period").isin(QUARTERS))
    # Rows move once, to their series and year; versions and the comparison with the version before stay there.
    versions = quarters.repartition("series_id", "year").groupBy(*KEY, "landed_at").agg(F.max("value").alias("value"))
    before = F.lag("value").over(Window.partitionBy(*KEY).orderBy("landed_at"))
    changed = versions.withColumn("previous", before).filter(~F.col("value").eqNullSafe(F.col("previous")))
    by_year = changed.groupBy("series_id", "year", "landed_at").agg(
        *[F.max(F.when(F.col("period") == q, F.col("value"))).alias(q) for q in QUARTERS]
    )
    times = by_year.select("series_id", "landed_at").distinct()
    years = by_year.groupBy("series_id", "year").agg(F.min("landed_at").alias("_since"))
    states = (
        times.join(years, "series_id")
        .filter(F.col("landed_at") >= F.col("_since"))
        .join(by_year, ["series_id", "year", "landed_at"], "left")
    )
    so_far = Window.partitionBy("series_id", "year").orderBy("landed_at")
    current = [F.last(q, ignorenulls=True).over(so_far).alias(q) for q in QUARTERS]
    total = sum((F.coalesce(q, F.lit(0.0)) for q in QUARTERS), F.lit(0.0))
    totals = states.select("series_id", "year", "landed_at", *current).withColumn("total", total)
    best = F.max(F.struct(F.round("total", 6), -F.col("year"), "total", "year")).alias("_best")
    bests = totals.groupBy("series_id", "landed_at").agg(best).select("series_id", "landed_at", "_best.year", "_best.total")
    replaced = with_previous(bests, ["series_id"], ["landed_at"], "year", day, "previous_year")
    return replaced.filter(~F.col("year").eqNullSafe(F.col("previous_year"))).select(
        "series_id", F.col("landed_at").alias("changed_at"), "year", F.col("total").alias("total_value"), "previous_year"
    )


def merge_into_table(batch: DataFrame, path: str, staging_path: str) -> DataFrame:
    """Merges landed rows into the current-values table stored at ``path``.

    The table is partitioned by year, since most landings bring a few recent
    years.  The batch's winners are stored first, so the years it touches are
    known: only their files are read, merged with it (latest landing wins) and
    written back with a dynamic partition overwrite, through ``staging_path``
    because files cannot be overwritten while they are read.
    Merging the same batch again leaves the table unchanged.  Returns the table
    as read from ``path``.
    """
    reader = batch.sparkSession.read.schema(CURRENT_SCHEMA)
    latest = current_observations(batch)
    try:
        stored = reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        _by_year(latest).parquet(path)
        return reader.parquet(path)
    latest.write.parquet(f"{staging_path}/batch")
    latest = reader.parquet(f"{staging_path}/batch")
    years = [row.year for row in latest.select("year").distinct().collect()]
    _by_year(merge_current(stored.filter(F.col("year").isin(years)), latest)).parquet(f"{staging_path}/merged")
    _by_year(reader.parquet(f"{staging_path}/merged")).option("partitionOverwriteMode", "dynamic").parquet(path)
    return reader.parquet(path)


def _by_year(current: DataFrame) -> DataFrameWriter:
    """Writes one folder per year; Spark sizes the files, splitting large years."""
    return current.hint("rebalance", F.col("year")).write.mode("overwrite").partitionBy("year")
