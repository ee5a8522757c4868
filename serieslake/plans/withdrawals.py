"""Taking back landings that proved faulty, and repairing the tables built on them.

The repaired tables are those that the remaining rows alone would give.  Only keys
with withdrawn rows are computed again.  For that, only current values that landed
since then and rows of their years are moved: a data file mostly brings a few recent
years, the tables hold decades.  What to repair follows from the table of withdrawn
rows, so a withdrawal that failed half-way is finished by running it again, and one
that is complete changes nothing more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.operators.moves import move_to_keys
from serieslake.plans import analytics
from serieslake.plans.revisions import CURRENT_COLUMNS, KEY, current_observations
from serieslake.sources.tables import read_table, replace_table, scratch_path

OBSERVATIONS, CURRENT, BEST_YEAR, WITHDRAWN = TABLES = (
    "kept_observations", "kept_current_values", "kept_best_year", "withdrawn_observations"
)


def build_tables(rows: DataFrame, series: DataFrame, sector: DataFrame, measure: DataFrame) -> None:
    """Stores clean ``rows`` (with ``source_file, landed_at``) and the tables built on them."""
    rows = replace_table(rows, OBSERVATIONS)
    # A series' year stays in one task, which then also sums its quarters before they move.
    moved = move_to_keys(rows, ["series_id", "year"], rows.count())
    current = replace_table(current_observations(moved), CURRENT)
    replace_table(analytics.best_year_per_series(current, series, sector, measure), BEST_YEAR)
    replace_table(rows.limit(0), WITHDRAWN)


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    return (left["series_id"] == right["series_id"]) & (left["year"] == right["year"]) & left["period"].eqNullSafe(right["period"])


def withdraw(
    spark: SparkSession, source_file: str, since: dt.datetime, series: DataFrame, sector: DataFrame, measure: DataFrame
) -> DataFrame:
    """Withdraws what ``source_file`` landed at or after ``since``; returns the current values that changed.

    ``action`` is ``removed`` if no other landing has the key, else ``restored``.
    """
    faulty = F.coalesce((F.col("source_file") == source_file) & (F.col("landed_at") >= F.lit(since)), F.lit(False))
    rows, withdrawn = read_table(spark, OBSERVATIONS), read_table(spark, WITHDRAWN)
    withdrawn = replace_table(withdrawn.unionByName(rows.filter(faulty).exceptAll(withdrawn)), WITHDRAWN)
    rows = replace_table(rows.filter(~faulty), OBSERVATIONS)

    current, keys = read_table(spark, CURRENT), withdrawn.filter(faulty).select(*KEY).distinct()
    # The latest landing wins, so a current value that landed earlier has no withdrawn row or is repaired already.
    late = F.coalesce(F.col("landed_at") >= F.lit(since), F.lit(False))
    others, current = current.filter(~late), current.filter(late)
    folder = scratch_path(spark, "withdrawal")
    current.join(keys, _same_key(current, keys), "left_semi").write.parquet(f"{folder}/before")
    before = spark.read.parquet(f"{folder}/before")

    rows = rows.filter(F.col("year").isin([row.year for row in before.select("year").distinct().collect()]))
    after = current_observations(rows.join(before, _same_key(rows, before), "left_semi")).select(*CURRENT_COLUMNS)
    after.write.parquet(f"{folder}/after")
    after = spark.read.parquet(f"{folder}/after")
    untouched = current.join(keys, _same_key(current, keys), "left_anti")
    current = replace_table(others.unionByName(untouched).unionByName(after), CURRENT)

    touched, best = keys.select("series_id").distinct(), read_table(spark, BEST_YEAR)
    # Best years are far fewer rows than current values, so series are picked from those.
    again = analytics.best_year_per_series(current, series, sector, measure).join(touched, "series_id", "left_semi")
    replace_table(best.join(touched, "series_id", "left_anti").unionByName(again), BEST_YEAR)

    row = [c for c in CURRENT_COLUMNS if c not in KEY]
    same = F.struct(*[before[c] for c in row]).eqNullSafe(F.struct(*[after[c] for c in row]))
    removed = after["series_id"].isNull()
    return before.join(after, _same_key(before, after), "left").filter(removed | ~same).select(
        *[before[c] for c in KEY],
        F.when(removed, "removed").otherwise("restored").alias("action"),
        before["value"].alias("old_value"), before["landed_at"].alias("old_landed_at"),
        after["value"].alias("new_value"), after["landed_at"].alias("new_landed_at"),
    )
