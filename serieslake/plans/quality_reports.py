"""Data-quality reports: what the cleaning rules drop, and what does not fit.

The clean layer drops rows silently; these reports make the drops visible.
They reuse the exact parsing and rule expressions of ``plans.clean``, so the
counts reconcile with the clean tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.text import parse_int, trim_spaces
from serieslake.operators.moves import move_to_keys
from serieslake.operators.quality import failing_any, failure_reasons, rule_counts
from serieslake.plans.clean import (
    OBSERVATION_COLUMNS,
    evaluate_once,
    observation_exprs,
    observation_rules,
    parse_observations,
)

RAW_OBSERVATION_COLUMNS = OBSERVATION_COLUMNS + ["source_file", "landed_at"]


def _parsed_with_raw(raw: DataFrame) -> DataFrame:
    """Parsed observation columns next to the raw cells (prefixed ``raw_``)."""
    return evaluate_once(
        raw,
        [*[F.col(c).alias(f"raw_{c}") for c in RAW_OBSERVATION_COLUMNS], *observation_exprs()],
    )


def quality_rule_counts(raw: DataFrame) -> DataFrame:
    """``rule, hard, failing_rows, total_rows`` for every observation rule."""
    return rule_counts(parse_observations(raw), observation_rules())


def quarantine_observations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined raw rows with ``reasons``).

    Both come from one parse of the raw rows, so every row lands in exactly
    one of them.
    """
    tagged = _parsed_with_raw(raw).withColumn("reasons", failure_reasons(observation_rules()))
    clean_rows = tagged.filter(F.col("reasons").isNull()).select(*OBSERVATION_COLUMNS)
    quarantined = tagged.filter(F.col("reasons").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in RAW_OBSERVATION_COLUMNS], "reasons"
    )
    return clean_rows, quarantined


def orphan_observations(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Series with clean rows but no metadata row: rows, first and last year."""
    per_series = observations.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    # An anti join would be moved below the counts, where it has to sort every observation row.
    known = series.select("series_id", F.lit(True).alias("_known")).distinct()
    return per_series.join(known, on="series_id", how="left").filter(F.col("_known").isNull()).drop("_known")


def unlabeled_series(series: DataFrame, sector: DataFrame, measure: DataFrame) -> DataFrame:
    """Distinct series code combinations where a code has no label.

    ``missing`` is 'sector', 'measure' or 'both'.  Codes compare as exact text.
    """
    combos = series.select("series_id", "sector_code", "measure_code").distinct()
    sector_codes = sector.select(F.col("sector_code"), F.lit(True).alias("_has_sector")).distinct()
    measure_codes = measure.select(F.col("measure_code"), F.lit(True).alias("_has_measure")).distinct()
    flagged = combos.join(sector_codes, on="sector_code", how="left").join(
        measure_codes, on="measure_code", how="left"
    )
    no_sector = F.col("_has_sector").isNull()
    no_measure = F.col("_has_measure").isNull()
    missing = (
        F.when(no_sector & no_measure, "both")
        .when(no_sector, "sector")
        .when(no_measure, "measure")
    )
    return flagged.select(
        "series_id", "sector_code", "measure_code", missing.alias("missing")
    ).filter(F.col("missing").isNotNull())


def duplicate_observations(raw: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Raw rows occurring more than once (all columns equal, nulls equal).

    Most rows occur once, so they are moved before they are counted: counts kept
    where the rows are read would hold nearly every row.
    """
    return (
        move_to_keys(raw, RAW_OBSERVATION_COLUMNS, n_rows)
        .groupBy(*RAW_OBSERVATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def series_span_check(series: DataFrame, observations: DataFrame) -> DataFrame:
    """Declared first and last year of each series against the observed ones."""
    declared = series.select("series_id", "begin_year", "end_year").distinct().select(
        "series_id",
        parse_int(F.col("begin_year"), signed=False).alias("declared_begin"),
        parse_int(F.col("end_year"), signed=False).alias("declared_end"),
    )
    observed = observations.groupBy("series_id").agg(
        F.min("year").alias("observed_first"), F.max("year").alias("observed_last")
    )
    both = declared.join(observed, on="series_id", how="left")
    consistent = F.coalesce(
        (F.col("declared_begin") == F.col("observed_first"))
        & (F.col("declared_end") == F.col("observed_last")),
        F.lit(False),
    )
    return both.select(
        "series_id",
        "declared_begin",
        "declared_end",
        "observed_first",
        "observed_last",
        consistent.alias("consistent"),
    )


def landing_batch_stats(raw: DataFrame) -> DataFrame:
    """Per landed file version: rows, series, year span and rows breaking hard rules."""
    parsed = parse_observations(raw, keep=["source_file", "landed_at"])
    sid = trim_spaces(F.col("series_id"))
    return parsed.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(sid != "", sid)).alias("n_series"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count_if(failing_any(observation_rules())).alias("n_invalid"),
    )
