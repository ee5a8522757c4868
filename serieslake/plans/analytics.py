"""Analytical layer: questions answered over the clean tables.

Inputs are clean DataFrames (see ``serieslake.plans.clean``); years, periods
and series ids are arguments.  Facts are reduced before they meet the
dimensions (sum per series-year, then the best year, then labels), so the
large table is shuffled once, on its grouping keys, after a partial
aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.operators.aggregates import filter_range, grouped_sum, mean_and_stddev
from serieslake.functions.text import compose_title
from serieslake.operators.joins import attach_labels, broadcast_if_small, join_annual, with_label
from serieslake.operators.ranking import best_per_group, top_per_group
from serieslake.plans.clean import QUARTERS


def quarterly_rows(observations: DataFrame, periods: Sequence[str] = QUARTERS) -> DataFrame:
    """Rows whose period is exactly one of ``periods`` (case matters)."""
    return observations.filter(F.col("period").isin(list(periods)))


def annual_totals(observations: DataFrame, periods: Sequence[str] = QUARTERS) -> DataFrame:
    """``series_id, year, total_value, n_rows``: quarterly sums per series and year.

    Repeated and revised rows all count, so ``n_rows`` may exceed four.
    """
    return grouped_sum(
        quarterly_rows(observations, periods),
        ["series_id", "year"],
        "value",
        "total_value",
        "n_rows",
    )


def range_stats(population: DataFrame, lo: int, hi: int) -> DataFrame:
    """One row: mean and sample standard deviation of population in ``lo..hi``.

    All nations are pooled and repeated records count each time.
    """
    return mean_and_stddev(
        filter_range(population, "year", lo, hi),
        "population",
        mean_alias="mean_population",
        stddev_alias="stddev_population",
    )


def population_stats_by_nation(population: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per nation: record count, mean and sample deviation of population in range."""
    return mean_and_stddev(
        filter_range(population, "year", lo, hi),
        "population",
        keys=["nation_id"],
        mean_alias="mean_population",
        stddev_alias="stddev_population",
        count_alias="n_records",
    ).select("nation_id", "n_records", "mean_population", "stddev_population")


def series_labels(series: DataFrame, sector: DataFrame, measure: DataFrame) -> DataFrame:
    """``series_id, measure, industry, series_title`` for every clean series row."""
    labelled = with_label(with_label(series, sector, "industry"), measure, "measure")
    title = compose_title(" - ", "industry", "measure")
    return labelled.select("series_id", "measure", "industry", title.alias("series_title"))


def best_years(totals: DataFrame) -> DataFrame:
    """Per series the year with the highest total (NaN highest, earliest on ties)."""
    return best_per_group(totals.select("series_id", "year", "total_value"), ["series_id"], "total_value", "year")


def best_year_per_series(
    observations: DataFrame,
    series: DataFrame,
    sector: DataFrame,
    measure: DataFrame,
    periods: Sequence[str] = QUARTERS,
) -> DataFrame:
    """Best year of each series by quarterly total, with readable labels.

    Columns ``series_id, year, total_value, measure, industry, series_title``.
    A series without metadata keeps one row with null labels; repeated
    metadata rows give one row per match.
    """
    best = best_years(annual_totals(observations, periods))
    labels = series_labels(series, sector, measure)
    return attach_labels(best, labels).select(
        "series_id", "year", "total_value", "measure", "industry", "series_title"
    )


def top_years_per_series(totals: DataFrame, k: int) -> DataFrame:
    """``series_id, rank, year, total_value`` for the ``k`` best years per series."""
    return top_per_group(
        totals.select("series_id", "year", "total_value"), ["series_id"], "total_value", "year", k
    ).select("series_id", "rank", "year", "total_value")


def series_with_annual(
    observations: DataFrame,
    population: DataFrame,
    series_id: str | None,
    period: str,
) -> DataFrame:
    """Rows of one series and period beside the population of the same year.

    ``series_id=None`` keeps every series.  Columns ``year, series_id, period,
    value, footnote_codes, population``; one row per matching population
    record, a single row with null population when there is none.
    """
    cond = F.col("period") == period
    if series_id is not None:
        cond = cond & (F.col("series_id") == series_id)
    rows = observations.filter(cond)
    return join_annual(rows, population, "population").select(
        "year", "series_id", "period", "value", "footnote_codes", "population"
    )


def series_per_capita(totals: DataFrame, population: DataFrame) -> DataFrame:
    """Quarterly totals per million people of the same year (population above 0)."""
    pop = population.filter(F.col("population") > 0).select("year", "nation_id", "population")
    return totals.join(broadcast_if_small(pop), on="year", how="inner").select(
        "series_id",
        "year",
        "nation_id",
        "total_value",
        "population",
        (F.col("total_value") / F.col("population") * F.lit(1_000_000.0)).alias("per_million"),
    )


def sector_year_totals(totals: DataFrame, series: DataFrame) -> DataFrame:
    """Per sector and year: the sum of its series' totals and how many series."""
    pairs = series.select("series_id", "sector_code").distinct()
    return (
        totals.join(pairs, on="series_id", how="inner")
        .groupBy("sector_code", "year")
        .agg(
            F.sum("total_value").alias("total_value"),
            F.count_distinct("series_id").alias("n_series"),
        )
    )


def best_year_by_sector(sector_totals: DataFrame) -> DataFrame:
    """Per sector the year with the greatest total (NaN greatest, earliest on ties)."""
    return best_per_group(
        sector_totals.select("sector_code", "year", "total_value"), ["sector_code"], "total_value", "year"
    )


def series_range_stats(totals: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per series: years in range, mean and sample deviation of yearly totals."""
    return mean_and_stddev(
        filter_range(totals, "year", lo, hi),
        "total_value",
        keys=["series_id"],
        mean_alias="mean_total",
        stddev_alias="stddev_total",
        count_alias="n_years",
    ).select("series_id", "n_years", "mean_total", "stddev_total")


def partial_years(observations: DataFrame, periods: Sequence[str] = QUARTERS) -> DataFrame:
    """Series-years that lack some quarters: ``present`` and the ``missing`` list."""
    present = (
        quarterly_rows(observations, periods)
        .groupBy("series_id", "year")
        .agg(F.collect_set("period").alias("_have"))
    )
    wanted = F.array(*[F.lit(p) for p in periods])
    return present.select(
        "series_id",
        "year",
        F.size("_have").cast("int").alias("present"),
        F.filter(wanted, lambda p: ~F.array_contains(F.col("_have"), p)).alias("missing"),
    ).filter(F.col("present") < len(periods))


# Period code of the published annual figure.
ANNUAL_PERIOD = "Q05"


def annual_quarter_consistency(
    current: DataFrame,
    tolerance: float,
    periods: Sequence[str] = QUARTERS,
    annual_period: str = ANNUAL_PERIOD,
) -> DataFrame:
    """The published annual figure against the mean of its four quarters.

    ``current`` holds one current value per series, year and period.  One
    row per series-year that has the annual figure and all four quarters:
    ``annual_value, quarter_mean, difference`` (annual minus mean),
    ``relative_difference`` (against the mean; null when the mean is 0) and
    ``consistent`` (the relative difference is within ``tolerance``).
    """
    rows = current.filter(F.col("period").isin(list(periods) + [annual_period]))
    per_year = rows.groupBy("series_id", "year").agg(
        F.avg(F.when(F.col("period").isin(list(periods)), F.col("value"))).alias("quarter_mean"),
        F.count_distinct(F.when(F.col("period").isin(list(periods)), F.col("period"))).alias("_n_quarters"),
        F.max(F.when(F.col("period") == annual_period, F.col("value"))).alias("annual_value"),
    )
    complete = per_year.filter((F.col("_n_quarters") == len(periods)) & F.col("annual_value").isNotNull())
    diff = F.col("annual_value") - F.col("quarter_mean")
    rel = F.when(F.col("quarter_mean") != 0, diff / F.abs(F.col("quarter_mean")))
    return complete.select(
        "series_id",
        "year",
        "annual_value",
        "quarter_mean",
        diff.alias("difference"),
        rel.alias("relative_difference"),
        ((diff == 0) | F.coalesce(F.abs(rel) <= tolerance, F.lit(False))).alias("consistent"),
    )


def year_over_year_growth(current: DataFrame, periods: Sequence[str] = QUARTERS) -> DataFrame:
    """Change of each quarterly value against the same quarter a year earlier.

    ``current`` holds one current value per series, year and period.  One row
    per series, year and quarter: ``value``, ``previous_value`` (the same
    quarter of the year before, null when that year is missing) and
    ``growth`` (the difference by the previous value's size; null without a previous value
    or when it is 0).  A window per series and quarter holds one row per
    year, so no group grows with the number of landings.
    """
    rows = current.filter(F.col("period").isin(list(periods))).select("series_id", "year", "period", "value")
    w = Window.partitionBy("series_id", "period").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_value = F.lag("value").over(w)
    previous = F.when(prev_year == F.col("year") - 1, prev_value)
    with_prev = rows.withColumn("previous_value", previous)
    growth = F.when(F.col("previous_value") != 0, (F.col("value") - F.col("previous_value")) / F.abs("previous_value"))
    return with_prev.select("series_id", "year", "period", "value", "previous_value", growth.alias("growth"))


def series_population_correlation(current: DataFrame, population: DataFrame, period: str) -> DataFrame:
    """How closely each series' values of one period move with population.

    Every value that isn't NaN is paired with each population record of its
    year.  Columns ``series_id, n_pairs, correlation`` (Pearson); it is null
    when all values or all populations of a series are equal.
    """
    values = current.filter((F.col("period") == period) & ~F.isnan("value"))
    pairs = values.join(broadcast_if_small(population.select("year", "population")), "year")
    varied = (F.min("value") < F.max("value")) & (F.min("population") < F.max("population"))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("value", "population")))
    return pairs.groupBy("series_id").agg(
        F.count("*").alias("n_pairs"), F.when(varied, within).alias("correlation")
    )


def rebased_index_series(current: DataFrame, series: DataFrame, base_year: int) -> DataFrame:
    """Quarterly values of index series as a percentage of their ``base_year`` mean.

    Index series have duration code 1.  One that lacks a quarter of the base
    year, or whose mean there is 0 or NaN, has no rows.
    """
    indexes = series.filter(F.col("duration_code") == "1").select("series_id")
    rows = quarterly_rows(current).join(indexes, "series_id", "left_semi")
    base = rows.filter(F.col("year") == base_year).groupBy("series_id").agg(
        F.avg("value").alias("_base"), F.count("*").alias("_quarters")
    )
    usable = base.filter((F.col("_quarters") == len(QUARTERS)) & (F.col("_base") != 0) & ~F.isnan("_base"))
    return rows.join(usable, "series_id").select(
        "series_id", "year", "period", "value", (F.col("value") * 100 / F.col("_base")).alias("rebased")
    )


#: What quarterly totals are grouped by, alone and together.
LEVEL_COLUMNS = ["sector_code", "measure_code", "year"]


def totals_at_every_level(totals: DataFrame, series: DataFrame) -> DataFrame:
    """Quarterly totals by every combination of sector, measure and year at once.

    ``level`` names the columns that a row is grouped by; the others are null
    there, while a null code inside the level is a group of its own.  A series
    counts under each of its codes, and under null codes without metadata.
    """
    codes = series.select("series_id", "sector_code", "measure_code").distinct()
    grouped = totals.join(codes, "series_id", "left").cube(*LEVEL_COLUMNS).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in LEVEL_COLUMNS]).alias("level"),
        F.sum("total_value").alias("total_value"),
        F.count_distinct("series_id").alias("n_series"),
    )
    return grouped.select("level", *LEVEL_COLUMNS, "total_value", "n_series")
