"""How series move: seasons, forecasts, breaks in their growth, and series that move alike."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.plans.clean import QUARTERS

# This module's functions travel to the executors, so that only the driver needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Years on each side whose quarters make up a season.
SEASON_REACH = 3
#: Fewest years between two breaks of a trend.
SHORTEST_RUN = 5
#: Full years that a forecast is drawn from.
FORECAST_YEARS = 6
#: Blocks that profiles are dealt into at least, and profiles of a block on average at most.
FEWEST_BLOCKS, BLOCK_PROFILES = 8, 100_000
#: Profiles on each side of a product that is held at once.
TILE = 2048


def seasonal_adjustment(current: DataFrame, series: DataFrame) -> DataFrame:
    """Current quarterly values of unadjusted series, split into trend, season and rest.

    ``trend`` is the centred moving average over a year; a quarter's season is the
    mean distance from it in the years around, shifted so that the four seasons
    of a year add up to nothing.  Parts that lack a neighbouring value are null.
    A series moves once; all windows and sums run where its rows are then.
    """
    unadjusted = series.filter(F.col("seasonal") == "U").select("series_id").distinct()
    values = current.filter(F.col("period").isin(QUARTERS) & ~F.isnan("value")).join(unadjusted, "series_id", "left_semi")
    place = F.col("year") * 4 + F.substring("period", 3, 1).cast("int")
    near = Window.partitionBy("series_id").orderBy("_at")
    a, b, c, d, e = (F.first("value").over(near.rangeBetween(k, k)) for k in range(-2, 3))
    moved = values.select("series_id", "year", "period", "value", place.alias("_at")).withColumn("trend", (a / 2 + b + c + d + e / 2) / 4)

    by_year = moved.groupBy("series_id", "year").agg(
        F.collect_list(F.struct("period", "value", "trend")).alias("_rows"),
        *[F.max(F.when(F.col("period") == q, F.col("value") - F.col("trend"))).alias(q) for q in QUARTERS],
    )
    around = Window.partitionBy("series_id").orderBy("year").rangeBetween(-SEASON_REACH, SEASON_REACH)
    seasons = by_year.select("series_id", "year", "_rows", *[F.avg(q).over(around).alias(q) for q in QUARTERS])
    centre = sum((F.col(q) for q in QUARTERS), F.lit(0.0)) / len(QUARTERS)
    rows = seasons.select("series_id", "year", *QUARTERS, F.inline("_rows"))
    own = F.coalesce(*[F.when(F.col("period") == q, F.col(q)) for q in QUARTERS])
    return rows.withColumn("season", own - centre).select(
        "series_id", "year", "period", "value", "trend", "season",
        (F.col("value") - F.col("season") - F.col("trend")).alias("rest"),
        (F.col("value") - F.col("season")).alias("adjusted"),
    )


def forecast_next_year(current: DataFrame) -> DataFrame:
    """The four quarters after each series' last full year, and a test on that year.

    A year is full if all four quarters have a number.  A straight line through
    the means of the last ``FORECAST_YEARS`` full years gives the level, and each
    quarter keeps its mean distance from it.  Rows of kind ``test`` forecast the
    last full year from those before it and have its ``actual`` values.  Series with
    fewer than ``FORECAST_YEARS`` full years are left out.
    """
    numbers = current.filter(F.col("period").isin(QUARTERS) & ~F.isnan("value"))
    years = numbers.groupBy("series_id", "year").agg(*[F.max(F.when(F.col("period") == q, F.col("value"))).alias(q) for q in QUARTERS]).dropna()
    age = F.row_number().over(Window.partitionBy("series_id").orderBy(F.desc("year"))) - 1
    aged = years.withColumn("_age", age).filter(F.col("_age") <= FORECAST_YEARS)
    mean = sum((F.col(q) for q in QUARTERS), F.lit(0.0)) / len(QUARTERS)

    def fit(kind: str, newest: int) -> Column:
        used = lambda value: F.when(F.col("_age").between(newest, newest + FORECAST_YEARS - 1), value)
        quarters = [F.avg(used(F.col(q))).alias(q) for q in QUARTERS]
        return F.struct(F.regr_slope(used(mean), used(F.col("year"))).alias("slope"), F.avg(used(F.col("year"))).alias("centre"), *quarters).alias(kind)

    last = F.max_by(F.struct("year", *QUARTERS), "year").alias("last")
    fits = aged.groupBy("series_id").agg(F.count("*").alias("n"), last, fit("test", 1), fit("forecast", 0)).filter(F.col("n") >= FORECAST_YEARS)

    def row(kind: str, quarter: str) -> Column:
        year = F.col("last.year") + int(kind == "forecast")
        value = F.col(f"{kind}.{quarter}") + F.col(f"{kind}.slope") * (year - F.col(f"{kind}.centre"))
        actual = F.col(f"last.{quarter}") if kind == "test" else F.lit(None).cast("double")
        return F.struct(year.alias("year"), F.lit(quarter).alias("period"), F.lit(kind).alias("kind"), actual.alias("actual"), value.alias("forecast"))

    return fits.select("series_id", F.inline(F.array(*[row(kind, q) for kind in ("test", "forecast") for q in QUARTERS])))


def _squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared residuals and slope of the line through points i to j, for all runs that are long enough."""
    n = len(x)
    errors, slopes = np.full((n, n), np.inf), np.zeros((n, n))
    for length in range(SHORTEST_RUN, n + 1):
        xs, ys = (np.lib.stride_tricks.sliding_window_view(v, length) for v in (x, y))
        xs, ys = xs - xs.mean(1, keepdims=True), ys - ys.mean(1, keepdims=True)
        slope = (xs * ys).sum(1) / (xs * xs).sum(1)
        starts = np.arange(n - length + 1)
        errors[starts, starts + length - 1] = ((ys - slope[:, None] * xs) ** 2).sum(1)
        slopes[starts, starts + length - 1] = slope
    return errors, slopes


def break_trend(years: np.ndarray, totals: np.ndarray) -> list[tuple[int, int, float]]:
    """Cuts a series into runs with a trend of their own: first and last index, and slope.

    Dynamic programming finds the best cuts for every number of runs; more of
    them must explain the logarithms so much better that the criterion falls.
    """
    n = len(years)
    errors, slopes = _squares(years - years.mean(), np.log(totals))
    least, came_from = errors[0], [np.zeros(n, int)]
    best = (np.inf, 0)
    for runs in range(1, n // SHORTEST_RUN + 1):
        if runs > 1:
            through = np.concatenate([[np.inf], least[:-1]])[:, None] + errors  # the last run starts at the row
            came_from.append(through.argmin(0))
            least = through.min(0)
        best = min(best, (n * np.log(max(least[-1] / n, 1e-12)) + 3 * (runs - 1) * np.log(n), runs))
    found, end = [], n - 1
    for starts in reversed(came_from[: best[1]]):
        start = int(starts[end])
        found.append((start, end, float(slopes[start, end])))
        end = start - 1
    return found[::-1]


def trend_breaks(totals: DataFrame) -> DataFrame:
    """Runs of years between the breaks of each series' growth trend.

    ``totals`` has ``series_id, year, total_value, n_quarters``.  Only full years
    count, and only series with at least five of them, all above zero.
    """
    full = totals.filter(F.col("n_quarters") == len(QUARTERS))
    points = full.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("year", "total_value"))).alias("points"))
    usable = F.forall("points", lambda p: (p["total_value"] > 0) & ~F.isnan(p["total_value"]))
    points = points.filter((F.size("points") >= SHORTEST_RUN) & usable).select(
        "series_id", F.col("points.year").alias("years"), F.col("points.total_value").alias("totals")
    )

    schema = "series_id string, first_year int, last_year int, n_years int, growth_factor double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for series_id, years, values in zip(*(batch.column(c).to_pylist() for c in ("series_id", "years", "totals"))):
                for first, last, slope in break_trend(np.array(years, float), np.array(values)):
                    rows.append((series_id, years[first], years[last], last - first + 1, float(np.exp(slope))))
            types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in schema.split(", ")])

    return points.mapInArrow(run, schema)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, product: total + product)


def yearly_profiles(totals: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Each series' changes from year to year as a vector of length one and mean zero.

    A year counts with the mean of its quarters.  Series that lack a year, or
    whose changes are all equal, have no profile.
    """
    years = range(first_year, last_year + 1)
    mean = F.col("total_value") / F.col("n_quarters")
    wide = totals.filter(F.col("year").between(first_year, last_year) & ~F.isnan("total_value")).groupBy("series_id").agg(
        *[F.max(F.when(F.col("year") == y, mean)).alias(f"_{y}") for y in years]
    )
    wide = wide.dropna()
    changes = F.array(*[F.col(f"_{y}") - F.col(f"_{y - 1}") for y in years[1:]])
    greatest = F.greatest(*[F.abs(f"_{y}") for y in years])
    wide = wide.select("series_id", changes.alias("_c"), greatest.alias("_greatest"))
    wide = wide.filter(F.array_max("_c") - F.array_min("_c") > 1e-9 * F.col("_greatest"))
    centred = F.transform("_c", lambda x: x - F.aggregate("_c", F.lit(0.0), lambda t, v: t + v) / (len(years) - 1))
    wide = wide.select("series_id", centred.alias("_c"))
    return wide.select("series_id", F.transform("_c", lambda x: x / F.sqrt(_dot(F.col("_c"), F.col("_c")))).alias("profile"))


def moving_alike(profiles: DataFrame, size: int, least: float) -> DataFrame:
    """All pairs of profiles, of ``size`` numbers each, with a correlation of at least ``least``.

    Profiles are dealt into blocks, and every two blocks are compared as matrices in
    a group of their own.  The number of blocks grows with that of the profiles, so a
    group stays small; only pairs that are found become rows.
    """
    n = max(FEWEST_BLOCKS, profiles.count() // BLOCK_PROFILES + 1)
    dealt = profiles.select(
        "series_id", "profile", F.pmod(F.hash("series_id"), F.lit(n)).alias("own"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("other")
    )

    def compare(key: tuple[pa.Scalar, ...], group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(group)
        own = rows["own"].to_numpy()
        ids = rows["series_id"].to_numpy()
        vectors = rows["profile"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        left, right = (own == k.as_py() for k in key)
        same = key[0] == key[1]
        (ids_a, a), (ids_b, b) = ((ids[side], vectors[side]) for side in (left, right))
        # Single precision finds the candidates, with room for its error.
        rough_a, rough_b = a.astype(np.float32), b.astype(np.float32).T.copy()
        for i in range(0, len(a), TILE):
            for j in range(i if same else 0, len(b), TILE):
                x, y = np.nonzero(rough_a[i : i + TILE] @ rough_b[:, j : j + TILE] >= least - 1e-5)
                x, y = x + i, y + j
                if same:
                    x, y = x[x < y], y[x < y]
                correlation = (a[x] * b[y]).sum(1)
                x, y, correlation = (v[correlation >= least] for v in (x, y, correlation))
                if len(x):
                    first, second = ids_a[x], ids_b[y]
                    ordered = first < second
                    pair = [np.where(ordered, first, second), np.where(ordered, second, first)]
                    yield pa.record_batch([*(pa.array(s, pa.string()) for s in pair), pa.array(correlation)], ["series_a", "series_b", "correlation"])

    blocks = dealt.groupBy(F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"))
    return blocks.applyInArrow(compare, "series_a string, series_b string, correlation double")
