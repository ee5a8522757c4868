"""Approximate aggregates with stated error bounds.

All are mergeable aggregates, so they run partially in every task and
combine after the shuffle; no group is ever collected in one place.

* ``approx_distinct``: HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 1%, well inside a 5% error bound.
* ``approx_quantiles``: Greenwald-Khanna summaries (``percentile_approx``)
  with an accuracy of 10,000, i.e. a rank error of at most n / 10,000; the
  result is always one of the group's values.
* ``heavy_hitters``: exact per-key counts (a partial count per task, then a
  sum), compared with a share of the total.  Exact counts satisfy any error
  bound and cost one small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct ``col`` values per group (as a double)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    quantiles: Sequence[float],
    aliases: Sequence[str],
    count_alias: str = "n_values",
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group: the number of values and approximate quantiles of ``col``."""
    q = F.percentile_approx(col, list(quantiles), accuracy).alias("_q")
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_alias), q)
    return out.select(
        *keys, count_alias, *[F.col("_q").getItem(i).alias(a) for i, a in enumerate(aliases)]
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float, count_alias: str = "est_rows") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_alias))
    # The total is a single number: computed first, then used as a literal.
    total = counts.agg(F.sum(count_alias)).first()[0] or 0
    return counts.filter(F.col(count_alias) >= F.lit(total * min_share))
