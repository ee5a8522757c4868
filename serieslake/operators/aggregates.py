"""Grouped and global aggregates.

Every aggregate here is algebraic, so Spark computes it in two phases: a
partial aggregate inside each task before the shuffle and a final one after.
A hot key (one series holding a large share of rows) therefore sends one
partial row per task, never its raw rows, across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "value",
    total_alias: str = "total_value",
    count_alias: str | None = None,
) -> DataFrame:
    """Sum of ``value_col`` per group, optionally with the number of rows summed.

    NaN propagates: a group holding NaN sums to NaN.
    """
    aggs = [F.sum(value_col).alias(total_alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def mean_and_stddev(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    mean_alias: str = "mean",
    stddev_alias: str = "stddev",
    count_alias: str | None = None,
) -> DataFrame:
    """Mean and sample standard deviation (divisor n - 1).

    Without keys the result is exactly one row, all nulls over no input; one
    input row gives a null deviation.
    """
    aggs = []
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    aggs += [F.avg(value_col).alias(mean_alias), F.stddev_samp(value_col).alias(stddev_alias)]
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    return df.agg(*aggs)


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``; both ends included."""
    return df.filter(F.col(col).between(lo, hi))
