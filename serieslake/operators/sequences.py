"""Ordered sequences per key: the previous value and counts of changes.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a key holding a third of the table would then be sorted by a single
task.  ``with_previous`` splits each key's sequence into ordered buckets
(for example the day of a timestamp):

1. inside each ``(key, bucket)`` a window gives the previous row's value;
2. each bucket's last value is found with an aggregate (partial before the
   shuffle);
3. a window over the small table of bucket summaries, per key, carries the
   last value of the preceding bucket;
4. the first row of each bucket takes that carried value.

The result equals a lag over the whole key, while no task holds more than one
bucket of one key.  With no keys the whole table is one sequence and only the
small table of bucket summaries is ordered by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str = "previous",
) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row of the same key in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (a coarser version of
    the ordering, such as ``date_trunc('day', ts)``); ``order`` must be unique
    within a key.  The first row of a key gets null.  Null keys form groups of
    their own.
    """
    keys = list(keys)
    b = "_bucket"
    tagged = df.withColumn(b, bucket)
    order_struct = F.struct(*[F.col(c) for c in order])
    w_in = Window.partitionBy(*keys, b).orderBy(*order)
    inner = tagged.withColumn("_prev_in", F.lag(value).over(w_in)).withColumn(
        "_first_in", F.row_number().over(w_in) == 1
    )
    summaries = tagged.groupBy(*keys, b).agg(F.max_by(F.col(value), order_struct).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy(b) if keys else Window.orderBy(b)
    carried = summaries.select(*keys, b, F.lag("_last").over(w_b).alias("_prev_bucket"))
    joined = inner.join(
        carried.withColumnsRenamed({k: f"_k_{k}" for k in keys + [b]}),
        on=_key_condition(inner, carried, keys + [b]),
        how="left",
    )
    prev = F.when(F.col("_first_in"), F.col("_prev_bucket")).otherwise(F.col("_prev_in"))
    return joined.select(*df.columns, prev.alias(out))


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return cond


def version_changes(
    versions: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    first_prefix: str = "first",
    last_prefix: str = "last",
) -> DataFrame:
    """Per key: first and last version, number of versions and of changes.

    ``versions`` holds one row per version of a key.  Adjacent versions whose
    values differ count as a change (NaN equals NaN, null equals null).

    Changes inside a ``(key, bucket)`` come from a lag window over that
    bucket; each bucket is then reduced to one summary row (first and last
    value, count, inner changes), and a window over the summaries of a key
    adds the changes across bucket boundaries.  The window and the summary
    aggregate share one partitioning, so the large input is shuffled once.

    Output columns: keys, ``{first_prefix}_{o}`` and ``{last_prefix}_{o}`` for
    the first ordering column ``o``, ``{first_prefix}_{value}``,
    ``{last_prefix}_{value}``, ``n_versions``, ``n_changes``.
    """
    keys = list(keys)
    b = "_bucket"
    o = order[0]
    order_struct = F.struct(*[F.col(c) for c in order])
    tagged = versions.withColumn(b, bucket)
    w_in = Window.partitionBy(*keys, b).orderBy(*order)
    prev = F.lag(F.col(value)).over(w_in)
    first_in = F.row_number().over(w_in) == 1
    flagged = tagged.withColumn(
        "_changed", ~first_in & ~F.col(value).eqNullSafe(prev)
    )
    buckets = flagged.groupBy(*keys, b).agg(
        F.min_by(F.col(o), order_struct).alias("_first_o"),
        F.min_by(F.col(value), order_struct).alias("_first_v"),
        F.max_by(F.col(o), order_struct).alias("_last_o"),
        F.max_by(F.col(value), order_struct).alias("_last_v"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_changed").alias("_inner"),
    )
    w_b = Window.partitionBy(*keys).orderBy(b) if keys else Window.orderBy(b)
    prev_last = F.lag(F.struct(F.col("_last_v").alias("v"))).over(w_b)
    boundary = prev_last.isNotNull() & ~F.col("_first_v").eqNullSafe(prev_last["v"])
    bucket_order = F.col(b)
    return (
        buckets.withColumn("_boundary", boundary)
        .groupBy(*keys)
        .agg(
            F.min_by("_first_o", bucket_order).alias(f"{first_prefix}_{o}"),
            F.min_by("_first_v", bucket_order).alias(f"{first_prefix}_{value}"),
            F.max_by("_last_o", bucket_order).alias(f"{last_prefix}_{o}"),
            F.max_by("_last_v", bucket_order).alias(f"{last_prefix}_{value}"),
            F.sum("_n").alias("n_versions"),
            (F.sum("_inner") + F.count_if("_boundary")).alias("n_changes"),
        )
    )
