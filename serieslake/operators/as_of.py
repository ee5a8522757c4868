"""As-of lookups: what was last known at a moment.

Looking up every moment of a key in one ordered window would send all of the
key's history to one task.  Here each key's time is cut into buckets: a window
runs inside each bucket, and only the last event of every bucket is carried on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_known(
    moments: DataFrame, events: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column
) -> DataFrame:
    """The latest event of the same key at or before each moment.

    ``moments`` has the keys and a column ``at``; ``events`` has the keys, ``at``,
    further ``order`` columns that decide between events of one instant, and
    ``value``, which is never null.  ``bucket`` is a coarser ``at``.  Returns each
    distinct moment with ``value``, null where nothing was known yet.
    """
    keys, order = list(keys), list(order)
    event = F.struct("at", *order, value)
    rows = events.select(*keys, "at", event.alias("_event")).unionByName(
        moments.select(*keys, "at").distinct(), allowMissingColumns=True
    ).withColumn("_bucket", bucket)
    here = Window.partitionBy(*keys, "_bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lasts = rows.groupBy(*keys, "_bucket").agg(F.max("_event").alias("_event"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.select(*keys, "_bucket", F.max("_event").over(earlier).alias("_carried"))
    found = rows.withColumn("_here", F.max("_event").over(here)).filter(F.col("_event").isNull())
    return found.join(lasts, [*keys, "_bucket"]).select(*keys, "at", F.coalesce(f"_here.{value}", f"_carried.{value}").alias(value))
