"""Periods in which a value stood, and where such periods overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.operators.sequences import with_previous


def standing_periods(
    versions: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column | None = None
) -> DataFrame:
    """From when until when each value of a key stood: the keys, ``valid_from, valid_to, value``.

    A version stands from ``order[0]`` until the key's next version with another
    value; ``valid_to`` is null for the last one.  Values may not be null.  A
    version that is replaced at the very moment it appears never stood.  ``bucket``
    (see ``with_previous``) is for keys with more versions than one task should sort.
    """
    in_order = Window.partitionBy(*keys).orderBy(*order)
    if bucket is None:
        compared = versions.withColumn("previous", F.lag(value).over(in_order))
    else:
        compared = with_previous(versions, keys, order, value, bucket)
    changed = compared.filter(~F.col(value).eqNullSafe(F.col("previous")))
    periods = changed.select(*keys, F.col(order[0]).alias("valid_from"), F.lead(order[0]).over(in_order).alias("valid_to"), value)
    return periods.filter("valid_to IS NULL OR valid_from < valid_to")


def overlaps(left: DataFrame, right: DataFrame, keys: Sequence[str], unit: str = "month") -> DataFrame:
    """Every pair of periods with equal ``keys`` that share some time, once.

    Both sides have ``valid_from`` and ``valid_to`` (null: no end).  Returns the
    keys, ``left`` and ``right`` (structs of each side's columns), and the shared
    ``valid_from`` and ``valid_to``.  A period is dealt to each calendar ``unit`` it
    touches, so no task compares all periods of a key; a pair counts only in
    the unit where the later of the two begins.
    """
    latest = left.select("valid_from").unionAll(right.select("valid_from")).agg(F.max("valid_from")).first()[0]
    step = F.expr(f"INTERVAL 1 {unit}")

    def dealt(periods: DataFrame, side: str) -> DataFrame:
        last = F.least("valid_to", F.lit(latest))
        units = F.sequence(F.date_trunc(unit, "valid_from"), F.date_trunc(unit, last), step)
        return periods.select(*keys, F.struct(*periods.columns).alias(side), F.explode(units).alias("_unit"))

    both = dealt(left, "left").join(dealt(right, "right"), [*keys, "_unit"])
    start = F.greatest("left.valid_from", "right.valid_from")
    end = F.least("left.valid_to", "right.valid_to")
    pairs = both.select(*keys, "left", "right", "_unit", start.alias("valid_from"), end.alias("valid_to"))
    return pairs.filter((F.col("_unit") == F.date_trunc(unit, "valid_from")) & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))).drop("_unit")
