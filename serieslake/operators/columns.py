"""Projections that depend on a table's schema rather than fixed names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame


def map_columns(df: DataFrame, kind: str, change: Callable[[Column], Column]) -> DataFrame:
    """Applies ``change`` to every column of type ``kind``; all keep their name and place."""
    changed = {name: change(df[f"`{name}`"]) for name, own in df.dtypes if own == kind}
    return df.withColumns(changed)


def by_position(df: DataFrame, *names: str) -> DataFrame:
    """The first columns of ``df``, whatever they are called, under the given names."""
    return df.select(df.columns[: len(names)]).toDF(*names)
