"""Hierarchies given as an ordered list with depth levels.

Code lookups describe their tree as rows in display order, each with a
``display_level`` (0 for a root).  A row's parent is the nearest earlier
row one level up.  The parent is found with one running window per level
(the last earlier row of that level), then paths are built by following
parent links, one join per level.  Lookups are small, fixed dimension tables:
the window runs over the whole table in one task and the joins broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def parent_links(rows: DataFrame, order_col: str, level_col: str) -> DataFrame:
    """Adds ``parent_order``: ``order_col`` of the nearest earlier row one level up."""
    levels = sorted(r[0] for r in rows.select(level_col).distinct().collect() if r[0] is not None)
    before = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = rows
    for lvl in levels:
        out = out.withColumn(
            f"_last{lvl}",
            F.last(F.when(F.col(level_col) == lvl, F.col(order_col)), ignorenulls=True).over(before),
        )
    parent = F.lit(None).cast(rows.schema[order_col].dataType)
    for lvl in levels:
        if lvl - 1 in levels:
            parent = F.when(F.col(level_col) == lvl, F.col(f"_last{lvl - 1}")).otherwise(parent)
    return out.select(*rows.columns, parent.alias("parent_order"))


def root_paths(links: DataFrame, order_col: str, code_col: str, max_depth: int, sep: str = "/") -> DataFrame:
    """Adds ``path`` (codes from the topmost ancestor down, joined by ``sep``) and ``depth``.

    ``links`` has ``parent_order``; ``max_depth`` bounds the number of
    ancestors (the number of levels).
    """
    nodes = links.select(F.col(order_col).alias("_o"), F.col(code_col).alias("_c"), F.col("parent_order").alias("_p"))
    walk = links.select(
        *links.columns,
        F.array(F.col(code_col)).alias("_path"),
        F.col("parent_order").alias("_next"),
        F.lit(0).alias("depth"),
    )
    for _ in range(max_depth):
        step = walk.join(nodes, walk["_next"] == nodes["_o"], "left")
        walk = step.select(
            *links.columns,
            F.when(F.col("_c").isNotNull(), F.concat(F.array(F.col("_c")), F.col("_path"))).otherwise(F.col("_path")).alias("_path"),
            F.col("_p").alias("_next"),
            (F.col("depth") + F.when(F.col("_o").isNotNull(), 1).otherwise(0)).alias("depth"),
        )
    return walk.select(*links.columns, F.array_join("_path", sep).alias("path"), F.col("depth").cast("int").alias("depth"))


def descendants_or_self(paths: DataFrame, code_col: str = "sector_code", sep: str = "/") -> DataFrame:
    """``ancestor_code, code``: every code paired with each code on its path."""
    return paths.select(
        F.explode(F.split("path", sep, -1)).alias("ancestor_code"), F.col(code_col).alias("code")
    ).distinct()
