"""Left outer equi-joins that attach labels and annual figures.

Joins compare keys as exact text ('1' does not match '01'), null keys never
match, and repeated right-hand keys multiply rows: the operators do not
deduplicate, so a duplicated lookup row is visible in the result.  No join
hint is given; Spark broadcasts a side when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
above it, so lookups are broadcast and large tables shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def with_label(rows: DataFrame, lookup: DataFrame, label: str) -> DataFrame:
    """Adds the label of a code that ``rows`` and the lookup (code, label) both have.

    The new column is called ``label``; a code that the lookup lacks has none.
    """
    code, text = lookup.columns
    return rows.join(lookup.withColumnRenamed(text, label), code, "left")


def attach_labels(results: DataFrame, labels: DataFrame, key: str = "series_id") -> DataFrame:
    """Adds label columns to per-series results, keeping series without labels.

    A series without a metadata row gets null labels and a null title.
    """
    return results.join(labels, on=key, how="left")


def join_annual(observations: DataFrame, annual: DataFrame, value_col: str = "population") -> DataFrame:
    """Adds the annual figure of the same ``year`` to sub-annual rows.

    Years without a figure stay null (no carrying forward); several figures
    for one year give several rows.  The annual side has one row per year
    and nation, so it is broadcast after a size check: a shuffle on ``year``
    would send each year's facts to one task.
    """
    return observations.join(broadcast_if_small(annual.select("year", value_col)), on="year", how="left")


# Row bound under which a side keyed by a low-cardinality column (such as a
# year) is broadcast.  Above it the join shuffles and relies on adaptive
# execution to split skewed partitions.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The size is checked by counting (one small job over the small side), so
    the hint is never given to data that grows without bound; beyond the
    bound the caller's join falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
