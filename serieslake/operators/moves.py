"""Moving rows to their keys in tasks of a bounded number of rows.

Spark sizes the tasks after a shuffle by compressed bytes.  Landed rows repeat
so much that such a task can hold tens of millions of them, which it then has to
sort or group in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK, MOST_ROWS_PER_TASK = 500_000, 4_000_000


def move_to_keys(df: DataFrame, keys: Sequence[str], n_rows: int | None = None) -> DataFrame:
    """Brings the rows of each key together, about ``ROWS_PER_TASK`` rows to a task.

    ``n_rows`` is the number of rows of ``df`` or a bound on it; without it Spark
    chooses the number of tasks.  Up to a certain number of tasks Spark writes each
    row straight to its task's file, beyond it first collects rows in memory, so that
    number is only exceeded for tasks of more than ``MOST_ROWS_PER_TASK`` rows.
    """
    if n_rows is None:
        return df.repartition(*keys)
    context = df.sparkSession.sparkContext
    direct = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = min(context.defaultParallelism + n_rows // ROWS_PER_TASK, direct)
    return df.repartition(max(tasks, n_rows // MOST_ROWS_PER_TASK, 1), *keys)
