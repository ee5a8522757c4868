"""Idempotent micro-batch sinks and reading them back."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    The partition is overwritten, so a batch replayed after a failure
    replaces its earlier, possibly partial, output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batch_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by ``batch_log_writer``, with their ``batch_id``."""
    return spark.read.parquet(path)


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the row of the latest batch (update-mode output to a table)."""
    value_cols = [c for c in log.columns if c not in list(keys) + ["batch_id"]]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_r")
    )
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in value_cols])


def run_available(query) -> None:
    """Waits for an ``availableNow`` query to finish and re-raises its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
