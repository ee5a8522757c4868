"""Streaming loads of landed observation rows.

``start_incremental_load`` appends every landed row that passes the hard
rules to the clean table, with its file and landing time, exactly once.
``start_annual_totals`` keeps quarterly totals per series and year current
as revised rows arrive: each ``(series_id, year)`` keeps the current value
of its four quarters in Spark's state store, so a revision replaces the old
value in the total and a row arriving late is still counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from serieslake.plans.clean import clean_observations
from serieslake.plans.revisions import current_annual_totals, merge_into_table
from serieslake.streaming.sinks import batch_log_writer

RAW_OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("footnote_codes", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def read_landed_observations(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed observation files (Parquet) under ``source`` as a stream."""
    reader = spark.readStream.schema(RAW_OBSERVATION_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_incremental_load(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts appending clean rows (with ``source_file, landed_at``) to ``target``.

    The Parquet file sink records committed batches in its own log; readers
    of ``target`` see each input row at most once and, after the stream has
    caught up, exactly once.
    """
    rows = read_landed_observations(spark, source, max_files_per_trigger)
    cleaned = clean_observations(rows, keep=["source_file", "landed_at"])
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def start_annual_totals(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts keeping quarterly totals per series and year up to date.

    Each micro-batch writes the totals it changed to the batch log at
    ``log_path``; ``latest_per_key(log, ["series_id", "year"])`` gives the
    current totals.  Rows move to their series and year before they are grouped, so
    that a few large files aren't sorted in as few tasks.
    """
    rows = read_landed_observations(spark, source, max_files_per_trigger)
    cleaned = clean_observations(rows, keep=["landed_at"]).repartition("series_id", "year")
    writer = current_annual_totals(cleaned).writeStream.option("checkpointLocation", checkpoint).outputMode("update")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(batch_log_writer(log_path)).start()


def start_current_values(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts merging landed rows into the current-values table at ``table_path``.

    Each micro-batch is merged with ``plans.revisions.merge_into_table``,
    which rewrites only the years the batch touches.  A batch replayed
    after a failure merges to the same table, so the result is exactly-once.
    """
    rows = read_landed_observations(spark, source, max_files_per_trigger)
    cleaned = clean_observations(rows, keep=["landed_at"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_table(batch, table_path, f"{checkpoint}/staging/batch_id={batch_id}")

    writer = cleaned.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(merge).start()
