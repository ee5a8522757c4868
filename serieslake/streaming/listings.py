"""Directory entries discovered incrementally from listing fetches.

Each delivered listing page is reduced to its distinct file names with array
functions (no shuffle), and a streaming aggregation keeps, per directory and
name, the first and last time a successful fetch listed it and how many did.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from serieslake.plans.sync import page_names
from serieslake.streaming.sinks import batch_log_writer

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

FIRST_SEEN_KEYS = ["page_url", "name"]


def start_first_seen(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts tracking ``first_seen_at, last_seen_at, n_listings`` per directory entry.

    Changed entries of every micro-batch go to the batch log at ``log_path``;
    ``latest_per_key(log, FIRST_SEEN_KEYS)`` gives the current table.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    pages = reader.parquet(source)
    names = page_names(pages).select("page_url", "fetched_at", F.explode("names").alias("name"))
    seen = names.groupBy(*FIRST_SEEN_KEYS).agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("n_listings"),
    )
    writer = seen.writeStream.option("checkpointLocation", checkpoint).outputMode("update")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(batch_log_writer(log_path)).start()
