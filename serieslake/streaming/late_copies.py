"""Listed files whose copy landed late, or not at all.

One stream notes when each file was first listed (``listings.start_first_seen``),
another when each path landed.  Each keeps its own log, so a copy may land years
after its listing, or before it, without either stream having to wait or to hold
rows of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from serieslake.plans.sync import target_path
from serieslake.streaming.listings import FIRST_SEEN_KEYS
from serieslake.streaming.sinks import batch_log_writer, latest_per_key, read_batch_log

#: Days after its first listing by which a file's copy should have landed.
DAYS_ALLOWED = 30


def start_landing_log(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts logging ``path, modified_at`` of landed files; their contents aren't read."""
    reader = spark.readStream.schema("path string, modified_at timestamp").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(batch_log_writer(log_path)).start()


def late_copies(spark: SparkSession, listing_log: str, landing_log: str, days: int = DAYS_ALLOWED) -> DataFrame:
    """Each file ever listed, when it was first seen, when its first copy landed, and its status.

    ``status`` is ``missing`` without a copy, ``late`` if the copy landed more than
    ``days`` times 24 hours after the file was first seen, else ``on_time``.
    """
    listed = latest_per_key(read_batch_log(spark, listing_log), FIRST_SEEN_KEYS)
    copies = read_batch_log(spark, landing_log).groupBy(F.col("path").alias("target_path")).agg(F.min("modified_at").alias("landed_at"))
    waited = F.unix_micros("landed_at") - F.unix_micros("first_seen_at")
    status = F.when(F.col("landed_at").isNull(), "missing").when(waited > days * 86_400_000_000, "late").otherwise("on_time")
    return listed.withColumn("target_path", target_path()).join(copies, "target_path", "left").select(
        "page_url", "name", "first_seen_at", "landed_at", status.alias("status")
    )
