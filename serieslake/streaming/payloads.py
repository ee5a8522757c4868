"""Feed responses processed as they arrive, landing a payload only when it changes.

Each micro-batch replays the digest policy over its responses (oldest first)
starting from the current document: the digest recorded after the previous
batch, or that of the document found in the landing folder when the stream
first started.  Statuses go to a batch log; the newest downloaded body is
written to the landing folder; finally the digest after the batch is
recorded (one row per batch, so a batch reads one small record, never the
whole history).  A replayed batch reads the same record of its predecessor,
so it produces the same statuses again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from serieslake.plans.sync import DOWNLOADED, FAILED, POPULATION_DOCUMENT, landed_document_md5, payload_change_log
from serieslake.sources.files import write_files

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def _starting_md5(spark: SparkSession, state_path: str, landing_root: str, document: str) -> str | None:
    """The digest of the document present when the stream first ran (recorded once)."""
    marker = f"{state_path}/initial_document"
    row = _read_single(spark, marker)
    if row is not None:
        return row["md5"]
    first = landed_document_md5(spark, landing_root, document).first()
    md5 = first["landed_md5"] if first else None
    spark.createDataFrame([(md5,)], "md5 string").write.mode("overwrite").parquet(marker)
    return md5


def _read_single(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return None


def _current_md5(spark: SparkSession, state_path: str, batch_id: int, start: str | None) -> str | None:
    """The document digest after the previous batch (one small record per batch)."""
    if batch_id == 0:
        return start
    row = _read_single(spark, f"{state_path}/after/batch_id={batch_id - 1}")
    if row is None:
        raise RuntimeError(f"state of batch {batch_id - 1} is missing")
    return row["md5"]


def payload_batch_processor(
    landing_root: str, results_path: str, state_path: str, document: str = POPULATION_DOCUMENT
):
    """The ``foreachBatch`` function of the payload sync."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = _starting_md5(spark, state_path, landing_root, document) if batch_id == 0 else None
        current = _current_md5(spark, state_path, batch_id, start)
        log = payload_change_log(batch, current)
        log.write.mode("overwrite").parquet(f"{results_path}/batch_id={batch_id}")
        log = spark.read.parquet(f"{results_path}/batch_id={batch_id}")
        last = log.filter(F.col("status") != FAILED).agg(
            F.max_by("body_md5", F.struct("fetched_at", "fetch_id")).alias("m")
        ).first()["m"]
        after = last if last is not None else current
        newest = (
            log.filter(F.col("status") == DOWNLOADED)
            .join(batch.select("fetch_id", "body"), on="fetch_id")
            .agg(F.max_by("body", F.struct("fetched_at", "fetch_id")).alias("body"))
            .filter(F.col("body").isNotNull())
            .select(F.lit(document).alias("target_path"), F.encode("body", "UTF-8").alias("content"))
        )
        failed = write_files(newest, landing_root).filter(~F.col("written")).first()
        if failed is not None:
            raise OSError(f"could not land {document}: {failed['error']}")
        # Recorded last: a batch is only complete once its state is written.
        spark.createDataFrame([(after,)], "md5 string").write.mode("overwrite").parquet(
            f"{state_path}/after/batch_id={batch_id}"
        )

    return process


def start_payload_sync(
    spark: SparkSession,
    source: str,
    landing_root: str,
    results_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Starts processing delivered feed responses (Parquet files under ``source``)."""
    reader = spark.readStream.schema(FETCH_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    state_path = os.path.join(checkpoint, "payload_state")
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(payload_batch_processor(landing_root, results_path, state_path)).start()
