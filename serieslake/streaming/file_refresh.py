"""Keeping observations current while data files are overwritten in place.

A survey publishes its whole history in one file, again and again.  The stream
takes every landed version of such a file, checks its header and, if the bytes
changed, lets its rows stand for the file from then on.  A log says what each
version did, down to the number of rows it added and removed.

Everything is kept below one folder, a part for each micro-batch.  A batch reads
only the parts of earlier ones and overwrites its own, so one that is repeated
after a failure leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from serieslake.plans import survey_files
from serieslake.plans.clean import OBSERVATION_COLUMNS

FILES = "file_id bigint, path string, landed_at timestamp, content binary"
LOG = (
    "file_id bigint, path string, landed_at timestamp, status string, rows_added bigint, rows_removed bigint, "
    "survey string, digest string, rows_id bigint, rows_batch bigint"
)
LOG_COLUMNS = ["file_id", "path", "landed_at", "status", "rows_added", "rows_removed"]
QUARANTINED, UNCHANGED, LOADED = "quarantined", "unchanged", "loaded"


def start_file_refresh(spark: SparkSession, source: str, target: str, checkpoint: str) -> StreamingQuery:
    """Starts applying the file versions delivered to ``source`` (Parquet) to ``target``.

    Deliveries must come in landing order; within a micro-batch versions are
    applied by ``landed_at``, then ``file_id``.  Each run takes what has been
    delivered since the last one.
    """
    versions = spark.readStream.schema(FILES).option("recursiveFileLookup", "true").parquet(source)
    writer = versions.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.foreachBatch(lambda batch, batch_id: apply_versions(batch, target, batch_id)).start()


def version_log(spark: SparkSession, target: str) -> DataFrame:
    """What every applied version did: ``file_id, path, landed_at, status, rows_added, rows_removed``."""
    return spark.read.parquet(f"{target}/log").select(*LOG_COLUMNS)


def current_rows(spark: SparkSession, target: str) -> DataFrame:
    """The clean rows of each file's last good version: ``survey, file_id`` and the clean columns."""
    return _rows_of(_heads(spark.read.parquet(f"{target}/log")), target).select("survey", "file_id", *OBSERVATION_COLUMNS)


def _heads(log: DataFrame) -> DataFrame:
    """The last good version of each path, and the version and batch its rows are stored under."""
    columns = ["file_id", "landed_at", "survey", "digest", "rows_id", "rows_batch"]
    last = F.max_by(F.struct(*columns), F.struct("landed_at", "file_id")).alias("_last")
    return log.filter(F.col("status") != QUARANTINED).groupBy("path").agg(last).select("path", "_last.*")


def _rows_of(heads: DataFrame, target: str) -> DataFrame:
    """The stored rows of some heads; folders of other batches are not read."""
    rows = heads.sparkSession.read.parquet(f"{target}/rows").drop("survey")
    stored = heads.select("survey", "file_id", F.col("rows_id").alias("_id"), F.col("rows_batch").alias("_batch"))
    return rows.withColumnRenamed("file_id", "rows_id").join(stored, (F.col("rows_id") == F.col("_id")) & (F.col("batch_id") == F.col("_batch")))


def apply_versions(batch: DataFrame, target: str, batch_id: int) -> None:
    """Applies the file versions of one micro-batch on top of all earlier ones."""
    spark, part = batch.sparkSession, f"batch_id={batch_id}"
    digests = batch.select("file_id", F.sha2("content", 256).alias("digest"))
    checked = survey_files.file_versions(batch).filter(F.col("kind") == survey_files.DATA).join(digests, "file_id")
    checked.write.mode("overwrite").parquet(f"{target}/checked/{part}")
    checked = spark.read.parquet(f"{target}/checked/{part}")

    # the first batch has nothing below it
    log = spark.read.schema(f"{LOG}, batch_id bigint").parquet(f"{target}/log") if batch_id else spark.createDataFrame([], f"{LOG}, batch_id bigint")
    heads = _heads(log.filter(F.col("batch_id") < batch_id)).join(checked.select("path").distinct(), "path", "left_semi")
    in_order = Window.partitionBy("path").orderBy("landed_at", "file_id")
    before = heads.withColumns({"_new": F.lit(False), "kind": F.lit(None).cast("string"), "header": F.lit(None).cast("array<string>")})
    good = checked.filter(F.col("reason").isNull()).drop("reason").withColumns(
        {"_new": F.lit(True), "rows_id": F.lit(None).cast("bigint"), "rows_batch": F.lit(None).cast("bigint")}
    )
    changed = F.col("_new") & ~F.col("digest").eqNullSafe(F.lag("digest").over(in_order))
    good = good.unionByName(before).withColumn("_loaded", changed)
    place = F.when(F.col("_loaded"), F.struct(F.col("file_id").alias("rows_id"), F.lit(batch_id).cast("bigint").alias("rows_batch")))
    place = F.coalesce(place, F.when(~F.col("_new"), F.struct("rows_id", "rows_batch")))
    good = good.withColumns(
        {"_rows": F.last(place, ignorenulls=True).over(in_order), "_step": F.sum(F.col("_loaded").cast("bigint")).over(in_order)}
    ).filter("_new")

    loaded = good.filter("_loaded")
    rows = survey_files.observations(survey_files.raw_observations(batch, loaded.select("file_id", "survey", "kind", "header")))
    rows.write.mode("overwrite").parquet(f"{target}/rows/{part}")
    steps = loaded.select("path", "file_id", "_step")
    # a batch of changes to no file may leave no file to read
    after = spark.read.schema(rows.schema).parquet(f"{target}/rows/{part}").join(steps, "file_id")
    stood = after.limit(0)
    if batch_id:
        replaced = heads.join(steps.select("path").distinct(), "path", "left_semi")
        stood = _rows_of(replaced, target).join(replaced.select("path", "file_id"), "file_id").withColumn("_step", F.lit(0).cast("bigint"))
    changes = row_changes(stood.unionByName(after, allowMissingColumns=True), steps)

    found = good.select("file_id", "digest", "_rows.*", F.when(F.col("_loaded"), LOADED).otherwise(UNCHANGED).alias("status"))
    checked.drop("digest").join(found, "file_id", "left").join(changes, "file_id", "left").select(
        "file_id", "path", "landed_at", F.coalesce("status", F.lit(QUARANTINED)).alias("status"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("rows_added", "rows_removed")],
        "survey", "digest", "rows_id", "rows_batch",
    ).write.mode("overwrite").parquet(f"{target}/log/{part}")


def row_changes(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Rows that each version added and removed against the one before.

    ``rows`` has the ``path``, ``_step`` and clean columns of successive versions,
    ``steps`` the ``path``, ``_step`` and ``file_id`` of those to report.  Equal rows
    count as often as they occur.  Every row counts for its own version and
    against the next one, so that versions needn't be joined row by row.
    """
    counted = rows.groupBy("path", "_step", *OBSERVATION_COLUMNS).agg(F.count("*").alias("_n"))
    both = F.explode(F.array(F.struct("_step", F.col("_n").alias("_change")), F.struct((F.col("_step") + 1).alias("_step"), (-F.col("_n")).alias("_change"))))
    change = counted.select("path", *OBSERVATION_COLUMNS, both.alias("_c")).groupBy("path", "_c._step", *OBSERVATION_COLUMNS).agg(F.sum("_c._change").alias("_change"))
    total = change.groupBy("path", "_step").agg(
        F.sum(F.greatest("_change", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("_change"), F.lit(0))).alias("rows_removed")
    )
    return steps.join(total, ["path", "_step"]).select("file_id", "rows_added", "rows_removed")
