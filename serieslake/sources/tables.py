"""Source tables, stored tables and the shared working folder.

``read_source`` loads one of the Parquet tables a job starts from.  Stored
tables live in a catalog database whose files sit under the shared folder the
cluster names in ``spark.checkpoint.dir``; the same folder holds landing zones,
stream checkpoints and intermediate results that cut long lineages.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "serieslake"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` from the folder ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder (its checkpoint directory).

    On a cluster it must be set (``spark.checkpoint.dir``), because executors
    and the driver must all see it.  Only a local session without one gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "serieslake keeps landing zones and stream state there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="serieslake-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run's files."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """The local file system path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    if "://" in uri:
        return None
    return os.path.abspath(uri)


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Creates the database if absent, placing its files in the shared folder."""
    if not spark.catalog.databaseExists(database):
        location = f"{shared_dir(spark)}/warehouse/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def store_table(
    df: DataFrame,
    name: str,
    comment: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Stores ``df`` as table ``database.name`` (overwriting) with a comment.

    Returns the stored table, so later steps read the written files instead of
    recomputing the lineage.  The comment is set after the write because an
    overwrite drops it.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    full = f"`{database}`.`{name}`"
    df.write.mode("overwrite").format("parquet").saveAsTable(full)
    escaped = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {full} IS '{escaped}'")
    return spark.table(full)


def replace_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Writes ``df`` to a folder of its own and lets ``database.name`` name that folder.

    ``df`` may read the table that it replaces, and others see either all old
    rows or all new ones.  Returns the rows as written.
    """
    spark, full = df.sparkSession, f"`{ensure_database(df.sparkSession, database)}`.`{name}`"
    path = scratch_path(spark, name)
    df.write.parquet(path)
    if spark.catalog.tableExists(full):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {full}")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Reads a stored table by name."""
    return spark.table(f"`{database}`.`{name}`")


def table_comment(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> str | None:
    """The comment stored with a table, or None."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").collect()
    for r in rows:
        if r[0] == "Comment":
            return r[1]
    return None


def append_table(df: DataFrame, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Appends ``df`` to table ``database.name``, creating it on first use."""
    spark = df.sparkSession
    ensure_database(spark, database)
    df.write.mode("append").format("parquet").saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def register_views(views: dict[str, DataFrame]) -> None:
    """Registers each DataFrame as a session temporary view under its key."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
