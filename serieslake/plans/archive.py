"""An archive of file versions that stores the same bytes once.

Contents are cut where the bytes themselves say so, by a hash of the last few
bytes.  An insertion therefore moves only the cuts near it, and the pieces of an
edited file are mostly those of the version before.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

# This module's functions travel to the executors, so that only the driver needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A piece ends where the hash of the last WINDOW bytes, a polynomial in BASE
#: modulo 2^32, is below LIMIT: every 256 bytes on average.
WINDOW, BASE, LIMIT = 32, 1_000_003, 1 << 24
#: Bytes hashed at a time.
BLOCK = 1 << 20


def piece_ends(content: bytes) -> list[int]:
    """Where each piece of ``content`` ends; empty content has none."""
    data, ends = np.frombuffer(content, np.uint8), []
    for start in range(0, len(data) - WINDOW + 1, BLOCK):
        block = data[start : start + BLOCK + WINDOW - 1].astype(np.uint32)
        hashes = np.zeros(len(block) - WINDOW + 1, np.uint32)
        for at in range(WINDOW):
            hashes = hashes * np.uint32(BASE) + block[at : at + len(hashes)]
        ends += (np.flatnonzero(hashes < LIMIT) + start + WINDOW).tolist()
    if len(data) and (not ends or ends[-1] < len(data)):
        ends.append(len(data))
    return ends


@F.pandas_udf(ArrayType(IntegerType()))
def _piece_ends(contents: pd.Series) -> pd.Series:
    return contents.map(piece_ends)


def archive_versions(files: DataFrame, path: str) -> DataFrame:
    """Archives every version (``file_id, path, landed_at, content``) at ``path``.

    Three tables are written: ``versions``, ``recipes`` (each version's pieces in
    order, by digest) and ``pieces`` (each distinct piece once, taken from the
    version that landed first with it).  Returns per version its ``size``,
    ``n_pieces``, and the number and bytes of pieces that no earlier version has.
    """
    spark = files.sparkSession
    piece = lambda end, at: F.struct(at.alias("piece"), F.coalesce(F.get("ends", at - 1), F.lit(0)).alias("start"), end.alias("end"))
    versions = files.select("file_id", "path", "landed_at", F.length("content").cast("bigint").alias("size"))
    versions.write.parquet(f"{path}/versions")
    cut = files.select("file_id", "landed_at", "content", _piece_ends("content").alias("ends"))
    cut = cut.select("file_id", "landed_at", "content", F.inline(F.transform("ends", piece)))
    size = F.col("end") - F.col("start")
    digest = F.sha2(F.substr("content", F.col("start") + 1, size), 256)
    cut.select("file_id", "landed_at", "piece", "start", size.alias("size"), digest.alias("digest")).write.parquet(f"{path}/recipes")

    recipes = spark.read.parquet(f"{path}/recipes")
    first = recipes.groupBy("digest").agg(F.min(F.struct("landed_at", "file_id", "start", "size")).alias("first"))
    new = first.groupBy("first.file_id").agg(
        F.collect_list(F.struct("digest", "first.start", "first.size")).alias("new"), F.sum("first.size").alias("new_bytes")
    )
    new.write.parquet(f"{path}/new")
    new = spark.read.parquet(f"{path}/new")
    taken = files.select("file_id", "content").join(new, "file_id").select("content", F.inline("new"))
    taken.select("digest", F.substr("content", F.col("start") + 1, F.col("size")).alias("bytes")).write.parquet(f"{path}/pieces")

    counts = recipes.groupBy("file_id").agg(F.count("*").alias("n_pieces"))
    none = lambda column: F.coalesce(column, F.lit(0)).cast("bigint")
    return spark.read.parquet(f"{path}/versions").join(counts, "file_id", "left").join(new, "file_id", "left").select(
        "file_id", "path", "landed_at", "size",
        none(F.col("n_pieces")).alias("n_pieces"),
        none(F.size(F.coalesce("new", F.array()))).alias("new_pieces"),
        none(F.col("new_bytes")).alias("new_bytes"),
    )


def restore_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every archived version put together again: ``file_id, path, landed_at, content``."""
    versions, recipes, pieces = (spark.read.parquet(f"{path}/{name}") for name in ("versions", "recipes", "pieces"))
    parts = F.array_sort(F.collect_list(F.struct("piece", F.hex("bytes").alias("hex"))))
    contents = recipes.select("file_id", "piece", "digest").join(pieces, "digest").groupBy("file_id").agg(
        F.unhex(F.array_join(parts["hex"], "")).alias("content")
    )
    content = F.coalesce("content", F.lit(b""))
    return versions.join(contents, "file_id", "left").select("file_id", "path", "landed_at", content.alias("content"))


def damaged_versions(files: DataFrame, path: str) -> DataFrame:
    """Ids of the versions that the archive at ``path`` lacks or gives back with other bytes."""
    restored = restore_versions(files.sparkSession, path).select("file_id", F.col("content").alias("restored"))
    return files.join(restored, "file_id", "left").filter(~F.col("content").eqNullSafe(F.col("restored"))).select("file_id")
