"""Exact deduplication of texts in two passes over their digests.

The first pass marks each digest's positions in a Bloom filter that remembers
which positions were met at least twice.  The second pass tests every digest:
those that occur once nearly always fail the test and pass straight through,
and only the possibly repeated ones are shuffled and grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.rows import drop_rows_and_repeats, row_id
from serieslake.sources.tables import scratch_path

#: Filter positions per row, and the most positions of all (a filter of 32 MB).
#: Beyond that, more unique rows are shuffled and grouped too; results are the same.
BITS_PER_ROW = 16
MOST_BITS = 1 << 28
#: Positions that one task merges.
SEGMENT = 1 << 20


def _positions(digests: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filter positions of each 64-bit digest."""
    digests = digests.view(np.uint64)
    return (digests & np.uint64(bits - 1)).astype(np.int64), (digests >> np.uint64(64 - (bits - 1).bit_length())).astype(np.int64)


def repeated_positions(digests: DataFrame, rows: int) -> np.ndarray:
    """The filter of the positions that two or more rows of ``digests`` (one bigint column) share."""
    bits = min(MOST_BITS, max(SEGMENT, 1 << (rows * BITS_PER_ROW).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = _positions(batch.column(0).to_numpy(zero_copy_only=False), bits)
            at = np.sort(np.concatenate([first, second[second != first]]))
            cuts = np.flatnonzero(np.r_[True, at[1:] // SEGMENT != at[:-1] // SEGMENT]) if len(at) else at
            parts = np.split((at % SEGMENT).astype(np.uint32), cuts[1:])
            yield pa.record_batch(
                [pa.array((at[cuts] // SEGMENT).astype(np.int32)), pa.array([p.tobytes() for p in parts[: len(cuts)]], pa.binary())],
                ["segment", "positions"],
            )

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(SEGMENT, np.uint8)
        for batch in batches:
            positions = np.frombuffer(b"".join(batch.column("positions").to_pylist()), np.uint32)
            met = np.minimum(met + np.bincount(positions, minlength=SEGMENT), 2).astype(np.uint8)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(met > 1).tobytes()])], ["segment", "bits"])

    marked = digests.mapInArrow(mark, "segment int, positions binary")
    merged = marked.groupBy("segment").applyInArrow(merge, "segment int, bits binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        out[row.segment * SEGMENT // 8 :][: SEGMENT // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def group_texts(docs: DataFrame) -> DataFrame:
    """Finds the texts that are equal but for white space, and which row of each stays.

    White space is the space and the ASCII characters 9 to 13.  Of equal texts
    the row with the most characters in the original text stays, then the one
    with the smallest ``doc_id``.  Returns per row ``doc_id``, ``keep_id`` (the
    row that stays), ``group_size``, ``kept`` and ``text_sha256``.  A null text
    counts as empty, and empty texts are equal; a null ``doc_id`` sorts before
    all others; rows that repeat a ``doc_id`` and its text share one decision.
    Other columns are not read.
    """
    return _grouped(docs).drop("row")


def _grouped(docs: DataFrame) -> DataFrame:
    """The result of ``group_texts`` with each row's id as ``row``."""
    spark = docs.sparkSession
    text = F.coalesce(docs["text"], F.lit(""))
    path = scratch_path(spark, "digests")
    docs.select(
        row_id(docs).alias("row"),
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.char_length(text).alias("size"),
        F.sha2(F.regexp_replace(text, r"[ \x09-\x0D]+", ""), 256).alias("text_sha256"),
    ).withColumn("digest", F.xxhash64("text_sha256")).write.parquet(path)
    digests = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(repeated_positions(digests.select("digest"), digests.count()))

    @F.pandas_udf("boolean")
    def met_twice(digest: pd.Series) -> pd.Series:
        bits = shared.value
        found = [bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 for at in _positions(digest.to_numpy(), len(bits) * 8)]
        return pd.Series(found[0] & found[1] == 1)

    tested = digests.withColumn("repeated", met_twice("digest"))
    alone = tested.where(~F.col("repeated")).select(
        "row", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    several = tested.where("repeated")
    # written first, so that the join below can split a text with very many copies
    several.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("size")).alias("size"), "doc_id", "row")).alias("first"), F.count("*").alias("group_size")
    ).write.parquet(f"{path}-groups")
    groups = spark.read.parquet(f"{path}-groups")
    return alone.unionAll(
        several.join(groups, "text_sha256").select(
            "row", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keeps exactly one row of each group of equal texts (see ``group_texts``), with all its columns.

    Of rows with the same ``doc_id`` and text any one stays.
    """
    dropped = _grouped(docs).where(~F.col("kept")).select("row")
    return drop_rows_and_repeats(docs, dropped, scratch_path(docs.sparkSession, "exact-copies"))
