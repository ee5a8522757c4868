"""Names for single rows of a documents table.

A ``doc_id`` may be null or repeated with another text, so decisions about
rows are brought back by an id made of both.  Of a billion different rows, two
share such an id with a chance of about 3%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_id(docs: DataFrame) -> Column:
    """A 64-bit id that rows share if both their ``doc_id`` and their text are the same."""
    return F.xxhash64(docs["doc_id"].cast("bigint"), docs["text"])


def by_row(docs: DataFrame) -> DataFrame:
    """The texts with their row's id as ``doc_id``, for operators that report by ``doc_id``."""
    return docs.select(row_id(docs).alias("doc_id"), docs["text"])


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row's id isn't in ``dropped`` (one column), with all their columns."""
    dropped = dropped.toDF("_dropped_row")
    return docs.join(dropped, row_id(docs) == dropped["_dropped_row"], "left_anti")


def drop_rows_and_repeats(docs: DataFrame, dropped: DataFrame, folder: str) -> DataFrame:
    """Like ``drop_rows``, and of rows with the same ``doc_id`` and text only one is left.

    ``folder`` takes the ids of both kinds, so that few of them are joined without moving the documents.
    """
    spark = docs.sparkSession
    dropped.toDF("row").write.parquet(f"{folder}/dropped")
    dropped = spark.read.parquet(f"{folder}/dropped")
    repeated = docs.select(row_id(docs).alias("row")).groupBy("row").agg(F.count("*").alias("n")).where("n > 1").select("row")
    repeated.join(dropped, "row", "left_anti").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    named = repeated.toDF("_repeated_row")
    once = docs.join(named, row_id(docs) == named["_repeated_row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return drop_rows(docs, dropped.unionAll(repeated)).unionAll(once)
