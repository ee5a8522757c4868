"""From raw documents to packed training sequences.

``run`` applies the stages in order; each stage's result is written to the
shared folder and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.llm import decontamination, exact_dedup, near_dedup, packing, quality
from serieslake.sources.tables import read_source, scratch_path


def reject_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents that the classifier, trained on the labelled ones, finds good."""
    return quality.drop_poor(docs, read_source(spark, source_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one of each group of texts that are equal but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes benchmark passages out, and documents that are mostly such passages."""
    return decontamination.remove_items(docs, read_source(spark, source_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", reject_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed token pieces of all documents that the stages keep."""
    docs, folder = read_source(spark, source_dir, "documents"), scratch_path(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
