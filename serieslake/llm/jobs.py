"""One job per corpus operation, reading a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm import chat, decontamination, exact_dedup, main_text, near_dedup, packing, quality, repeated_passages, url_filter, warc
from serieslake.sources.tables import read_source, scratch_path

#: Sections of sites that a crawl takes or leaves.
SITE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token pieces of 4,096-token training sequences."""
    return packing.pack(read_source(spark, source_dir, "documents"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of texts that are equal but for white space."""
    return exact_dedup.group_texts(read_source(spark, source_dir, "documents"))


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages of ten words in each document."""
    found = decontamination.find_items(
        read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host, path, fitting site rule and verdict."""
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    return url_filter.judge(read_source(spark, source_dir, "pages"), rules)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the records read back from them."""
    folder = scratch_path(spark, "warc")
    warc.archive_pages(read_source(spark, source_dir, "pages"), f"{folder}/archives").write.parquet(f"{folder}/files")
    records = warc.read_archives(spark, spark.read.parquet(f"{folder}/files"))
    return records.select(
        warc.page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"),
    )


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    texts = main_text.extract(read_source(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def rendered_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged conversation that isn't the beginning of a longer one, as marked-up text."""
    return chat.render(read_source(spark, source_dir, "conversations"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score; a third of the documents is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_source(spark, source_dir, "documents")
    model = quality.train(docs, read_source(spark, source_dir, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near-duplicates by their pairs of neighbouring words."""
    return near_dedup.near_duplicates(read_source(spark, source_dir, "documents"), size=2)


def unrepeated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    left = repeated_passages.remove_repeats(read_source(spark, source_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
