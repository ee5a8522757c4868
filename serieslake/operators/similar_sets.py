"""Sets of words that have much in common, and the groups that they form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.sources.tables import scratch_path


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share at least ``percent`` of all words in either: structs ``a, b``.

    ``sets`` has one row per distinct set: ``id``, ``words`` (an array without
    repeats) and any other columns.  Of two similar sets, the rarest words of one
    are among the rarest of the other, so only those are joined.  The smaller set
    needs fewer of them than the larger, which keeps common words out of the
    join: they are last in every set.
    """
    size = F.size("words")
    words = sets.select("id", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    ranked = words.join(counts, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias("ranked"))
    ranked = sets.join(ranked, "id")

    def rarest(needed, side: str) -> DataFrame:
        first = F.slice("ranked", 1, (size - F.ceil(needed) + 1).cast("int"))
        return ranked.select(F.struct(*sets.columns).alias(side), F.explode(first).alias("word"))

    smaller = rarest(2 * percent * size / (100 + percent), "a")
    larger = rarest(percent * size / 100, "b")
    in_order = F.struct(F.size("a.words"), "a.id") < F.struct(F.size("b.words"), "b.id")
    shared = F.size(F.array_intersect("a.words", "b.words"))
    similar = 100 * shared >= percent * (F.size("a.words") + F.size("b.words") - shared)
    return smaller.join(larger, "word").filter(in_order & similar).select("a", "b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that links ``a, b`` lead to from each linked id: ``id, group``.

    In each step an id takes the smallest group among its neighbours, and then
    the group which that one is in itself, so long chains shorten quickly.  Every
    step is written to the shared folder.
    """
    spark, folder = links.sparkSession, scratch_path(links.sparkSession, "linked-groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    ways = stored(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "ways")
    groups = ways.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("group"))
    step, open_ = 0, True
    while open_:
        groups = stored(groups.select("id", "group"), f"groups-{step}")
        near = ways.join(groups.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group").alias("near"))
        best = groups.join(near, "id").select("id", F.col("group").alias("before"), F.least("group", "near").alias("next"))
        of_next = groups.select(F.col("id").alias("next"), "group")
        groups = stored(best.join(of_next, "next").select("id", "group", "before"), f"moved-{step}")
        open_ = bool(groups.filter(F.col("group") != F.col("before")).take(1))
        step += 1
    return groups.select("id", "group")
