"""Labels that mean the same in different surveys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.operators.similar_sets import linked_groups, similar_sets
from serieslake.sources.tables import scratch_path


def _one_survey(a: str, b: str) -> Column:
    """Whether two sets of words, each with its first and last survey, occur in one and the same survey only."""
    return (F.col(f"{a}.first") == F.col(f"{b}.last")) & (F.col(f"{a}.last") == F.col(f"{b}.first"))


def _label_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join the same sets as all similar pairs of different surveys do.

    A word that only one survey uses is never shared with another survey, so only the
    number of such words matters.  Sets that are alike in this are similar to the same
    sets: such classes are compared, not their members.  Where two classes are similar,
    each member is linked to two sets of the other, those of its first and its last
    survey.  Whatever is linked by way of all pairs is linked by way of these.
    """
    words = sets.select("id", "first", "last", F.explode("words").alias("word"))
    common = words.groupBy("word").agg(F.min("first").alias("first"), F.max("last").alias("last")).filter("first != last")
    shared = words.join(common.select("word"), "word").groupBy("id").agg(F.array_sort(F.collect_list("word")).alias("shared"))
    members = sets.join(shared, "id").select(F.struct("first", "last", "id").alias("set"), "shared", (F.size("words") - F.size("shared")).alias("own"))

    name = F.concat_ws(" ", "own", F.array_join("shared", " "))
    # A space keeps the words that stand for a survey's own apart from all words of labels.
    own = F.transform(F.sequence(F.lit(0), "own"), lambda i: F.concat_ws(" ", name, i))
    classes = members.groupBy("shared", "own").agg(F.array(F.min("set"), F.max("set")).alias("ends")).select(
        name.alias("id"), F.concat("shared", F.slice(own, 1, F.col("own"))).alias("words"), "shared", "own", "ends"
    )
    pairs = similar_sets(classes.select("id", "words", "ends"), percent)
    alike = 100 * F.size("shared") >= percent * (F.size("shared") + 2 * F.col("own"))
    ends = (
        pairs.select(F.col("a.id").alias("class"), "b.ends")
        .unionAll(pairs.select(F.col("b.id").alias("class"), "a.ends"))
        .unionAll(classes.filter(alike).select(F.col("id").alias("class"), "ends"))
    )
    linked = members.select(name.alias("class"), "set").join(ends, "class").select("set", F.explode("ends").alias("end"))
    return linked.filter(~_one_survey("set", "end")).select(F.col("set.id").alias("a"), F.col("end.id").alias("b"))


def label_crosswalk(labels: DataFrame, percent: int = 50) -> DataFrame:
    """Groups the ``label`` of every row (``survey, code, label``) by its words.

    Labels with the same words belong together, and so do labels of different
    surveys that share at least ``percent`` of the words in either; order, case and
    punctuation don't matter.  Adds ``group_label`` (the group's least label) and
    ``n_surveys``.  A label without words is a group of its own.
    """
    found = F.regexp_extract_all("label", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    words = F.array_sort(F.array_distinct(F.transform(found, F.lower)))
    folder = scratch_path(labels.sparkSession, "crosswalk")
    labels.withColumn("words", words).withColumn("id", F.when(F.size("words") > 0, F.array_join("words", " "))).write.parquet(folder)
    rows = labels.sparkSession.read.parquet(folder)

    sets = rows.filter("id IS NOT NULL").groupBy("id", "words").agg(F.min("survey").alias("first"), F.max("survey").alias("last"))
    grouped = rows.join(linked_groups(_label_links(sets, percent)), "id", "left").withColumn("group", F.coalesce("group", "id"))
    groups = grouped.filter("group IS NOT NULL").groupBy("group").agg(
        F.min("label").alias("group_label"), F.count_distinct("survey").alias("n_surveys")
    )
    return grouped.join(groups, "group", "left").select(
        *labels.columns, F.coalesce("group_label", "label").alias("group_label"), F.coalesce("n_surveys", F.lit(1)).alias("n_surveys")
    )
