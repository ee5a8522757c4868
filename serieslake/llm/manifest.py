"""A Merkle tree over a corpus: one digest that proves any document of it.

Documents are leaves in order of their id, a tree for each source; the roots of
the sources are the leaves of one more tree.  A level is made by spreading the
children of each node into columns, one for each slot, and hashing the columns
together.  Leaving a child's own column out gives its siblings, which prove it.

Leaves are numbered by a range sort, so that no task holds a whole source, and
each level is written before the next: later levels are ever smaller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.sources.tables import scratch_path

#: Nodes below one parent.
FANOUT = 3
#: Digests before and after a node in its run, from the leaf upwards.
PATH = "array<struct<before: string, after: string>>"


def _field(value: Column) -> Column:
    """A value with its length in bytes, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """The digest of one row: no two different rows have the same input to it."""
    return F.sha2(F.concat(*map(_field, values)), 256)


def document_leaf(docs: DataFrame, text: Column | None = None) -> Column:
    """The leaf of a document, or of the same document with another text."""
    fields = [docs[c].cast("bigint") if c in ("doc_id", "n_chars") else docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    return leaf_digest(*fields, docs["text"] if text is None else text)


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Rows with their place ``at`` (from 0) in their ``tree``, and how many it has as ``n``.

    Rows are sorted by ranges of ``tree`` and ``order`` and written to
    ``folder``; only the number of rows that each range has of a tree is summed up.
    """
    spark = rows.sparkSession
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    stored = spark.read.parquet(f"{folder}/sorted").withColumn("_range", F.shiftright("_row", 33))
    ranges = stored.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges.select(
        "tree",
        "_range",
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(tree).alias("n"),
    ).write.parquet(f"{folder}/ranges")
    return stored.join(spark.read.parquet(f"{folder}/ranges"), ["tree", "_range"]).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("at"), "n"
    )


def _runs(nodes: DataFrame) -> DataFrame:
    """The parents of a level's nodes: one column for the child in each slot, and their digest."""
    slot = F.col("at") % FANOUT
    child = F.struct(*[c for c in ("digest", "row") if c in nodes.columns])
    slots = [f"child{i}" for i in range(FANOUT)]
    parent = (F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"))
    runs = nodes.where("n > 1").groupBy("tree", *parent).agg(
        *[F.first(F.when(slot == i, child), ignorenulls=True).alias(name) for i, name in enumerate(slots)]
    )
    return runs.withColumn("digest", F.sha2(F.concat_ws("", *[f"{name}.digest" for name in slots]), 256))


def _children(runs: DataFrame) -> DataFrame:
    """The children of parents whose ``path`` is known, each with its siblings before that path."""
    slots = [F.col(f"child{i}") for i in range(FANOUT)]
    found = []
    for i, child in enumerate(slots):
        before, after = (F.concat_ws("", *[s["digest"] for s in side]) for side in (slots[:i], slots[i + 1 :]))
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        found.append(F.when(child.isNotNull(), F.struct(F.lit(i).alias("slot"), child.alias("node"), F.concat(step, "path").alias("path"))))
    return runs.select("tree", "at", "top", "root", F.explode(F.array_compact(F.array(*found))).alias("c")).select(
        "tree", (F.col("at") * FANOUT + F.col("c.slot")).alias("at"), "top", "root", "c.node.*", "c.path"
    )


def grow(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Every level of the trees above numbered ``leaves``, and each tree's ``top`` with its ``height``."""
    spark = leaves.sparkSession
    levels, most = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        _runs(levels[-1]).write.parquet(f"{folder}/level{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/level{len(levels)}"))
        most = -(-most // FANOUT)
    tops = [level.where("n = 1").select("tree", F.col("digest").alias("top"), F.lit(i).alias("height")) for i, level in enumerate(levels)]
    return levels, reduce(DataFrame.unionAll, tops)


def prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf's ``row``, ``digest``, ``top``, ``root`` and ``path``.

    ``tops`` has the ``top`` of each tree with its ``height``, ``root`` and own ``path``.
    """
    known = None
    for height in range(len(levels) - 1, -1, -1):
        here = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("bigint").alias("at"), "top", "root", "path")
        above = here if known is None else here.unionByName(known.select(here.columns))
        if height:
            known = _children(levels[height].drop("n", "digest").join(above, ["tree", "at"]))
    lone = levels[0].where("n = 1").join(here.drop("at"), "tree").select("row", "digest", "top", "root", "path")
    return lone if known is None else lone.unionByName(known.select(lone.columns))


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document's leaf and the digests that prove it.

    ``docs`` has ``doc_id, source, lang, n_chars, text``.  Returns ``doc_id``,
    the columns in ``keep``, ``leaf``, ``subroot`` (of its source), ``root`` (of the
    corpus) and ``path``: in every run from the leaf to the root, the digests
    before and after the own one.  Documents without a source are a source of
    their own, and the first one; null ids come first; rows with the same id are
    in order of their leaf.  Null and empty values differ in the leaf.  An empty
    table gives no rows; columns that aren't in ``keep`` are not read.
    """
    folder = scratch_path(docs.sparkSession, "manifest")
    # sorts like the source itself, null first
    source = F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit(""))
    row = F.struct(docs["doc_id"].cast("bigint").alias("doc_id"), *[docs[c] for c in keep])
    leaves = docs.select(source.alias("tree"), row.alias("row"), document_leaf(docs).alias("digest"))
    levels, subroots = grow(numbered(leaves, ["row.doc_id", "digest"], f"{folder}/documents"), f"{folder}/documents")
    sources = subroots.select(F.lit("").alias("tree"), F.struct("tree", "height").alias("row"), F.col("top").alias("digest"))
    upper, root = grow(numbered(sources, ["row.tree"], f"{folder}/sources"), f"{folder}/sources")
    whole = root.withColumns({"root": F.col("top"), "path": F.array().cast(PATH)})
    tops = prove(upper, whole).select("row.*", F.col("digest").alias("top"), "root", "path")
    return prove(levels, tops).select("row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests of its path lead to."""
    return F.aggregate(path, leaf, lambda own, run: F.sha2(F.concat(run["before"], own, run["after"]), 256))


def siblings(path: Column) -> Column:
    """The path's digests as one text, from the leaf's run to the root's."""
    return F.concat_ws("", F.transform(path, lambda run: F.concat(run["before"], run["after"])))
