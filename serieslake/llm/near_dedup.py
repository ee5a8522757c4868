"""Near-duplicate documents by min-max hashing.

Under each random permutation of its word runs a document keeps both the
smallest and the largest value, so one evaluation gives two rows of the
signature.  Documents that agree in a band of the signature are candidates, and
a link counts only if the full sets of word runs are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.rows import by_row, drop_rows_and_repeats, row_id
from serieslake.llm.words import Words, hash_words, mix, slices, windows
from serieslake.sources.tables import scratch_path

#: 256 permutations give 512 signature rows in 64 bands; of pairs with a
#: similarity of 0.8, eight in a million share no band.
PERMUTATIONS = 256
BAND_ROWS = 8
_ODD = np.random.default_rng(8).integers(0, 2**63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)

#: Documents of a cluster that one task compares with others of it.
BLOCK = 256


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct runs of ``size`` words of each text; a shorter text is one run."""
    runs, bounds = windows(words, size)
    out = []
    for text, (a, b) in enumerate(zip(bounds, bounds[1:])):
        own = runs[a:b]
        if a == b and words.bounds[text] < words.bounds[text + 1]:
            own = words.hashes[words.bounds[text] : words.bounds[text + 1]]
            own = mix((own * _ODD[: len(own)]).sum(keepdims=True) + np.uint64(size))  # the order of the words counts
        out.append(np.unique(own))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The band keys of each set (none may be empty)."""
    values, first = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    rows = np.empty((2 * PERMUTATIONS, len(sets)), np.uint64)
    for i, odd in enumerate(_ODD):
        permuted = values * odd
        rows[i] = np.minimum.reduceat(permuted, first)
        rows[PERMUTATIONS + i] = np.maximum.reduceat(permuted, first)
    keys = np.arange(len(rows) // BAND_ROWS, dtype=np.uint64)[:, None] + np.zeros(len(sets), np.uint64)
    for i in range(BAND_ROWS):
        keys = mix(keys ^ rows[i::BAND_ROWS])
    return keys.T.view(np.int64)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            sets = shingle_sets(hash_words(batch.column("text"), lower=True), size)
            full = [i for i, own in enumerate(sets) if len(own)]
            bands: list = [None] * len(sets)
            if full:
                for i, keys in zip(full, signatures([sets[i] for i in full])):
                    bands[i] = keys
            # two independent sums tell sets apart
            digests = [mix(own).sum(dtype=np.uint64).tobytes() + mix(own ^ _ODD[0]).sum(dtype=np.uint64).tobytes() for own in sets]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(hash_words(batch.column("text"), lower=True), size)
            yield pa.record_batch([batch.column("doc_id"), pa.array([own.tobytes() for own in sets], pa.binary())], ["doc_id", "shingles"])

    return run


def _similar(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                if len(a) > len(b):
                    a, b = b, a
                shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                keep.append(100 * shared >= least * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _compare(least: int):
    """Links between a block of documents and others of the same cluster."""

    def run(members: pa.Table, others: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members["shingles"]]
        sizes = np.array([len(own) for own in sets], np.int64)
        ids, groups = members["id"].to_numpy(), members["component"].to_numpy()
        values, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values)
        values, owner = values[order], owner[order]
        left, right = [], []
        for id_, group, shingles in zip(others["id"].to_pylist(), others["component"].to_pylist(), others["shingles"]):
            own = np.frombuffer(shingles.as_buffer(), np.uint64)
            first, last = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            counts = last - first
            at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            shared = np.bincount(owner[at], minlength=len(sets))
            found = ids[(100 * shared >= least * (sizes + len(own) - shared)) & (groups != group)]
            left += [id_] * len(found)
            right += found.tolist()
        return pa.table([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return run


def _stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id that each linked id can reach: ``id, component``, from pairs ``a, b``.

    Every round takes the smallest label among the neighbours and then that
    label's own label, so that long chains shorten quickly.
    """
    ways = links.select("a", "b").unionAll(links.select("b", "a")).distinct()
    labels = _stored(ways.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")), folder, "labels-0")
    for step in range(1, 1000):
        near = ways.join(labels, ways["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        nearest = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        moved = nearest.join(jump, "next").select("id", F.col("far").alias("component"), (F.col("far") < F.col("old")).alias("changed"))
        moved = _stored(moved, folder, f"labels-{step}")
        labels = moved.select("id", "component")
        if not moved.where("changed").limit(1).count():
            return labels
    raise RuntimeError("the components did not settle")


def near_duplicates(docs: DataFrame, similarity: int = 80, size: int = 5) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of at least ``similarity`` percent.

    A document's set holds its distinct runs of ``size`` neighbouring words, split
    at white space and with A-Z taken as a-z; a shorter text is a set of one.
    Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links lead to, itself included) and ``kept``.  Null
    and empty texts are linked with nothing.  A null ``doc_id`` is in no group
    and kept; rows that repeat a ``doc_id`` share its group; other columns are
    not read.

    Equal sets count once.  A document is first compared with the most central
    one that shares a band with it.  Clusters of documents that bands connect
    are then compared in blocks, leaving out pairs within their largest group,
    so that no link between groups is lost and candidate pairs are not listed.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "near-duplicates")
    texts = docs.select(docs["doc_id"].cast("bigint"), docs["text"])
    signed = _stored(texts.mapInArrow(_sign(size), "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"), folder, "signed")
    classes = signed.where("doc_id is not null and n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min(F.struct("doc_id", "bands")).alias("first")
    )
    classes = _stored(classes, folder, "classes")
    banded = classes.select(F.col("first.doc_id").alias("id"), "n_shingles", F.explode("first.bands").alias("band"))
    # tables are written before a join on them, so that Spark can split a band or set with very many rows
    shared = _stored(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band"), folder, "shared")
    members = _stored(banded.join(shared, "band"), folder, "members")
    central = members.groupBy("id").agg(F.count("*").alias("degree"))
    members = _stored(members.join(central, "id"), folder, "ranked")
    sets = texts.join(central.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = _stored(sets.mapInArrow(_sets(size), "doc_id bigint, shingles binary"), folder, "sets")

    centers = members.groupBy("band").agg(
        F.max(F.struct("degree", F.col("id").alias("center"))).alias("central"), F.min("id").alias("least")
    )
    centers = _stored(centers, folder, "centers")
    near = members.join(centers, "band")
    pairs = near.groupBy("id").agg(F.max("central")["center"].alias("center")).where("id != center")
    links = _links(pairs, sets, similarity, folder)

    groups = components(links, f"{folder}/groups")
    clusters = components(near.select(F.col("id").alias("a"), F.col("least").alias("b")), f"{folder}/clusters")
    placed = clusters.withColumnRenamed("component", "cluster").join(groups, "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("outside")
    )
    split = _stored(split.where("outside > 0"), folder, "split")
    placed = placed.join(split, "cluster").join(sets.withColumnRenamed("doc_id", "id"), "id")
    blocks, rounds = F.ceil(F.col("n") / BLOCK), F.ceil(F.col("outside") / BLOCK)
    own, every = lambda count: F.pmod(F.xxhash64("id"), count), lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))
    columns, keys = ["id", "component", "shingles", "cluster"], ["cluster", "block", "round"]
    block = placed.select(*columns, own(blocks).alias("block"), every(rounds).alias("round")).groupBy(*keys)
    outside = placed.where("component != largest").select(*columns, every(blocks).alias("block"), own(rounds).alias("round"))
    outside = outside.toDF(*outside.columns)  # columns of its own, apart from those of ``block``
    links = links.unionAll(_stored(block.cogroup(outside.groupBy(*keys)).applyInArrow(_compare(similarity), "a bigint, b bigint"), folder, "links-rest"))

    groups = components(links, f"{folder}/all").select(F.col("id").alias("first_id"), "component")
    reached = classes.select("digest", "n_shingles", F.col("first.doc_id").alias("first_id")).join(groups, "first_id", "left")
    reached = _stored(reached, folder, "reached")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return signed.join(reached, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _links(pairs: DataFrame, sets: DataFrame, similarity: int, folder: str) -> DataFrame:
    """Those of the pairs ``id, center`` whose full sets are similar, as ``a, b``."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.select(F.col("id").alias("a"), F.col("center").alias("b")).join(left, "a").join(right, "b")
    return _stored(both.select("a", "b", "left", "right").mapInArrow(_similar(similarity), "a bigint, b bigint"), folder, "links")


def drop_near_duplicates(docs: DataFrame, similarity: int = 80, size: int = 5) -> DataFrame:
    """Keeps the document with the smallest ``doc_id`` of each group, with all its columns.

    Rows are grouped one by one, also those with a null ``doc_id``, which sorts
    before all others, or with one that another text has too.  Of rows with the same ``doc_id`` and
    text any one stays.
    """
    folder = scratch_path(docs.sparkSession, "near-copies")
    linked = near_duplicates(by_row(docs), similarity, size).where(~F.col("kept")).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    linked = _stored(linked, folder, "linked")
    linked = _stored(linked.unionAll(linked.select("group", "group")).distinct(), folder, "groups")
    ids = docs.select(row_id(docs).alias("row"), docs["doc_id"].cast("bigint").alias("doc_id"))
    first = linked.join(ids, "row").groupBy("group").agg(F.min(F.struct("doc_id", "row"))["row"].alias("row"))
    dropped = linked.select("row").join(_stored(first, folder, "first"), "row", "left_anti")
    return drop_rows_and_repeats(docs, dropped, folder)
