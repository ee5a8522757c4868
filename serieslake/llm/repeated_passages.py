"""Removing passages that repeat between documents, by De Bruijn compaction.

Every run of ``size`` words is an edge of a De Bruijn graph, from its first
words to its last ones.  Where an edge is always followed by the same next edge,
and that one always preceded by it, the path doesn't branch, and the two edges
occur in the same documents.  Each document cuts its repeated edges into such
paths; paths are then joined on their first and last edge to find the earliest
document and position that holds them.

Edges are counted without a row for each: documents are dealt into parts, a part
sends its distinct edge hashes packed by hash range, and gets their counts back.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.words import hash_words, windows

#: Text in a part, in bytes.
PART_BYTES = 8 << 20
KEYS = "range int, part int, keys binary, times binary"
COUNTS = "part int, round int, range int, counts binary"


class Part:
    """One part's words and edges, with the counts that are known so far."""

    def __init__(self, texts: pa.Table, size: int):
        self.words = hash_words(texts["text"].combine_chunks())
        self.size = size
        self.edges, self.bounds = windows(self.words, size)
        # edges that are followed by another one of the same text
        self.linked = np.ones(len(self.edges), bool)
        self.linked[self.bounds[1:][self.bounds[1:] > 0] - 1] = False

    def links(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Repeated edges that occur as often as the next one, and the hashes of both together."""
        at = np.flatnonzero(self.linked)
        at = at[(counts[at] > 1) & (counts[at] == counts[at + 1])]
        return at, self.edges[at] * np.uint64(0x9E3779B97F4A7C15) + self.edges[at + 1]

    def counted(self, keys: np.ndarray, answers: pa.Table, round_: int) -> np.ndarray:
        """The total count of each key, from the answers to ``packed`` keys."""
        rows = sorted((r, c) for i, r, c in zip(*(answers[n].to_pylist() for n in ("round", "range", "counts"))) if i == round_)
        totals = np.frombuffer(b"".join(counts for _, counts in rows), np.uint32)
        return totals[np.unique(keys, return_inverse=True)[1]]

    def paths(self, counts: np.ndarray, links: np.ndarray, link_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last edge of each repeated path that doesn't branch."""
        solid = np.zeros(len(counts), bool)
        solid[links] = link_counts == counts[links]
        repeated = counts > 1
        return np.flatnonzero(repeated & ~np.append(False, solid[:-1])), np.flatnonzero(repeated & ~solid)


def packed(keys: np.ndarray, part: int, bits: int, kind: type) -> pa.RecordBatch:
    """A part's distinct keys and how often it has them, a row for each of 2**bits ranges.

    ``kind`` says how many bytes of a key are sent.
    """
    unique, times = np.unique(keys, return_counts=True)
    ranges = (unique >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(unique), np.int32)
    rest = ((unique << np.uint64(bits)) >> np.uint64(64 - 8 * np.dtype(kind).itemsize)).astype(kind)
    cuts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])) if len(unique) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(unique))
    return pa.record_batch(
        [
            pa.array(ranges[cuts], pa.int32()),
            pa.array(np.full(len(cuts), part, np.int32)),
            pa.array([rest[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            pa.array([times[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        ],
        ["range", "part", "keys", "times"],
    )


def _totals(keys: DataFrame, round_: int, kind: type) -> DataFrame:
    """Counts each packed key over all parts, and sends every part its counts."""

    def count(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(k.as_buffer(), kind) for k in table["keys"]]
        times = np.frombuffer(b"".join(table["times"].to_pylist()), np.uint32)
        unique, at = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.minimum(np.bincount(at, times), 2**32 - 1).astype(np.uint32)[at]
        counts = np.split(totals, np.cumsum([len(k) for k in sent])[:-1])
        return pa.table(
            [table["part"], pa.array([round_] * len(sent), pa.int32()), table["range"], pa.array([c.tobytes() for c in counts], pa.binary())],
            ["part", "round", "range", "counts"],
        )

    return keys.groupBy("range").applyInArrow(count, COUNTS)


def repeated_spans(rows: DataFrame, size: int, bits: int) -> DataFrame:
    """Word spans of ``rows`` (``part, row, doc_id, text``) that a smaller ``doc_id`` has too.

    Returns ``part, row, start, length, source_id, source_start``.
    """
    parts = rows.groupBy("part")

    def edges(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([packed(Part(table, size).edges, key[0].as_py(), bits, np.uint32)])

    def links(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        part = Part(table, size)
        keys = part.links(part.counted(part.edges, answers, 0))[1]
        return pa.Table.from_batches([packed(keys, key[0].as_py(), bits, np.uint64)])

    def paths(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        part = Part(table, size)
        counts = part.counted(part.edges, answers, 0)
        at, keys = part.links(counts)
        first, last = part.paths(counts, at, part.counted(keys, answers, 1))
        text = np.searchsorted(part.bounds, first, "right") - 1
        return pa.table(
            {
                "part": pa.array(np.full(len(first), key[0].as_py(), np.int32)),
                "row": table["row"].combine_chunks().take(pa.array(text)),
                "doc_id": table["doc_id"].combine_chunks().take(pa.array(text)),
                "start": (first - part.bounds[text]).astype(np.int32),
                "edges": (last - first + 1).astype(np.int32),
                "head": part.edges[first].view(np.int64),
                "tail": part.edges[last].view(np.int64),
            }
        )

    edge_counts = _totals(parts.applyInArrow(edges, KEYS), 0, np.uint32)
    link_keys = parts.cogroup(edge_counts.groupBy("part")).applyInArrow(links, KEYS)
    counts = edge_counts.unionAll(_totals(link_keys, 1, np.uint64))
    found = parts.cogroup(counts.groupBy("part")).applyInArrow(
        paths, "part int, row bigint, doc_id bigint, start int, edges int, head bigint, tail bigint"
    )
    path = ["head", "tail", "edges"]
    sources = found.where("doc_id is not null").groupBy(*path).agg(
        F.min(F.struct("doc_id", "start")).alias("source"), F.max("doc_id").alias("last_id")
    )
    sources = sources.where("last_id > source.doc_id").select(*path, "source")
    return found.join(sources, path).where("doc_id > source.doc_id").select(
        "part", "row", "start", (F.col("edges") + size - 1).alias("length"),
        F.col("source.doc_id").alias("source_id"), F.col("source.start").alias("source_start"),
    )


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """Removes passages of ``size`` words or more that a document with a smaller id has too.

    Words stand between white space and are compared unchanged.  Passages are
    judged on the texts as given, not on what is left of them.  Returns per
    document ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the kept words,
    joined by one space).  Null and empty texts have no words; repeats within one
    document stay; a document with a null ``doc_id`` keeps all its words and
    takes none from others; other columns are not read.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = math.ceil(total / PART_BYTES) + 1
    row = F.xxhash64(docs["doc_id"], text)
    rows = docs.select(F.pmod(row, F.lit(parts)).cast("int").alias("part"), row.alias("row"), docs["doc_id"].cast("bigint").alias("doc_id"), text.alias("text"))
    spans = repeated_spans(rows, size, parts.bit_length())

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        repeated: dict[int, list[tuple[int, int]]] = {}
        for row, start, length in zip(*(spans[n].to_pylist() for n in ("row", "start", "length"))):
            repeated.setdefault(row, []).append((start, start + length))
        words, removed, texts = [], [], []
        for row, text in zip(table["row"].to_pylist(), table["text"]):
            own = text.as_buffer().to_pybytes().split()
            keep = np.ones(len(own), bool)
            for start, end in repeated.get(row, ()):
                keep[start:end] = False
            words.append(len(own))
            removed.append(int((~keep).sum()))
            texts.append(b" ".join([w for w, k in zip(own, keep) if k] if removed[-1] else own).decode())
        return pa.table({"doc_id": table["doc_id"], "n_words": words, "n_removed": removed, "text": pa.array(texts, pa.string())}).cast(RESULT)

    result = rows.groupBy("part").cogroup(spans.groupBy("part"))
    return result.applyInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


RESULT = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()})
