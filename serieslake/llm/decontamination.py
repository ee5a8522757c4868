"""Benchmark decontamination: test items found in training documents.

A suffix automaton of the test items reads each document's words once and
knows, at every word, the longest run of words up to it that some item holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from serieslake.llm.rows import by_row, row_id
from serieslake.llm.words import ALPHANUMERIC, hash_words, slices
from serieslake.sources.tables import scratch_path

#: Items are read in blocks of about this many words, so that an automaton stays small.
BLOCK_WORDS = 50_000


class SuffixAutomaton:
    """All runs of words of all items, each state with the items' windows that end in it.

    A window is ``size`` consecutive words of an item, or a shorter item as a whole.
    """

    def __init__(self, items: list[tuple[str, list[int]]], size: int):
        self.size = size
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            for at in range(max(1, len(words) - size + 1) if words else 0):
                window, state = words[at : at + size], 0
                for word in window:
                    state = self.next[state][word]
                self.windows.setdefault(state, {}).setdefault(len(window), set()).add(name)
        self.shortest = min((n for by_length in self.windows.values() for n in by_length), default=size)

    def _add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the strings of ``state`` followed by ``word``, and no longer ones."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._add(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def read(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Yields (last word's index, window length, items) for each window that occurs."""
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= self.size:
                state = self.link[state]
                matched = self.length[state]
            shorter = state
            while shorter > 0:
                for length, items in self.windows.get(shorter, {}).items():
                    if length <= matched:
                        yield at, length, items
                shorter = self.link[shorter]


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size; null texts hold no words."""
    items = items.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null and text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / (6 * BLOCK_WORDS)))
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield [(row.item, row.text) for row in part.collect()]


def find_items(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Finds every item window of ``size`` words in every document.

    Returns per ``doc_id``: ``n_words``, ``hit`` (indexes of the words that an
    occurring window covers) and ``items`` (ids as text, sorted).  Letters A-Z
    count as a-z.  Null or empty texts have no words; rows that repeat a
    ``doc_id`` are taken together; with no items nothing is hit; other columns are not read.
    """
    scanned = None
    texts = docs.select(docs["doc_id"].cast("bigint"), docs["text"])
    for block in _blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(block)
        found = texts.mapInArrow(_scanner(sent, size), "doc_id bigint, n_words bigint, hit array<int>, items array<string>")
        scanned = found if scanned is None else scanned.unionAll(found)
    merged = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_list(column))))
    return scanned.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), merged("hit").alias("hit"), merged("items").alias("items")
    )


def _scanner(sent, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in sent.value]
        of_items = hash_words(pa.array([text for _, text in sent.value], pa.string()), ALPHANUMERIC, lower=True)
        known, symbols = np.unique(of_items.hashes, return_inverse=True)
        cuts = of_items.bounds
        automaton = SuffixAutomaton([(n, symbols[a:b].tolist()) for n, a, b in zip(names, cuts, cuts[1:])], size)
        for batch in slices(batches):
            words = hash_words(batch.column("text"), ALPHANUMERIC, lower=True)
            texts = len(words.bounds) - 1
            hits: list[set[int]] = [set() for _ in range(texts)]
            items: list[set[str]] = [set() for _ in range(texts)]
            if len(known) and len(words.hashes):
                at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                text = np.repeat(np.arange(texts), np.diff(words.bounds))
                # runs of words that items hold, within one text; shorter ones can't hold a window
                run_of = np.cumsum(np.r_[True, text[1:] != text[:-1]] | (known[at] != words.hashes))
                inside = np.flatnonzero(known[at] == words.hashes)
                heads = np.flatnonzero(np.r_[True, run_of[inside][1:] != run_of[inside][:-1] , True]) if len(inside) else [0]
                for a, b in zip(heads, heads[1:]):
                    if b - a >= automaton.shortest:
                        first = inside[a]
                        doc = text[first]
                        for last, length, found in automaton.read(at[first : first + b - a].tolist()):
                            end = int(first - words.bounds[doc]) + last + 1
                            hits[doc].update(range(end - length, end))
                            items[doc] |= found
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.bounds), pa.int64()),
                    pa.array([list(x) for x in hits], pa.list_(pa.int32())),
                    pa.array([list(x) for x in items], pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "hit", "items"],
            )

    return run


def remove_items(docs: DataFrame, items: DataFrame, size: int = 10, coverage: float = 0.5) -> DataFrame:
    """Cuts benchmark passages out of documents and drops those that mostly consist of them.

    A document of whose words more than the share ``coverage`` is hit goes;
    of others, the hit words go and the text around them stays as it is.
    Documents without a hit come back unchanged, with all their columns.  Each
    row is judged by its own text, also if its ``doc_id`` is null or repeated.
    """
    found = find_items(by_row(docs), items, size).where(F.size("hit") > 0).select(F.col("doc_id").alias("_hit_row"), "n_words", "hit")
    # written first: few documents are hit, so Spark can send them to the others
    folder = scratch_path(docs.sparkSession, "benchmark-hits")
    found.select("_hit_row", F.struct("n_words", "hit").alias("_hit")).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    joined = docs.join(found, row_id(docs) == found["_hit_row"], "left")
    hit = found["_hit"]
    kept = joined.where(hit.isNull() | (F.size(hit["hit"]) <= coverage * hit["n_words"]))
    text = F.when(hit.isNull(), docs["text"]).otherwise(_without(docs["text"], hit["hit"]))
    return kept.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, hits: pd.Series) -> pd.Series:
    out = []
    for text, hit in zip(texts, hits):
        if text is None or hit is None or not len(hit):
            out.append(text)
            continue
        words = hash_words(pa.array([text]), ALPHANUMERIC, lower=True)
        hit = np.sort(np.asarray(hit))
        ends = np.flatnonzero(np.r_[np.diff(hit) > 1, True])
        heads = np.r_[0, ends[:-1] + 1]
        raw, at, parts = text.encode(), 0, []
        for a, b in zip(hit[heads], hit[ends]):
            parts.append(raw[at : words.starts[a]])
            at = int(words.ends[b])
        out.append(b"".join([*parts, raw[at:]]).decode())
    return pd.Series(out, dtype=object)
