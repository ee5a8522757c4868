"""Licence scans: which licence each file of a source tree is under.

Lines of a file, and runs of neighbouring lines, are compared with licence
templates by the cosine of their sparse TF-IDF vectors.  A file that states no
licence inherits that of the nearest directory above it that holds a licence
file.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.licence_texts import TEMPLATES
from serieslake.llm.words import ALPHANUMERIC, Words, hash_words, slices
from serieslake.sources.tables import scratch_path

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([-._].*)?$"


#: Share of a line's weight that words of templates have at least, for it to be in a run.
LIKE_A_LICENCE = 0.5


class Templates:
    """The templates' vocabulary, their words' counts, and the words that each one needs."""

    def __init__(self, templates: list[tuple[str, str, str]]):
        self.names = [name for name, _, _ in templates]
        texts, needed = ([t[i] for t in templates] for i in (2, 1))
        words = hash_words(pa.array(texts + needed, pa.string()), ALPHANUMERIC, lower=True)
        self.vocabulary, at = np.unique(words.hashes, return_inverse=True)
        both = np.zeros((2 * len(templates), len(self.vocabulary)))
        np.add.at(both, (np.repeat(np.arange(len(both)), np.diff(words.bounds)), at), 1)
        self.counts, self.needed = both[: len(templates)], both[len(templates) :] > 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the vocabulary, or its size."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))


def _runs(words: Words, text: np.ndarray, share: np.ndarray) -> Iterator[np.ndarray]:
    """For each word the segment it is in: its line, then two kinds of runs of lines.

    Runs hold neighbouring lines that are ``LIKE_A_LICENCE``, first those without
    a line between them that has no words, then all.  ``share`` is each word's
    known and whole weight.
    """
    place = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
    new_text = np.diff(text, prepend=-1) > 0
    line = np.cumsum((np.diff(place, prepend=-1) > 0) | new_text) - 1
    yield line
    known, whole = (np.bincount(line, weight) for weight in share)
    like = (known >= LIKE_A_LICENCE * whole)[line]
    broken = new_text | (np.diff(line, prepend=-1) > 0) & ~(like & np.r_[False, like[:-1]])
    yield np.cumsum(broken | (np.diff(place, prepend=-1) > 1)) - 1
    yield np.cumsum(broken) - 1


def word_weights(files: DataFrame, templates: Templates) -> np.ndarray:
    """IDF of each template word over all files, and last that of any other word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(templates.vocabulary) + 1
        total = np.zeros(size, np.int64)
        for batch in slices(batches):
            words = hash_words(batch.column("text"), ALPHANUMERIC, lower=True)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            met = np.unique(text * size + templates.find(words.hashes)) % size
            total += np.bincount(met[met < size - 1], minlength=size)
            total[-1] += batch.num_rows
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(total)], ["word", "files"])

    counted = files.select("text").mapInArrow(count, "word bigint, files bigint").groupBy("word").agg(F.sum("files").alias("files"))
    found = {row.word: row.files for row in counted.collect()}
    size = len(templates.vocabulary)
    weights = [math.log((1 + found.get(size, 0)) / (1 + found.get(i, 0))) + 1 for i in range(size)]
    return np.array([*weights, math.log(1 + found.get(size, 0)) + 1])


def state_licences(files: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES, least: float = 0.75) -> DataFrame:
    """The licence that each file itself states: ``path, stated, similarity``.

    A line or run of lines states a licence if its cosine to a template is at
    least ``least`` and it has all words that the template needs.  Of several, the
    one that most of the text speaks for counts; ``similarity`` is its cosine.
    Both are null if no licence is stated.
    """
    known = Templates(templates)
    weights = word_weights(files, known)
    vectors = known.counts * weights[:-1]
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T
    # no segment can state a licence without the rarest word that one of its templates needs
    markers = np.zeros(len(weights), bool)
    markers[np.where(known.needed, weights[:-1], 0).argmax(axis=1)] = True

    def compare(segment: np.ndarray, word: np.ndarray, hashes: np.ndarray, text: np.ndarray, best: np.ndarray) -> None:
        """Raises ``best`` (length spoken for, template, cosine) of each segment's text."""
        marked = np.zeros(segment[-1] + 1, bool)
        marked[segment[markers[word]]] = True
        at = np.flatnonzero(marked[segment])
        if not len(at):
            return
        at = at[np.lexsort((hashes[at], segment[at]))]
        segment, word, hashes, text = segment[at], word[at], hashes[at], text[at]
        heads = np.flatnonzero(np.r_[True, (segment[1:] != segment[:-1]) | (hashes[1:] != hashes[:-1])])
        value = np.diff(np.r_[heads, len(segment)]) * weights[word[heads]]
        segment, word, text = segment[heads], word[heads], text[heads]
        first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        norms, text = np.sqrt(np.add.reduceat(value**2, first)), text[first]
        # every segment left has a known word, and other words add nothing to a cosine
        inside = word < len(weights) - 1
        segment, word, value = segment[inside], word[inside], value[inside]
        first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        ends = np.r_[first[1:], len(segment)]
        likely = np.flatnonzero(np.sqrt(np.add.reduceat(value**2, first)) >= least * norms)
        for i in likely:
            own = word[first[i] : ends[i]]
            cosines = value[first[i] : ends[i]] @ vectors[own] / norms[i]
            top = int(cosines.argmax())
            if cosines[top] < least:
                continue
            complete = known.needed[:, own].sum(axis=1) == known.needed.sum(axis=1)
            top = int(np.where(complete, cosines, 0).argmax())
            if complete[top] and cosines[top] >= least and cosines[top] * norms[i] > best[text[i], 0]:
                best[text[i]] = cosines[top] * norms[i], top, cosines[top]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"), ALPHANUMERIC, lower=True)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            word = known.find(words.hashes)
            best = np.zeros((batch.num_rows, 3))
            if markers[word].any():
                squares = weights[word] ** 2
                for segment in _runs(words, text, np.stack([squares * (word < len(weights) - 1), squares])):
                    compare(segment, word, words.hashes, text, best)
            stated = [known.names[int(top)] if length else None for length, top, _ in best]
            similarity = pa.array(best[:, 2], mask=best[:, 0] == 0)
            yield pa.record_batch([batch.column("path"), pa.array(stated, pa.string()), similarity], ["path", "stated", "similarity"])

    return files.select("path", "text").mapInArrow(scan, "path string, stated string, similarity double")


def scan_licences(files: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES, least: float = 0.75) -> DataFrame:
    """The licence of every file (``path``, ``text``) of a tree.

    Returns ``path``, ``stated`` and ``similarity`` (see ``state_licences``),
    ``licence`` (the stated one, else that of the nearest directory above that
    has a licence file with one) and ``inherited_from`` (that directory).
    Several licence files in a directory give the one most similar to its
    template, then the first by name.  Null and empty texts state nothing; a
    null path has no directory; repeated rows are judged alike; other columns
    are not read.
    """
    stored = scratch_path(files.sparkSession, "stated-licences")
    state_licences(files, templates, least).write.parquet(stored)
    stated = files.sparkSession.read.parquet(stored)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    stated = stated.withColumn("folder", folder)
    name = F.substring_index("path", "/", -1)
    of_folder = (
        stated.where(F.col("stated").isNotNull() & name.rlike(LICENCE_FILE))
        .groupBy(F.col("folder").alias("above"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "stated"))["stated"].alias("folder_licence"))
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    nearest = (
        stated.select("folder").distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(of_folder, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "folder_licence")).alias("nearest"))
    )
    inherits = F.col("stated").isNull()
    return stated.join(nearest, "folder", "left").select(
        "path",
        "stated",
        "similarity",
        F.coalesce("stated", "nearest.folder_licence").alias("licence"),
        F.when(inherits, F.col("nearest.above")).alias("inherited_from"),
    )
