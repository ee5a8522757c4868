"""A text quality classifier trained on the corpus itself.

Random indexing gives every word a vector: each word has a fixed sparse random
index vector, and a word's own vector is the sum of its neighbours' index
vectors over the whole corpus.  A document is the mean of its words' vectors,
which a small two-layer network turns into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.words import Words, hash_words, slices

#: Words share this many vectors of this many numbers (4 MB), by their hash.
WORDS = 1 << 15
SIZE = 32
#: Vectors that one task adds up.
BLOCK = 1 << 10
#: A neighbour is at most so many words away.
REACH = 2
#: At most so many labelled documents are learned from.
MOST_EXAMPLES = 20_000

#: Lower-case and non-ASCII letters, capitals, and symbols are words of their own.
KINDS = np.array([0 if b in (0x20, *range(0x09, 0x0E)) else 2 if 65 <= b < 91 else 1 if b >= 128 or chr(b).isalnum() else 3 for b in range(256)], np.uint8)


class Model(NamedTuple):
    """Word vectors, and the network with its input scale and temperature."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    center: np.ndarray
    spread: np.ndarray
    temperature: float


def _index(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number, and the places and signs of the two non-zeros of its index vector."""
    h = words.hashes
    places = np.stack([h & np.uint64(SIZE - 1), h >> np.uint64(8) & np.uint64(SIZE - 1)])
    signs = np.stack([h >> np.uint64(16) & np.uint64(1), h >> np.uint64(17) & np.uint64(1)])
    return (h >> np.uint64(64 - WORDS.bit_length() + 1)).astype(np.int64), places.astype(np.int64), signs.astype(np.float64) * 2 - 1


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The summed index vectors of each word's neighbours in all texts, scaled to length one."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS * SIZE)
        for batch in slices(batches, size=2 << 20):
            words = hash_words(batch.column("text"), KINDS)
            number, places, signs = _index(words)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            for away in range(1, REACH + 1):
                near = text[away:] == text[:-away]
                left, right = np.flatnonzero(near), np.flatnonzero(near) + away
                for word, other in ((left, right), (right, left)):
                    for place, sign in zip(places, signs):
                        total += np.bincount(number[word] * SIZE + place[other], sign[other], WORDS * SIZE)
        blocks = total.astype(np.float32).reshape(-1, BLOCK * SIZE)
        yield pa.record_batch([pa.array(np.arange(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks])], ["block", "sums"])

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK * SIZE)
        for batch in batches:
            for sums in batch.column("sums"):
                total += np.frombuffer(sums.as_buffer(), np.float32)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.astype(np.float32).tobytes()])], ["block", "sums"])

    parts = docs.select("text").mapInArrow(add_up, "block int, sums binary")
    out = np.zeros((WORDS // BLOCK, BLOCK * SIZE), np.float32)
    for row in parts.groupBy("block").applyInArrow(merge, "block int, sums binary").toLocalIterator():
        out[row.block] = np.frombuffer(row.sums, np.float32)
    out = out.reshape(WORDS, SIZE)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector and the mean index vector of each text's words; zeros without words."""
    words = hash_words(texts, KINDS)
    number, places, signs = _index(words)
    counts = np.diff(words.bounds)
    out = np.zeros((len(texts), 2 * SIZE))
    full = np.flatnonzero(counts)
    if len(full):
        out[full, :SIZE] = np.add.reduceat(vectors[number], words.bounds[full])
        text = np.repeat(np.arange(len(texts)), counts)
        for place, sign in zip(places, signs):
            out[:, SIZE:] += np.bincount(text * SIZE + place, sign, len(texts) * SIZE).reshape(-1, SIZE)
    return out / np.maximum(counts, 1)[:, None]


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 30, seed: int = 7) -> tuple[tuple[np.ndarray, ...], float]:
    """Trains the two layers with Adam on four fifths of the rows; the rest sets the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    aside, order = order[: len(x) // 5], order[len(x) // 5 :]
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    means, squares, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(order), max(1, len(order) // 128)):
            h, out = _forward(x[part], layers)
            error = (_sigmoid(out) - y[part]) / max(1, len(part))
            back = np.outer(error, layers[2]) * (1 - h**2)
            step += 1
            for i, g in enumerate((x[part].T @ back, back.sum(0), h.T @ error, error.sum(keepdims=True))):
                g = g + 1e-4 * layers[i]
                means[i] = 0.9 * means[i] + 0.1 * g
                squares[i] = 0.999 * squares[i] + 0.001 * g**2
                layers[i] = layers[i] - 0.005 * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    out = _forward(x[aside], layers)[1]
    loss = lambda t: np.logaddexp(0, np.where(y[aside] > 0, -out, out) / t).mean()
    return tuple(layers), float(min(np.geomspace(0.25, 8, 41), key=loss)) if len(aside) else 1.0


def train(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> Model | None:
    """Learns from the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Word vectors come from all documents, the network from at most
    ``most_examples`` labelled ones, drawn by a hash of their id.  A document
    labelled more than once has its lowest label.  Without any labelled
    document there is no model.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy(labels["doc_id"].cast("bigint").alias("_labelled"))
        .agg(F.min("quality").alias("_quality"))
        .orderBy(F.xxhash64("_labelled"), "_labelled")
        .limit(most_examples)
    )
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = pool(batch.column("text"), shared.value).astype(np.float32)
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "quality", "vector"])

    # at most ``most_examples`` pairs of numbers are sent out, and as many vectors come back
    examples = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_labelled"]).select(
        F.col("_labelled").alias("doc_id"), F.col("_quality").cast("int").alias("quality"), docs["text"]
    )
    rows = sorted(examples.mapInArrow(pooled, "doc_id bigint, quality int, vector binary").collect())
    if not rows:
        return None
    x = np.frombuffer(b"".join(row.vector for row in rows), np.float32).reshape(len(rows), -1).astype(np.float64)
    center, spread = x.mean(0), x.std(0) + 1e-3
    layers, temperature = fit_network((x - center) / spread, np.array([row.quality for row in rows], np.float64))
    return Model(vectors, layers, center, spread, temperature)


def _scored(docs: DataFrame, model: Model | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray]]]:
    """A function for tasks that gives slices of their rows with the rows' scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model and tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        model = shared.value and Model(*shared.value)
        for batch in slices(batches):
            scores = np.full(batch.num_rows, 0.5)
            if model:
                x = (pool(batch.column("text"), model.vectors) - model.center) / model.spread
                scores = _sigmoid(_forward(x, model.layers)[1] / model.temperature)
            yield batch, scores

    return run


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """The probability of good quality of every document: ``doc_id, score``.

    Only the text counts.  Null and empty texts, which have no words, get the
    score of a zero vector; without a model every score is 0.5.  Repeated rows
    are scored each; other columns are not read.
    """
    scored = _scored(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in scored(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(run, "doc_id bigint, score double")


def drop_poor(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Keeps the documents that score at least ``least``, with all their columns.

    Each row is judged where it is read, so documents aren't moved.  Null and
    empty texts are scored like any other; with no labels every document stays.
    """
    scored = _scored(docs, train(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in scored(batches):
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)
