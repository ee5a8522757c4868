"""Packing tokenised documents into fixed-length training sequences.

Harmonic packing: a sequence of ``capacity`` tokens holds exactly k pieces of
class k, whose length is at most capacity / k.  Every worker fills its own
sequences, so nothing is shuffled and no bin has to be looked for.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from serieslake.llm.words import slices

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)

#: A task forgets the words it knows when they are this many.
KNOWN_WORDS = 800_000
#: New words that are encoded at a time.
NEW_WORDS = 500
#: How the vocabulary splits normalised text into words, which it then encodes one by one.
WORD = regex.compile(
    r"'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|\p{L}+|\p{N}|[^\t-\r\x85\p{Z}\p{L}\p{N}]+"
)


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    The vocabulary encodes each word by itself, so recurring words are encoded
    once.  Texts with a special token's name are encoded as a whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; new words of all texts are learnt together."""
        chunks = [None if any(token in text for token in self.special) else self._split(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        self._learn(set().union(*filter(None, chunks)))
        for text, own in zip(texts, chunks):
            yield self._ids(text) if own is None else self._joined(own)

    @staticmethod
    def _split(text: str) -> list[str]:
        # the only letter that becomes two characters in lower case, the second of them no letter
        text = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("İ", "i\u0307")
        return text.replace("\n", " ").split(" ")

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _joined(self, words: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, chunks: set[str]) -> None:
        """Learns chunks between spaces: letters alone are one word, others may hold several."""
        new = chunks.difference(self.known)
        mixed = {chunk: WORD.findall(chunk) for chunk in new if not chunk.isalpha()}
        words = list(new.difference(mixed).union(*mixed.values()).difference(self.known))
        for at in range(0, len(words), NEW_WORDS):
            part = words[at : at + NEW_WORDS]
            together = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids, of = np.array(together.ids, "<u4").tobytes(), np.array(together.word_ids, np.int64)
            cuts = np.flatnonzero(np.diff(of, prepend=-1, append=-1)).tolist()
            if len(cuts) == len(part) + 1:
                self.known.update((w, ids[4 * a : 4 * b]) for w, a, b in zip(part, cuts, cuts[1:]))
            else:  # lower case can split a word further
                self.known.update((w, self._ids(w)) for w in part)
        self.known.update((chunk, self._joined(own)) for chunk, own in mixed.items())


def cut(tokens: int, capacity: int, slack: int) -> Iterator[tuple[int, int]]:
    """Cuts a document's length into (class, piece length) pairs.

    A piece takes the slot of the largest class that holds it if that wastes at
    most ``slack`` tokens, else a full slot is cut off and the rest goes on.
    """
    while tokens > 0:
        fits = max(1, capacity // min(tokens, capacity))
        if capacity // fits - tokens > slack:
            fits += 1
        length = min(tokens, capacity // fits)
        yield fits, length
        tokens -= length


class Packer:
    """The open sequences of one task: for each class a list of waiting pieces."""

    def __init__(self, first_id: int, capacity: int, slack: int):
        self.next_id, self.capacity, self.slack = first_id, capacity, slack
        self.waiting: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        for fits, length in cut(total, self.capacity, self.slack):
            bin_ = self.waiting.setdefault(fits, [])
            bin_.append((doc_id, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(bin_) == fits:
                self.close(self.waiting.pop(fits))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def finish(self) -> None:
        """Lays the pieces of unfilled sequences end to end and cuts them into full ones.

        The last tokens go to sequences whose lengths are powers of two.
        """
        rest = [piece for fits in sorted(self.waiting) for piece in self.waiting[fits]]
        self.waiting = {}
        left = sum(len(ids) // 4 for _, _, ids, _ in rest)
        at, skip = 0, 0
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc_id, start, ids, total = rest[at]
                taken = min(room, len(ids) // 4 - skip)
                pieces.append((doc_id, start + skip, ids[4 * skip : 4 * (skip + taken)], total))
                room, skip = room - taken, skip + taken
                if skip == len(ids) // 4:
                    at, skip = at + 1, 0
            self.close(pieces)


def pack(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 2,
    slack: int = 16,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Packs every document's tokens, closed by ``end_id``, into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence.  A null or empty text is its end token alone; a
    null ``doc_id`` stays null; repeated rows are packed each on its own; an
    empty table gives no rows; other columns are not read.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(path)
        packer = Packer(TaskContext.get().partitionId() << 40, capacity, slack)
        names = [column.split()[0] for column in PIECES.split(", ")]

        def taken() -> pa.RecordBatch:
            columns = zip(*packer.rows) if packer.rows else [[]] * len(names)
            out = pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)
            packer.rows = []
            return out

        for batch in slices(batches, size=4 << 20):  # new words are learnt in larger groups
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                packer.add(doc_id, ids + end)
            yield taken()
        packer.finish()
        yield taken()

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(run, PIECES)
