"""Words of texts as 64-bit hashes, computed for a whole Arrow batch at once.

A text's UTF-8 bytes are cut into words at separator bytes, and every word gets
a polynomial hash of its bytes (a random 64-bit value per byte, powers of an odd
base, a final mix).  Equal words have equal hashes; for different words a
collision has a chance of about 2**-54 or less.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTE = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: Kinds of bytes: those of kind 0 separate words, and a word has bytes of one kind.
#: Words between white space: the space and tab to carriage return.
SPACED = (~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])).astype(np.uint8)
#: Words of letters and digits: every other ASCII byte separates.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)

#: Texts are hashed in pieces of about this many bytes, to stay in the CPU cache.
PIECE = 1 << 15


class Words(NamedTuple):
    """The words of a run of texts: hashes, and where each text's words begin."""

    hashes: np.ndarray  #: uint64, one per word
    bounds: np.ndarray  #: int64, text i has the words bounds[i] to bounds[i + 1]
    starts: np.ndarray  #: int64, first byte of each word in ``data``
    ends: np.ndarray  #: int64, byte after each word in ``data``
    data: np.ndarray  #: uint8, the texts' bytes as they are


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_BASE, 2 * PIECE), _powers(_INVERSE, 2 * PIECE)]


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and each text's bounds in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, kinds: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Hashes every word of every text; ``lower`` takes A-Z as a-z."""
    data, bounds = string_bytes(texts)
    kind = np.append(kinds[data], np.uint8(0))
    changed = np.append(True, kind[1:] != kind[:-1])
    changed[bounds] = True
    first = changed[:-1] & (kind[:-1] > 0)
    last = changed[1:] & (kind[:-1] > 0)
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    values = _BYTE.copy()
    if lower:
        values[65:91] = values[97:123]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # words that begin within PIECE bytes of the first one; a longer word is a piece of its own
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE, "right")))
        lo, hi = int(starts[at]), int(ends[to - 1])
        up, down = _POWERS if hi - lo < 2 * PIECE else (_powers(_BASE, hi - lo + 1), _powers(_INVERSE, hi - lo + 1))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * up[: hi - lo], out=sums[1:])
        a, b = starts[at:to] - lo, ends[at:to] - lo
        hashes[at:to] = (sums[b] - sums[a]) * down[a]
        at = to
    return Words(mix(hashes), np.searchsorted(starts, bounds), starts, ends, data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of one text.

    Returns the hashes and the bounds of each text's windows in them.
    """
    counts = np.maximum(np.diff(words.bounds) - (size - 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words.hashes[at + i]
    return mix(out), bounds


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that a slice holds about ``size`` bytes of text, or one text."""
    for batch in batches:
        _, bounds = string_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
