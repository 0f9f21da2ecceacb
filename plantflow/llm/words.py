"""Vectorised word hashing for whole Arrow batches of text.

Tokenising millions of documents word by word in Python is slow; here the
bytes of a batch are hashed together with numpy: one running polynomial hash
gives the 64-bit hash of every word between two separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes hashed at once; a longer text is taken whole, alone.
BATCH_BYTES = 2_000_000


def _separators(*spans: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in spans:
        table[first : last + 1] = True
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = _separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters and digits and of any character beyond ASCII.
NOT_ALPHANUMERIC = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Bytes with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint64)
LOWER[ord("A") : ord("Z") + 1] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any bits of them can serve as a hash."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, letters: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and each text's first word as an offset into them.

    The offsets have one entry more than there are texts.  A null has no words.
    """
    line_end, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), line_end, nothing)
    _, offsets, data = closed.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[closed.offset : closed.offset + len(closed) + 1]
    if not len(closed):
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    apart = separators[raw]
    edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    if not apart[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]  # each text ends with a separator, so every word has an end
    bits = max(21, int(len(raw)).bit_length())
    running = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((letters[raw] + np.uint64(1)) * _powers(_BASE, bits)[: len(raw)], out=running[1:])
    hashes = (running[ends] - running[starts]) * _powers(_BASE_INVERSE, bits)[starts]
    return mixed(hashes), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words in order, with offsets as for the words.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(bounds)
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(each)])
    at = np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], each)
    short = np.repeat(np.where(counts < size, counts, size), each)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        word = padded[at + k]
        if k:
            word = np.where(short > k, word, np.uint64(0))
        out = out * np.uint64(_BASE) + word
    return mixed(out + short.astype(np.uint64)), first


def slices(texts: pa.Array, most: int = BATCH_BYTES, *more: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows whose texts, in all columns given, hold about `most` bytes together."""
    sizes = np.cumsum(sum(pc.fill_null(pc.binary_length(x), 0).to_numpy(zero_copy_only=False).astype(np.int64) for x in (texts, *more)))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield start, stop
        start = stop
