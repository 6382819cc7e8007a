"""Whole texts as flat byte arrays, and 64-bit hashes of their words.

Operators that look at every word of a corpus work on one flat array per Arrow
batch, cut into slices of whole documents, so that memory follows the slice
and not the table.  A word is a run of characters other than ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return), and A-Z are
lower-cased before hashing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000
_U64 = np.uint64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def byte_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of at most ``limit`` bytes, or one longer row.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    rows = len(column)
    if not rows:
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


# A-Z in lower case, and every white-space character as a space.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def split_words(text: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of a byte array, and where they start.

    Only spaces and line feeds separate words here, and the array starts and ends with a line feed.
    """
    inside = (text != 32) & (text != 10)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text[inside])]), starts


def as_list(words: pa.Array) -> list[bytes]:
    """The values of a byte array column; much faster than ``to_pylist`` for short ones."""
    return words.to_numpy(zero_copy_only=False).tolist()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finalizer)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, their first byte positions, and each document's first word (one more at the end)."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    power, inverse = _power_tables(len(data))
    terms = _BYTE_CODE[LOWER[data]]
    terms *= power[:len(data)]
    terms *= inside
    hashes = mix(np.add.reduceat(terms, starts) * inverse[starts])
    return hashes, starts, np.searchsorted(starts, offsets)


_STEPS = _rng.integers(1, 2**63, 5, dtype=np.uint64) | _U64(1)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles of one document; a shorter document is one shingle, an empty one has none."""
    if len(words) >= 5:
        n = len(words) - 4
        total = words[:n] * _STEPS[0]
        for k in range(1, 5):
            total += words[k:k + n] * _STEPS[k]
        return mix(total)
    if not len(words):
        return words
    return mix((words * _STEPS[:len(words)]).sum(keepdims=True) + _U64(len(words)))
