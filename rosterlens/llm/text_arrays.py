"""Words and word shingles of whole Arrow text columns, as numpy arrays.

A text column is one buffer of UTF-8 bytes with row offsets.  The functions
here work on that buffer, a few megabytes at a time, so the cost of Python is
paid per slice of many documents and the memory of a task stays bounded.

A word is a run of bytes other than the six ASCII white-space characters.
A-Z count as a-z.  Words and shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = _U(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# A fixed random value for each byte; upper-case ASCII letters share the value
# of the lower-case ones.
_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x + _U((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(size, _U(base), np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, at


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``limit`` bytes.

    Yields the first row, the row after the last, their bytes and offsets.  A
    longer text makes a slice of its own and is never cut.
    """
    if not len(column):
        return
    data, at = text_buffer(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1)
        yield lo, hi, data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo]
        lo = hi


class Words:
    """The words of a slice: byte spans, hashes and the row each belongs to."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.rows = len(offsets) - 1
        inside = ~SPACE[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before &= ~first[:-1]
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after &= ~first[1:]
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        size = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
        power, inverse = _powers(size)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * power[: len(data)], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * inverse[self.start])
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.count = np.bincount(self.row, minlength=self.rows)
        self.first = np.concatenate(([0], np.cumsum(self.count)))


def rolling(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words inside a row, and the first word of each."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hash[:n].copy()
    for i in range(1, k):
        total *= _STEP
        total += words.hash[i : i + n]
    at = np.flatnonzero(words.row[:n] == words.row[k - 1 :])
    return mix(total[at], k), at


def shingle_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``k``-word shingles of every row, sorted by row and hash.

    A row of fewer words has its whole word sequence as its one shingle; a row
    without words has none.  Returns the hashes and each row's first index.
    """
    hashes, at = rolling(words, k)
    row = words.row[at]
    short = np.flatnonzero((words.count > 0) & (words.count < k))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for i in range(k - 1):
            has = words.count[short] > i
            extra[has] = extra[has] * _STEP + words.hash[words.first[short[has]] + i]
        extra = mix(extra + words.count[short].astype(np.uint64), 77)
        place = np.searchsorted(row, short)
        hashes, row = np.insert(hashes, place, extra), np.insert(row, place, short)
    bounds = np.searchsorted(row, np.arange(words.rows + 1))
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if hi - lo > 1:
            hashes[lo:hi].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    counts = np.bincount(row[keep], minlength=words.rows)
    return hashes[keep], np.concatenate(([0], np.cumsum(counts)))
