"""Whole Arrow columns of texts as numpy arrays: bytes, words, shingles and span hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Bytes of text that are hashed together where memory is short; the arrays take many times as much.
SMALL = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = (np.ones(1, U64), np.ones(1, U64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text starts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def pieces(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes each, or of one longer text."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        inverse = pow(_BASE, -1, 1 << 64)
        steps = np.full((2, size), [[_BASE], [inverse]], U64)
        steps[:, 0] = 1
        _POWERS = tuple(np.cumprod(steps, axis=1, dtype=U64))
    return _POWERS


class SpanHashes:
    """64-bit hashes of any spans of a byte array; equal bytes have equal hashes."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum((data.astype(U64) + U64(1)) * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every white-space separated word, and each text's first word."""
    inside = ~SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's shingles start.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    begin, end, first = words(data, offsets)
    hashes = SpanHashes(data)(begin, end)
    count = np.diff(first)
    padded = np.concatenate([hashes, np.zeros(size, U64)])
    word_in = np.arange(len(hashes)) - np.repeat(first[:-1], count)
    left = np.repeat(count, count) - word_in
    joined = np.zeros(len(hashes), U64)
    for k in range(size):
        joined = joined * U64(0xD6E8FEB86659FD93) + np.where(left > k, padded[k:k + len(hashes)], U64(0))
    keep = (left >= size) | (word_in == 0)
    return mix(joined[keep]), np.concatenate([[0], np.cumsum(np.where(count, np.maximum(count - size + 1, 1), 0))])
