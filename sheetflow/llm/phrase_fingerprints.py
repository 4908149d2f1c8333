"""Fingerprints by locally consistent parsing: equal passages give equal phrases, at any offset.

A text is cut into phrases level by level.  On each level, runs of equal names become one name;
then deterministic coin tossing turns every name into a small label that depends on a few
names before it only, and a phrase starts wherever the label is smaller than both neighbours.
Whether a phrase starts at a place thus depends on nearby text alone.  A phrase is named by a hash
of its content, and the names are the symbols of the next level.

The fingerprint holds the ``KEPT`` smallest names of the third level, whose phrases have some 30
bytes.  The likeness of two fingerprints estimates the share of phrases that both texts have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.llm.text_arrays import U64, SpanHashes, pieces, utf8

LEVELS = 3
KEPT = 64


def tossed(names: np.ndarray, first: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Labels below 6 that differ between neighbours, from names that do.

    Each round keeps the place and value of the lowest bit in which a name differs from the one
    before it: 64 bits become 7, then 4, 3 and 3.  ``first`` marks the first name of each text.
    """
    for _ in range(rounds):
        before = np.empty_like(names)
        before[1:] = names[:-1]
        before[first] = ~names[first]
        low = names ^ before
        low &= ~low + U64(1)
        names = (np.bitwise_count(low - U64(1)).astype(U64) << U64(1)) | ((names & low) != 0)
    return names


def phrases(data: np.ndarray, offsets: np.ndarray, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """Names of the top-level phrases, and the text each belongs to."""
    hashes = SpanHashes(data)
    begin = np.arange(len(data))
    names = data.astype(U64)
    heads = offsets[:-1][np.diff(offsets) > 0]
    for _ in range(levels):
        first = np.zeros(len(data) + 1, bool)
        first[heads] = True
        changed = first[begin]
        changed[1:] |= names[1:] != names[:-1]
        begin = begin[changed]
        names = hashes(begin, np.append(begin[1:], len(data)))
        first = first[begin]
        label = tossed(names, first)
        smaller = np.zeros(len(label), bool)
        smaller[1:-1] = (label[1:-1] < label[:-2]) & (label[1:-1] < label[2:])
        smaller[:-1] &= ~first[1:]
        smaller[1:] &= ~first[:-1]
        begin = begin[smaller | first]
        names = hashes(begin, np.append(begin[1:], len(data)))
    return names, np.searchsorted(offsets, begin, "right") - 1


def fingerprints(column: pa.Array) -> pa.Array:
    """The fingerprint of every text; null and empty texts have an empty one."""
    data, offsets = utf8(column)
    out: list[bytes] = []
    for lo, hi in pieces(offsets):
        part = offsets[lo:hi + 1]
        names, text = phrases(data[part[0]:part[-1]], part - part[0])
        order = np.lexsort([names, text])
        names, text = names[order], text[order]
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
        names, text = names[new], text[new]
        ends = np.searchsorted(text, np.arange(hi - lo + 1))
        out += [names[a:min(a + KEPT, b)].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
    return pa.array(out, pa.binary())


def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The estimated share of common phrases; 1 for two empty fingerprints."""
    def one(a: bytes, b: bytes) -> float:
        if a == b:
            return 1.0
        x, y = set(np.frombuffer(a, U64).tolist()), set(np.frombuffer(b, U64).tolist())
        smallest = sorted(x | y)[:KEPT]
        common = x & y
        return sum(name in common for name in smallest) / len(smallest)
    return pa.array([one(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.float64())


def fingerprint(text: Column) -> Column:
    """The binary fingerprint of a text column."""
    return F.arrow_udf(fingerprints, T.BinaryType())(text)


def alike(left: Column, right: Column) -> Column:
    """How alike two binary fingerprints are, from 0 to 1."""
    return F.arrow_udf(likeness, T.DoubleType())(left, right)


def with_fingerprints(texts: DataFrame, columns: list[str]) -> DataFrame:
    """``texts`` with a column ``<name>_print`` for each of the text ``columns``, computed in one pass.

    An existing column of that name is replaced.
    """
    texts = texts.drop(*[f"{name}_print" for name in columns if f"{name}_print" not in columns])
    added = [T.StructField(f"{name}_print", T.BinaryType()) for name in columns]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(batch[name]) for name in columns]
            yield pa.record_batch([*batch.columns, *found], [*batch.schema.names, *(f.name for f in added)])

    return texts.mapInArrow(task, T.StructType([*texts.schema.fields, *added]))
