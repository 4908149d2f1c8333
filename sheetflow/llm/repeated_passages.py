"""Repeated passages: every byte of a string of ``length`` bytes that also starts earlier.

This is a suffix sort that stops at ``length`` bytes and goes from the most significant digit
down.  Suffixes that are alone after a digit leave; those still equal after the last digit
start with the same ``length`` bytes, which is a repeated passage.

* First digit: a 32-byte piece.  Neighbouring suffixes take the piece with the smallest hash
  within their first ``length`` bytes, wherever it lies, so about 35 neighbours share one row,
  and equal passages always choose the same piece.
* Second digit: all bytes that the neighbours cover.  Rows equal in both digits repeat as a whole.
* Last digit: pieces with different surroundings are sorted suffix by suffix, on all their bytes.

Digits are 64-bit hashes.  Rows are ranked by doc_id and place, and the first of equal ones
stays.  Each map task settles its own repeats first and spreads pieces with many surroundings,
so a line that most documents share does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.llm.similar_documents import group_starts, whole_groups
from sheetflow.llm.storage import documents, free_name, store
from sheetflow.llm.text_arrays import SMALL, U64, SpanHashes, mix, pieces, utf8

PIECE = 32
#: Surroundings of one piece within a block of texts from which on its rows are spread over tasks.
MANY = 32
RANK = ["doc", "row", "start"]

#: What is known of a row: nothing yet; it repeats; it stands for others elsewhere; it has other surroundings.
OPEN, REPEATS, MARKER, VARIED = range(4)


def neighbour_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of suffixes that choose the same piece: text index, first start, last start, both digits."""
    n = len(data) - length + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "last", "piece", "around")}
    hashes = SpanHashes(data)
    at = np.arange(len(data) - PIECE + 1)
    low = U64(0xFFFFFFFF)
    least = hashes(at, at + PIECE) & ~low | at.astype(U64)
    width, window = 1, length - PIECE + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    chosen = (least & low).astype(np.int64)
    inside = np.ones(n + 1, bool)
    for a, b in zip(offsets[:-1], offsets[1:]):
        inside[max(a, b - length + 1):b] = False
    inside[n] = False
    change = np.ones(n + 1, bool)
    change[1:n] = (chosen[1:] != chosen[:-1]) | ~inside[:n - 1]
    start = np.flatnonzero(change[:n] & inside[:n])
    last = np.flatnonzero(inside[:n] & (change[1:] | ~inside[1:]))
    piece = chosen[start]
    text = np.searchsorted(offsets, start, "right") - 1
    return {"text": text, "start": start - offsets[text], "last": last - offsets[text],
            "piece": hashes(piece, piece + PIECE), "around": hashes(start, last + length)}


def later_ones(keys: list[np.ndarray], rank: list[np.ndarray]) -> np.ndarray:
    """True for rows whose keys are equal to those of a row that ranks before them."""
    out = np.zeros(len(keys[0]), bool)
    order = np.argsort(keys[0], kind="stable")
    equal = keys[0][order][1:] == keys[0][order][:-1]
    shared = order[np.append(equal, False) | np.insert(equal, 0, False)] if len(order) > 1 else order[:0]
    if len(shared):
        sorted_ = shared[np.lexsort([c[shared] for c in (*rank[::-1], *keys[::-1])])]
        first = np.zeros(len(sorted_), bool)
        first[group_starts([k[sorted_] for k in keys])] = True
        out[sorted_[~first]] = True
    return out


def _first_digits(length: int) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in pieces(offsets, 8 << 20):
                found = []
                for lo, hi in pieces(offsets[a:b + 1], SMALL):
                    part = offsets[a + lo:a + hi + 1]
                    runs = neighbour_runs(data[part[0]:part[-1]], part - part[0], length)
                    found.append({**runs, "text": runs["text"] + a + lo})
                runs = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
                doc, row = (batch[k].to_numpy()[runs["text"]] for k in ("doc", "row"))
                yield from _settled_first(runs, doc, row)
    return task


def _settled_first(runs: dict[str, np.ndarray], doc: np.ndarray, row: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of one block of texts with what is known of them, and where they go."""
    piece, around = runs["piece"].astype(U64), runs["around"].astype(U64)
    known = np.where(later_ones([piece, around], [doc, row, runs["start"]]), REPEATS, OPEN)
    rest = np.flatnonzero(known == OPEN)
    value, place, count = np.unique(piece[rest], return_inverse=True, return_counts=True)
    many = count > MANY
    known[rest[many[place]]] = VARIED
    route = np.where(known == OPEN, piece, mix(piece ^ mix(around + (known == REPEATS) * row.astype(U64))))
    columns = {"route": route.view(np.int64), "piece": piece.view(np.int64), "around": around.view(np.int64),
               "doc": doc, "row": row, "start": runs["start"].astype(np.int32),
               "last": runs["last"].astype(np.int32), "known": known.astype(np.int8)}
    yield pa.record_batch(columns)
    marks = value[many].view(np.int64)
    if len(marks):
        blank = np.zeros(len(marks), np.int64)
        yield pa.record_batch({**{k: blank.astype(v.dtype) for k, v in columns.items()}, "route": marks,
                               "piece": marks, "known": np.full(len(marks), MARKER, np.int8)})


def _second_digit(length: int) -> Callable:
    """Settles rows that are equal in both digits; ``open`` rows need the last digit."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["piece"]):
            c = {k: table[k].to_numpy() for k in table.column_names}
            told = c["known"] == REPEATS
            yield _covered(c["row"][told], c["start"][told], c["last"][told] + length)
            c = {k: v[~told] for k, v in c.items()}
            if not len(c["row"]):
                continue
            first = np.zeros(len(c["row"]), bool)
            first[group_starts([c["piece"], c["around"], c["known"] == MARKER])] = True
            whole = np.cumsum(np.isin(np.arange(len(first)), group_starts([c["piece"]]))) - 1
            varied = np.bincount(whole, first) + np.bincount(whole, c["known"] == VARIED) > 1
            later = ~first & (c["known"] != MARKER)
            yield _covered(c["row"][later], c["start"][later], c["last"][later] + length)
            left = first & (c["known"] != MARKER) & (varied[whole] | (c["known"] == VARIED))
            yield _covered(c["row"][left], c["start"][left], c["last"][left] + 1, True)
    return task


def _covered(row: np.ndarray, start: np.ndarray, stop: np.ndarray, is_open: bool = False) -> pa.RecordBatch:
    return pa.record_batch({"row": row.astype(np.int64), "span": start.astype(np.int64) << 32 | stop.astype(np.int64),
                            "open": np.full(len(row), is_open)})


def _last_digit(length: int) -> Callable:
    """One row for each suffix that is still open, with a hash of all its ``length`` bytes."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for lo, hi in pieces(offsets, 4 << 20):
                part = offsets[lo:hi + 1] - offsets[lo]
                spans = batch["spans"].slice(lo, hi - lo)
                packed = spans.flatten().to_numpy()
                text = np.repeat(np.arange(hi - lo), spans.value_lengths().to_numpy())
                begin, count = packed >> 32, (packed & 0xFFFFFFFF) - (packed >> 32)
                text = np.repeat(text, count)
                start = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                at = part[text] + start
                digit = SpanHashes(data[offsets[lo]:offsets[hi]])(at, at + length)
                doc, row = (batch[k].to_numpy()[lo:hi][text] for k in ("doc", "row"))
                later = later_ones([digit], [doc, row, start])
                route = np.where(later, mix(row.astype(U64)), digit)
                yield pa.record_batch({"route": route.view(np.int64), "doc": doc, "row": row,
                                       "start": start.astype(np.int32), "known": later.astype(np.int8)})
    return task


def _equal_suffixes(length: int) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["route"]):
            told = table["known"].to_numpy() == REPEATS
            first = np.zeros(len(told), bool)
            rest = np.flatnonzero(~told)
            if len(rest):
                first[rest[group_starts([table["route"].to_numpy()[rest]])]] = True
            start = table["start"].to_numpy()[~first]
            yield _covered(table["row"].to_numpy()[~first], start, start + length)
    return task


def repeated_spans(numbered: DataFrame, length: int) -> DataFrame:
    """``row, spans``: the byte spans (start << 32 | stop) that earlier text already holds.

    ``numbered`` has ``row``, the rank ``doc`` and ``text``.  Spans may overlap.
    """
    digits = "route long, piece long, around long, doc long, row long, start int, last int, known byte"
    span = "row long, span long, open boolean"
    settled = store(numbered.mapInArrow(_first_digits(length), digits)
                    .repartition("route").sortWithinPartitions("piece", "around", *RANK)
                    .mapInArrow(_second_digit(length), span), "passages")
    still_open = settled.where("open").groupBy("row").agg(F.collect_list("span").alias("spans"))
    suffixes = store(numbered.join(still_open, "row")
                     .mapInArrow(_last_digit(length), "route long, doc long, row long, start int, known byte")
                     .repartition("route").sortWithinPartitions("route", *RANK)
                     .mapInArrow(_equal_suffixes(length), span), "suffixes")
    return (settled.where("not open").unionByName(suffixes)
            .groupBy("row").agg(F.collect_list("span").alias("spans")))


_CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("n_spans", T.LongType())])


def _cut_spans(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for content, packed in zip(text, spans):
        content = content.encode()
        if packed is None:
            rows.append((content, 0, 0))
            continue
        edges = np.zeros(len(content) + 1, np.int64)
        packed = np.asarray(packed, np.int64)
        np.add.at(edges, packed >> 32, 1)
        np.add.at(edges, packed & 0xFFFFFFFF, -1)
        gone = np.cumsum(edges[:-1]) > 0
        runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(gone[0])
        rows.append((np.frombuffer(content, np.uint8)[~gone].tobytes(), int(gone.sum()), int(runs)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


@F.pandas_udf(_CUT)
def _cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    return _cut_spans(text, spans)


@F.pandas_udf(_CUT)
def _cut_readable(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    found = _cut_spans(text, spans)
    found["kept"] = [kept.decode("utf-8", "ignore").encode() for kept in found["kept"]]
    return found


def without_repeats(docs: DataFrame, length: int = 100, cut: str = "cut", readable: bool = False) -> DataFrame:
    """``docs`` (``doc_id, text`` and any others) with the struct column ``cut``.

    ``cut`` holds the bytes kept, the number of bytes removed and of removed runs.  With ``readable``,
    the bytes kept leave out what is left of characters cut in half.  A null text
    is empty; texts below ``length`` bytes never change.  Of repeated rows the first in scan
    order keeps its text, also when doc_id is repeated; null doc_ids rank last.  ``docs`` has
    to be a stored table, so that its rows are numbered alike on every read.
    """
    row, spans, text = free_name(docs, "_row"), free_name(docs, "_spans"), F.coalesce("text", F.lit(""))
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    found = repeated_spans(numbered.select(
        F.col(row).alias("row"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), text.alias("text")), length)
    return (numbered.join(found.select(F.col("row").alias(row), F.col("spans").alias(spans)), row, "left")
            .withColumn(cut, (_cut_readable if readable else _cut)(text, F.col(spans))).drop(row, spans))


def trimmed_documents(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with the repeats cut from ``text``; characters cut in half go as a whole.

    ``n_chars`` follows the text; other columns are kept as they are.
    """
    cut = free_name(docs, "_cut")
    text, changed = F.col(f"{cut}.kept").cast("string"), F.col(f"{cut}.n_removed") > 0
    return (without_repeats(docs, length, cut, readable=True)
            .withColumn("text", F.when(changed, text).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars")))
            .select(docs.columns))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that start earlier."""
    return without_repeats(documents(spark, tables_dir)).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
