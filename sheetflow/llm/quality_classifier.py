"""A quality classifier: histogram gradient-boosted trees over statistics of whole texts.

Trees grow level by level on features cut into at most 64 bins, so a split search is a sum per
bin.  All trees have the same depth and lie in flat arrays, so a batch of documents walks a tree
by one array step per level.  Only statistics of the text count: no label, language, source or
id is a feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm.storage import documents
from sheetflow.llm.text_arrays import SPACE, SpanHashes, pieces, utf8, words

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, list(b".,;:?")),
    "symbol": np.isin(_BYTES, list(b"#*$%&|<>{}[]~^_=+\\/@")),
    "shout": _BYTES == ord("!"),
    "space": SPACE,
    "line": _BYTES == ord("\n"),
    "wide": _BYTES >= 128,
}
FEATURES = [*_KINDS, "bytes", "words", "word_bytes", "stutter", "distinct", "repeated_pairs"]


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between the ``first`` places of each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def _distinct(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Distinct keys in each text."""
    order = np.lexsort([keys, text])
    new = np.ones(len(order), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1])
    return np.bincount(text[order][new], minlength=n)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; shares of an empty text are 0."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    begin, end, first = words(data, offsets)
    count = np.diff(first)
    text = np.repeat(np.arange(n), count)
    hashes = SpanHashes(data)(begin, end)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    many = np.maximum(count, 1)
    next_to = np.flatnonzero(text[1:] == text[:-1])
    pairs = _distinct(hashes[next_to] * np.uint64(31) + hashes[next_to + 1], text[next_to], n)
    columns = [_per_text(kind[data], offsets) / size for kind in _KINDS.values()]
    columns += [np.log1p(np.diff(offsets)), np.log1p(count), _per_text(end - begin, first) / many,
                _per_text(same, first) / many, _distinct(hashes, text, n) / many,
                1 - pairs / np.maximum(count - 1, 1)]
    return np.column_stack(columns).astype(np.float32)


@dataclass
class BoostedTrees:
    """Complete binary trees: ``feature`` and ``limit`` by inner node, ``value`` by leaf."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        total = np.full(len(features), self.start)
        rows = np.arange(len(features))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(features), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (features[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, features: np.ndarray, label: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
            bins: int = 64, least: int = 10, shrink: float = 1.0) -> BoostedTrees:
        """Boosts the log loss.  Without rows, or with one label only, the score is constant."""
        if not len(label):
            return cls(0.0, np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
        binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, features.T)])
        share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        start = float(np.log(share / (1 - share)))
        inner = 2**depth - 1
        out = cls(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
        total = np.full(len(label), start)
        for t in range(trees):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = label - chance, chance * (1 - chance)
            node = np.zeros(len(label), np.int64)
            for level in range(depth):
                width, base = 2**level, 2**level - 1
                best = np.full(width, 1e-6)
                cut = np.full(width, bins)
                for f, edge in enumerate(edges):
                    place = (node - base) * bins + binned[:, f]
                    g, h, c = (np.bincount(place, w, width * bins).reshape(width, bins).cumsum(1)
                               for w in (slope, bend, np.ones(len(label))))
                    gain = (g**2 / (h + shrink) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + shrink)
                            - g[:, -1:]**2 / (h[:, -1:] + shrink))
                    gain[(c < least) | (c[:, -1:] - c < least)] = 0
                    gain = gain[:, :len(edge)]
                    if not gain.size:
                        continue
                    at = gain.argmax(1)
                    better = gain[np.arange(width), at] > best
                    best[better] = gain[np.arange(width), at][better]
                    cut[better] = at[better]
                    out.feature[t, base:base + width][better] = f
                    out.limit[t, base:base + width][better] = edge[at[better]]
                feature = out.feature[t][node]
                node = 2 * node + 1 + (binned[np.arange(len(label)), feature] > cut[node - base])
            leaf = node - inner
            g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
            out.value[t] = rate * g / (h + shrink)
            total += out.value[t][leaf]
        return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for lo, hi in pieces(offsets):
            part = offsets[lo:hi + 1]
            found = text_features(data[part[0]:part[-1]], part - part[0])
            yield pa.record_batch({"label": batch["label"].slice(lo, hi - lo),
                                   "features": pa.array(list(found), pa.list_(pa.float32()))})


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> BoostedTrees:
    """Learns ``labels.quality`` from at most ``most`` labelled documents, chosen by a hash of their id.

    Null labels do not count; of repeated labels of a document the lowest does.
    """
    labelled = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = (labelled.join(docs.select("doc_id").distinct(), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
            .mapInArrow(_features, "label int, features array<float>").toArrow())
    features = np.array(rows["features"].to_pylist(), np.float32).reshape(-1, len(FEATURES))
    return BoostedTrees.fit(features, rows["label"].to_numpy().astype(float))


def _scored(model: BoostedTrees) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for lo, hi in pieces(offsets):
                part = offsets[lo:hi + 1]
                score = model.scores(text_features(data[part[0]:part[-1]], part - part[0]))
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(lo, hi - lo),
                                       "held_out": batch["held_out"].slice(lo, hi - lo), "score": score})
    return task


def scored(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, score`` of every row of ``docs``; rows that are held out teach nothing."""
    model = fit_quality(docs.where(~held_out), labels)
    return docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(
        _scored(model), "doc_id long, held_out boolean, score double")


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; one fifth of the ids is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    found = scored(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"), held_out)
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
