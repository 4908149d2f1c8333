"""Hard negatives for training embeddings, with angles to reference directions as a filter.

Every vector is made of integers, and a score is an exact inner product.  Rows are stored with their
norm and their angles to a few reference directions.  By the triangle inequality, the angle between
an anchor and a row lies between the difference and the sum of their angles to any reference.  Rows
with like angles form windows; the interval of cosines times the norms, widened for rounding, bounds
all scores of a window.  Only windows that overlap what an anchor still looks for are scored.

Anchors are sent to all tasks in parts of at most ``ANCHORS``, and each part meets every row once.  A
task returns its own best rows per anchor, and the best of those are chosen at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.llm.storage import store

REFERENCES = 16
WINDOW = 512
#: Anchors in one broadcast, and those scored at a time.
ANCHORS, BLOCK = 32_768, 512
#: Stored angles are off by less than this.
SLACK = 1e-5
#: Scores below this are exact in floating point and leave room for a row's place.
EXACT = 2.0**52 / WINDOW
NONE = np.iinfo(np.int64).min


def angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles to the unit vectors ``references``; a zero vector is at a right angle to all."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def score_bounds(angle: np.ndarray, norm: np.ndarray, least: np.ndarray, most: np.ndarray,
                 shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of anchors with any row whose angles and norm lie in the given ranges."""
    near = np.maximum(np.maximum(least - angle, angle - most).max(axis=1) - SLACK, 0)
    far = np.minimum(np.minimum(angle + most, 2 * np.pi - angle - least).min(axis=1) + SLACK, np.pi)
    low, high = np.cos(far), np.cos(near)
    low = norm * low * np.where(low < 0, longest, shortest)
    high = norm * high * np.where(high < 0, shortest, longest)
    room = 1 + 1e-9 * norm * longest
    return low - room, high + room


def _scores(anchors: np.ndarray, rows: np.ndarray, bound: float) -> np.ndarray:
    if bound < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def best(scores: np.ndarray, ids: np.ndarray, count: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores of each row with the columns' ids, smaller ids first; ``ids`` rise."""
    if bound < EXACT and scores.shape[1] > count:
        width = scores.shape[1]
        keys = np.where(scores == NONE, NONE, scores * width + np.arange(width - 1, -1, -1))
        at = np.argpartition(keys, width - count, axis=1)[:, width - count:]
        at = np.take_along_axis(at, np.argsort(np.take_along_axis(keys, at, 1), axis=1)[:, ::-1], 1)
    else:
        at = np.argsort(-scores.astype(object), axis=1, kind="stable")[:, :count] if bound >= EXACT else \
            np.argsort(np.where(scores == NONE, -NONE - 1, -scores), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(scores, at, 1), ids[at]


class Wanted:
    """What each anchor looks for, and the best that a task has met so far.

    Anchor k has ``kinds`` lists of up to ``count`` rows with scores from ``low`` to ``high``.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count = low, high, count
        self.scores = np.full((*low.shape, count), NONE)
        self.ids = np.zeros((*low.shape, count), np.int64)

    def open(self, low: np.ndarray, high: np.ndarray, anchors: slice) -> np.ndarray:
        """Anchors of the slice with a list that scores between ``low`` and ``high`` may still improve."""
        least = np.maximum(self.low[anchors], self.scores[anchors, :, -1])
        return ((high[:, None] >= least) & (low[:, None] <= self.high[anchors])).any(axis=1)

    def offer(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray, bound: float) -> None:
        for kind in range(self.low.shape[1]):
            fits = (scores >= self.low[at, kind, None]) & (scores <= self.high[at, kind, None])
            some = np.flatnonzero((fits & (scores >= self.scores[at, kind, -1:])).any(axis=1))
            if not some.size:
                continue
            own = at[some]
            found, found_ids = best(np.where(fits[some], scores[some], NONE), ids, self.count, bound)
            found = np.concatenate([self.scores[own, kind], found], axis=1)
            found_ids = np.concatenate([self.ids[own, kind], found_ids], axis=1)
            order = np.lexsort((found_ids, np.where(found == NONE, -NONE - 1, -found)), axis=1)[:, :self.count]
            self.scores[own, kind] = np.take_along_axis(found, order, 1)
            self.ids[own, kind] = np.take_along_axis(found_ids, order, 1)


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of equal length as rows."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(lists), len(flat) // max(1, len(lists)))


def _table(rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    column = lambda name: rows[name].combine_chunks() if isinstance(rows, pa.Table) else rows[name]
    matrix = lambda name: _matrix(column(name))
    return {"vec_id": column("vec_id").to_numpy(), "label": column("label").to_numpy(), "norm": column("norm").to_numpy(),
            "vector": matrix("vector"), "angles": matrix("angles")}


def _searched(sent: Callable[[], dict], same_label: bool, count: int) -> Callable:
    """Each anchor's best rows of one task, of its own label or of others."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = sent()
        wanted = Wanted(anchors["low"], anchors["high"], count)
        for batch in batches:
            if not len(batch) or not len(anchors["vec_id"]):
                continue
            rows = _table(batch)
            near = rows["angles"].argmin(axis=1)
            order = np.lexsort((rows["angles"][np.arange(len(near)), near], near))
            for lo in range(0, len(order), WINDOW):
                part = order[lo:lo + WINDOW]
                part = part[np.argsort(rows["vec_id"][part], kind="stable")]
                own = {name: values[part] for name, values in rows.items()}
                for start in range(0, len(anchors["vec_id"]), BLOCK):
                    _meet(wanted, anchors, slice(start, start + BLOCK), own, same_label)
        at, kind, place = np.nonzero(wanted.scores != NONE)
        yield pa.record_batch({"anchor_id": anchors["vec_id"][at], "kind": kind.astype(np.int32),
                               "vec_id": wanted.ids[at, kind, place], "score": wanted.scores[at, kind, place]})
    return task


def _meet(wanted: Wanted, anchors: dict, block: slice, rows: dict, same_label: bool) -> None:
    norms, spread = rows["norm"], rows["angles"]
    low, high = score_bounds(anchors["angles"][block], anchors["norm"][block], spread.min(axis=0), spread.max(axis=0),
                             norms.min(), norms.max())
    at = np.flatnonzero(wanted.open(low, high, block)) + block.start
    if at.size:
        bound = float(anchors["norm"][at].max() * norms.max())
        scores = _scores(anchors["vector"][at], rows["vector"], bound)
        fits = (anchors["label"][at, None] == rows["label"]) == same_label
        if same_label:
            fits &= anchors["vec_id"][at, None] != rows["vec_id"]
        wanted.offer(at, np.where(fits, scores, NONE), rows["vec_id"], bound)


def _first(found: DataFrame, count: int, *keys: str) -> DataFrame:
    """``found`` with ``rank``, up to ``count`` rows per key."""
    by_score = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count)


def _stored_angles(references: np.ndarray) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["vector"])
            norms = np.linalg.norm(vectors, axis=1)
            found = angles(vectors, norms, references).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, max(1, found.shape[1]), dtype=np.int32)[:len(batch) + 1], found.ravel())
            yield pa.record_batch([*batch.columns, pa.array(norms), lists], [*batch.schema.names, "norm", "angles"])
    return task


def prepared(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector, norm, angles`` of the rows that take part, stored.

    Components are multiplied by ``scale`` and rounded down.  Rows with a null label or vector, a null or
    non-finite component, or another length than most take no part.  The references are the rows
    with the smallest hashes; they move work, not results.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    whole = rows.where(F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False)))
    width = whole.agg(F.mode(F.size("vector"))).first()[0] or 0
    rows = (whole.where((F.size("vector") == width) & (F.size("vector") > 0))
            .select("vec_id", F.col("label").cast("long").alias("label"), F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")))
    chosen = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).collect()], float).reshape(-1, max(1, width))
    lengths = np.linalg.norm(chosen, axis=1)
    references = chosen[lengths > 0] / lengths[lengths > 0, None]
    if not len(references):
        references = np.eye(1, max(1, width))
    return store(rows.mapInArrow(_stored_angles(references), "vec_id long, label long, vector array<long>, norm double, angles array<float>"),
                 "vector-angles")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors of ``rows``.

    ``rows`` come from ``prepared``.  Positives are the ``positives`` best other rows of the anchor's label.
    Each has up to ``negatives`` rows of other labels: the best of those that score between the two
    percentages of its own score.  Higher scores come first, then smaller ids.
    """
    anchors = rows.where(is_anchor)
    parts = -(-anchors.count() // ANCHORS) or 1
    own_part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    context, found = rows.sparkSession.sparkContext, []
    columns = "anchor_id long, kind int, vec_id long, score long"
    for part in range(parts):
        own = _table(anchors.where(own_part == part).toArrow())
        count = len(own["vec_id"])
        own |= {"low": np.full((count, 1), NONE + 1), "high": np.full((count, 1), -NONE - 1)}
        first = context.broadcast(own)
        near = store(_first(rows.mapInArrow(_searched(lambda sent=first: sent.value, True, positives), columns), positives, "anchor_id"), "positives")
        scores = near.select("anchor_id", "rank", "score").toArrow()
        order = np.argsort(own["vec_id"])
        at = order[np.searchsorted(own["vec_id"], scores["anchor_id"].to_numpy(), sorter=order)] if count else order
        kind, score = scores["rank"].to_numpy() - 1, scores["score"].to_numpy()
        low, high = np.full((count, positives), 1), np.zeros((count, positives), np.int64)
        low[at, kind], high[at, kind] = -(-window[0] * score // 100), window[1] * score // 100
        second = context.broadcast({**own, "low": low, "high": high})
        hard = _first(rows.mapInArrow(_searched(lambda sent=second: sent.value, False, negatives), columns), negatives, "anchor_id", "kind")
        found.append(store(
            hard.select("anchor_id", (F.col("kind") + 1).alias("place"), F.col("rank").cast("int").alias("rank"),
                        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                              F.col("score").alias("positive_score")), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives"))
    return reduce(DataFrame.unionByName, found)
