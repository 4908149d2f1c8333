"""Documents whose word shingles overlap: a set-similarity join by chosen paths.

Each text is the set of its five-word shingles, and two texts are linked when the Jaccard
similarity of their sets is at least 0.8.  The join never pairs all documents:

1. Exact copies become one text with a count.  A text without words links to nothing else.
2. Every text gets a sketch of 128 minimum hashes; each (position, value) is a token.
3. A run samples tokens by a hash of the path so far.  Texts that share a sampled token
   follow the same path into the same bucket.  Buckets above ``bucket_size`` are split again
   by further tokens; small ones are compared by brute force on the sketches.  Runs repeat
   until a pair at the threshold meets with probability ``recall``.
4. Texts that may be similar form candidate groups, in which the whole shingle sets are
   compared exactly.  A large group is compared block against block in many tasks, so no task
   holds a whole group, and only counts and one link per text leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm.storage import documents, free_name, store
from sheetflow.llm.text_arrays import SMALL, U64, mix, pieces, shingles, utf8
from sheetflow.operators.components import connected_components

COORDINATES = 128
#: Texts that share a passage but little else seldom share two sampled tokens, so buckets start there.
MIN_DEPTH, MAX_DEPTH = 2, 4
#: How far below the threshold a sketch may estimate a pair that is still compared exactly:
#: four standard deviations at 128 coordinates.
SLACK = 0.14

_FACTORS = np.random.default_rng(7).integers(1, 1 << 32, (2, COORDINATES), np.uint32) | np.uint32(1)


def runs_for(recall: float, threshold: float, depth: int = MAX_DEPTH) -> int:
    """Runs after which a pair at ``threshold`` shares a path of ``depth`` tokens with ``recall``.

    A node samples 1 / threshold tokens on average, so one shared token; the chance that some
    shared path survives follows a branching process.
    """
    alive = 1.0
    for _ in range(depth):
        alive = 1 - math.exp(-alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def sketch(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``(texts, COORDINATES)`` 16-bit minimum hashes; texts without shingles get zeros."""
    out = np.zeros((len(first) - 1, COORDINATES), np.uint16)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        low = (hashes >> U64(32)).astype(np.uint32)
        for i in range(COORDINATES):
            value = low * _FACTORS[0, i]
            value ^= value >> np.uint32(15)
            value *= _FACTORS[1, i]
            out[filled, i] = np.minimum.reduceat(value, first[filled]).astype(np.uint16)
    return out


def sampled(paths: np.ndarray, sketches: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that each row samples at its path: row indexes and the longer paths."""
    tokens = sketches.astype(U64) + (np.arange(COORDINATES, dtype=U64) << U64(16))
    draw = mix(mix(tokens) ^ paths[:, None])
    row, at = np.nonzero(draw < U64(int(2**64 / (threshold * COORDINATES))))
    return row, mix(draw[row, at] + U64(1))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroups sorted batches so that no table ends inside a run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch[k][-1] for k in keys]
        same = np.ones(batch.num_rows, bool)
        for k, v in zip(keys, last):
            same &= batch[k].to_numpy(zero_copy_only=False) == v.as_py()
        cut = int(np.argmax(same))
        if cut == 0 and held and any(held[-1][k][-1] != v for k, v in zip(keys, last)):
            yield pa.Table.from_batches(held)
            held = []
        elif cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Where runs of equal values start in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def joined_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the links."""
    label = np.arange(n)
    while len(left):
        before = label.copy()
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
        label = label[label]
        if (before == label).all():
            break
    return label


def in_blocks(members: DataFrame, key: str, block: int) -> DataFrame:
    """Deals groups of more than ``block`` rows to pairs of blocks; every pair of rows meets once.

    ``members`` has the group's row count in ``size``.  Adds ``lower`` and ``upper``, the two
    blocks that meet, and ``side``, true for rows of the upper one.
    """
    blocks = F.ceil(F.col("size") / block)
    mine, other = F.col("mine"), F.col("other")
    return (members.withColumn("mine", F.pmod(F.xxhash64("row", key), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("lower", F.least(mine, other)).withColumn("upper", F.greatest(mine, other))
            .withColumn("side", (mine == F.col("upper")) & (mine != F.col("lower")))
            .drop("mine", "other", "size"))


def _sketched(threshold: float, runs: int) -> Callable:
    seeds = mix(np.arange(1, runs + 1, dtype=U64))

    def task(batches: Iterator[pa.RecordBatch], size: int = 5) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for lo, hi in pieces(offsets, SMALL):
                part = offsets[lo:hi + 1]
                hashes, first = shingles(data[part[0]:part[-1]], part - part[0], size)
                drawn = sketch(hashes, first)
                filled = np.diff(first) > 0
                rows, paths = [], []
                for seed in seeds:
                    row, path = np.arange(hi - lo), np.full(hi - lo, seed)
                    for _ in range(MIN_DEPTH):
                        longer, path = sampled(path, drawn[row], threshold)
                        row = row[longer]
                    rows.append(row[filled[row]])
                    paths.append(path[filled[row]])
                row, path = np.concatenate(rows), np.concatenate(paths)
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(hi - lo + 1)).astype(np.int32)
                yield pa.record_batch({
                    "row": batch["row"].slice(lo, hi - lo), "doc_id": batch["doc_id"].slice(lo, hi - lo),
                    "copy_key": batch["copy_key"].slice(lo, hi - lo),
                    "sketch": pa.array([r.tobytes() for r in drawn], pa.binary()),
                    "paths": pa.ListArray.from_arrays(ends, path[order].view(np.int64))})
    return task


def _next_paths(threshold: float) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, path = sampled(batch["path"].to_numpy().view(U64), _matrix(batch["sketch"]), threshold)
                yield pa.record_batch({"path": path.view(np.int64), "row": batch["row"].to_numpy()[row]})
    return task


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, COORDINATES)


def _likely_links(least: float) -> Callable:
    """Compares the sketches of each bucket; returns every linked row with its group's first row."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["path", "lower", "upper"]):
            keys = [table[k].to_numpy() for k in ("path", "lower", "upper")]
            row, side, drawn = table["row"].to_numpy(), table["side"].to_numpy(), _matrix(table["sketch"])
            crossed = keys[1] != keys[2]
            starts = group_starts(keys)
            size = np.diff(np.append(starts, len(row)))
            left_in_group = np.repeat(starts + size, size) - np.arange(len(row))
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for step in range(1, int(size.max())):
                i = np.flatnonzero(left_in_group > step)
                i = i[~crossed[i] | (side[i] != side[i + step])]
                for part in np.array_split(i, len(i) // 20_000 + 1):
                    near = np.count_nonzero(drawn[part] == drawn[part + step], axis=1) >= least * COORDINATES
                    found.append((part[near], part[near] + step))
            if found:
                left, right = (np.concatenate(x) for x in zip(*found))
                label = joined_labels(len(row), left, right)
                linked = np.unique(np.concatenate([left, right]))
                yield pa.record_batch({"node": row[linked], "key": row[label[linked]]})
    return task


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int = 5) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for lo, hi in pieces(offsets, SMALL):
            part = offsets[lo:hi + 1]
            hashes, first = shingles(data[part[0]:part[-1]], part - part[0], size)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            rest = {k: batch[k].slice(lo, hi - lo) for k in ("row", "group", "copies")}
            yield pa.record_batch({**rest, "shingles": pa.array(sets, pa.binary())})


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each pair of sets has in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    kept = common[column]
    owner, column = owner[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float64)
    for lo in range(0, int(common.sum()), columns):
        a, b = np.searchsorted(column, [lo, lo + columns])
        present = np.zeros((len(sets), columns), np.float32)
        present[owner[a:b], column[a:b] - lo] = 1
        out += present @ present.T
    return out.astype(np.int64)


def _exact_links(threshold: float) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["group", "lower", "upper"]):
            keys = [table[k].to_numpy() for k in ("group", "lower", "upper")]
            row, side, copies = (table[k].to_numpy() for k in ("row", "side", "copies"))
            sets = [np.frombuffer(s, U64) for s in table["shingles"].to_pylist()]
            starts = group_starts(keys)
            links, root = np.zeros(len(row), np.int64), row.copy()
            for a, b in zip(starts, np.append(starts[1:], len(row))):
                shared = shared_counts(sets[a:b])
                length = np.diag(shared) * 0 + np.array([len(s) for s in sets[a:b]])
                near = shared >= threshold * (length[:, None] + length - shared) - 1e-9
                np.fill_diagonal(near, False)
                if keys[1][a] != keys[2][a]:
                    near &= side[a:b, None] != side[a:b]
                links[a:b] = near @ copies[a:b]
                root[a:b] = row[a:b][joined_labels(b - a, *np.nonzero(np.triu(near)))]
            yield pa.record_batch({"row": row, "key": root, "links": links})
    return task


def similarity_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99,
                       bucket_size: int = 1000) -> DataFrame:
    """``row, doc_id, class_id, links, stays`` for every row of ``docs`` (``doc_id, text``).

    ``class_id`` is the doc_id of the one member for which ``stays`` is true; classes are the
    connected components of the links.  ``links`` counts the other documents at or above the
    threshold, exact copies included.  Null and empty texts, and texts of white space only,
    are similar only to exact copies of themselves.  Rows that repeat a doc_id are documents
    of their own.  Other columns are ignored.  ``row`` numbers the rows in the order of the
    scan, so ``docs`` has to be a stored table.
    """
    numbered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                           F.monotonically_increasing_id().alias("row"))
    sketches = store(numbered.withColumn("copy_key", F.md5("text")).mapInArrow(
        _sketched(threshold, runs_for(recall, threshold)),
        "row long, doc_id long, copy_key string, sketch binary, paths array<long>"), "sketches")
    texts = store(sketches.groupBy("copy_key").agg(F.min("row").alias("row"), F.count("*").alias("copies")), "texts")
    single = sketches.join(texts.select("row"), "row", "left_semi")

    active = single.select("row", F.explode("paths").alias("path"))
    buckets = None
    for depth in range(MIN_DEPTH, MAX_DEPTH + 1):
        sizes = active.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        sized = store(active.join(sizes, "path"), f"paths-{depth}")
        done = sized if depth == MAX_DEPTH else sized.where(F.col("size") <= bucket_size)
        buckets = done if buckets is None else buckets.unionByName(done)
        large = sized.where(F.col("size") > bucket_size)
        if depth == MAX_DEPTH or large.isEmpty():
            break
        active = (large.select("row", "path").join(single.select("row", "sketch"), "row")
                  .mapInArrow(_next_paths(threshold), "path long, row long"))

    likely = store(in_blocks(buckets, "path", bucket_size)
                   .join(single.select("row", "sketch"), "row")
                   .repartition("path", "lower", "upper").sortWithinPartitions("path", "lower", "upper")
                   .mapInArrow(_likely_links(threshold - SLACK), "node long, key long"), "likely").distinct()
    groups = connected_components(likely.select("node").distinct(), likely)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = groups.join(texts, groups.node == texts.row).select("row", F.col("component").alias("group"), "copies")
    sets = (numbered.select("row", "text").join(members, "row")
            .mapInArrow(_shingle_sets, "row long, group long, copies long, shingles binary"))
    # A task's matrices grow with the square of the block, so whole sets meet in smaller blocks than sketches.
    exact = store(in_blocks(sets.join(sizes.withColumnRenamed("component", "group"), "group"), "group", bucket_size // 2)
                  .repartition("group", "lower", "upper").sortWithinPartitions("group", "lower", "upper")
                  .mapInArrow(_exact_links(threshold), "row long, key long, links long"), "links")
    memberships = exact.select(F.col("row").alias("node"), "key").distinct()
    classes = connected_components(memberships.select("node").distinct(), memberships)
    linked = exact.groupBy("row").agg(F.sum("links").alias("links"))
    found = (texts.join(linked, "row", "left")
             .join(classes.select(F.col("node").alias("row"), "component"), "row", "left")
             .select("copy_key", F.coalesce("component", "row").alias("first"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    names = sketches.select(F.col("row").alias("first"), F.col("doc_id").alias("class_id"))
    return (sketches.select("row", "doc_id", "copy_key").join(found.join(names, "first"), "copy_key")
            .select("row", "doc_id", "class_id", "links", (F.col("row") == F.col("first")).alias("stays")))


def one_per_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each similarity class is kept, with all their columns."""
    row = free_name(docs, "_row")
    kept = similarity_classes(docs).where("stays").select(F.col("row").alias(row))
    return docs.withColumn(row, F.monotonically_increasing_id()).join(kept, row, "left_semi").drop(row)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity class and number of links of every document."""
    return similarity_classes(documents(spark, tables_dir)).select("doc_id", "class_id", "links")
