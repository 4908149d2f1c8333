"""Near-duplicate embeddings: small-world graphs per shard, searched from every shard.

Vectors are dealt to shards of about ``SHARD_ROWS``.  A shard gathers vectors into balls: each is
within half the linking angle of the ball's first one, so all of a ball are linked with each other.
Only the first ones enter the shard's graph, so that thousands of copies neither crowd it nor have to
be paired.  The graph's beam is doubled until an audit passes: slightly turned copies of known
vectors have to lead back to them.

Every ball then looks for balls of every shard.  Two angles and the distance decide most pairs of
balls whole; the vectors of the others are compared one by one.  Cosines are taken in double
precision from the stored vectors.  Links join balls into components.

Graphs are files in the shared work folder.  A task that runs again writes or reads the same ones.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm.small_world import SmallWorld
from sheetflow.llm.storage import as_uri, store
from sheetflow.operators.components import connected_components
from sheetflow.session import new_run_dir, ship_package

SHARD_ROWS = 16384
#: Each shard's balls search in so many tasks per other shard.
SLICES = 4
#: Nodes to find for each vector that enters a graph, and the first beam of searches.
BUILD_BEAM, BEAM = 32, 16
#: Vectors that an audit turns, and the share that has to be found again.
AUDITED, RECALL = 512, 0.99
#: Angles closer than this to a bound are settled by comparing vectors.
SLACK = 1e-6


def units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length, however large or small they are."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Shard:
    """Balls of vectors and the graph of their first ones.

    ``ids`` and ``vectors`` are ordered by ball; ball k has those from ``starts[k]`` to ``starts[k + 1]``,
    its first vector leading.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, angle: float):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], units(vectors[order])
        small = vectors.astype(np.float32)
        near = np.cos(angle / 2 - SLACK)
        self.graph = SmallWorld(np.zeros_like(small))
        lead = np.zeros(0, np.int64)
        ball = np.full(len(ids), -1)
        at = 0
        while at < len(ids):
            rows = np.arange(at, min(len(ids), at + min(max(64, len(lead)), 1024)))
            found = self.graph.descend(small[rows], BUILD_BEAM) if len(lead) else None
            if found:
                best = found[-1][0][:, 0]
                close = np.einsum("ij,ij->i", vectors[rows], vectors[lead[np.maximum(best, 0)]]) >= near
                ball[rows[close]] = best[close]
            free = np.flatnonzero(ball[rows] < 0)
            among = vectors[rows[free]] @ vectors[rows[free]].T >= near
            leads = []
            for k in range(len(free)):
                if ball[rows[free[k]]] < 0:
                    own = rows[free[among[k]]]
                    ball[own[ball[own] < 0]] = len(lead) + len(leads)
                    leads.append(free[k])
            self.graph.vectors[len(lead):len(lead) + len(leads)] = small[rows[leads]]
            if leads:
                self.graph.add(len(leads), found and [(nodes[leads], cosines[leads]) for nodes, cosines in found])
            lead = np.append(lead, rows[leads])
            at += len(rows)
        place = np.argsort(ball, kind="stable")
        self.ids, self.vectors = ids[place], vectors[place]
        self.starts = np.searchsorted(ball[place], np.arange(len(lead) + 1))
        self.sizes = np.diff(self.starts)
        cosines = np.einsum("ij,ij->i", self.vectors, vectors[lead[ball[place]]])
        self.radius = np.maximum.reduceat(np.arccos(np.minimum(cosines, 1)), self.starts[:-1])
        self.radius[self.sizes == 1] = 0
        self.names = self.ids[self.starts[:-1]]
        self.beam = self._audited(angle)

    def _audited(self, angle: float) -> int:
        """The first beam that finds enough known vectors from others at ``angle`` to them."""
        known = np.unique(np.linspace(0, self.graph.size - 1, AUDITED).astype(int))
        vectors = self.graph.vectors[known]
        aside = np.random.default_rng(len(self.ids)).normal(size=vectors.shape)
        aside -= np.einsum("ij,ij->i", aside, vectors)[:, None] * vectors
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        turned = (np.cos(angle) * vectors + np.sin(angle) * aside).astype(np.float32)
        beam = BEAM
        while beam < self.graph.size and (self.graph.search(turned, beam)[0] == known[:, None]).any(axis=1).mean() < RECALL:
            beam *= 2
        return beam

    def within(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a ball whose first vector has at least the query's ``least`` cosine."""
        rows, beam, found = np.arange(len(queries)), self.beam, []
        while rows.size:
            nodes, near = self.graph.search(queries[rows], beam)
            full = (near[:, -1] >= least[rows]) & (beam < self.graph.size)
            row, at = np.nonzero((near >= least[rows][:, None]) & ~full[:, None])
            found.append((rows[row], nodes[row, at]))
            rows, beam = rows[full], beam * 2
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (rows, rows)

    def save(self, path: str) -> None:
        """The file gets its name when it is complete."""
        content = io.BytesIO()
        np.savez(content, ids=self.ids, vectors=self.vectors, starts=self.starts, radius=self.radius, beam=self.beam,
                 **{f"links{k}": links for k, links in enumerate(self.graph.links)})
        files, to = fs.FileSystem.from_uri(path)
        files.create_dir(to.rsplit("/", 1)[0], recursive=True)
        part = f"{to}-{uuid.uuid4().hex}"
        with files.open_output_stream(part) as out:
            out.write(content.getbuffer())
        files.move(part, to)

    @classmethod
    def load(cls, path: str) -> Shard:
        files, at = fs.FileSystem.from_uri(path)
        with files.open_input_file(at) as file:
            held = np.load(io.BytesIO(file.read()))
        own = cls.__new__(cls)
        own.ids, own.vectors, own.starts, own.radius, own.beam = (held[k] for k in ("ids", "vectors", "starts", "radius", "beam"))
        own.beam, own.sizes, own.names = int(own.beam), np.diff(own.starts), own.ids[own.starts[:-1]]
        own.graph = SmallWorld.of(own.vectors[own.starts[:-1]].astype(np.float32),
                                  [held[f"links{k}"] for k in range(sum(name.startswith("links") for name in held))])
        return own


_BALLS = "shard int, vec_id long, ball long, size long"
_LINKS = "ball long, size long, other long, vec_id long, n long"


def _built(folder: str, angle: float) -> Callable:
    """Builds the shards of one partition; returns the ball of each vector and the ball's size."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        numbers = rows["shard"].to_numpy()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        for number in np.unique(numbers):
            own = numbers == number
            shard = Shard(rows["vec_id"].to_numpy()[own], vectors[own], angle)
            shard.save(f"{folder}/{number}.npz")
            yield pa.record_batch({"shard": np.full(len(shard.ids), number), "vec_id": shard.ids, "ball": np.repeat(shard.names, shard.sizes),
                                   "size": np.repeat(shard.sizes, shard.sizes)})
    return task


def linked_balls(a: Shard, b: Shard, same: bool, part: slice, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links between balls of two shards, told from both sides.

    A row without ``vec_id`` links all of ``ball`` with ``n`` vectors of ``other``; one with it, only that vector.
    """
    angle = np.arccos(cosine)
    own = np.arange(len(a.names))[part]
    lead = a.vectors[a.starts[own]]
    reach = np.minimum(angle + a.radius[own] + b.radius.max(initial=0) + SLACK, np.pi)
    query, node = b.within(lead.astype(np.float32), np.cos(reach) - 1e-5)
    ball = own[query]
    if same:
        ball, node = ball[ball < node], node[ball < node]
    cosines = np.einsum("ij,ij->i", a.vectors[a.starts[ball]], b.vectors[b.starts[node]])
    apart, spread = np.arccos(np.clip(cosines, -1, 1)), a.radius[ball] + b.radius[node]
    single = (a.sizes[ball] == 1) & (b.sizes[node] == 1)
    whole = np.where(single, cosines >= cosine, apart + spread <= angle - SLACK)
    for x, k, y, m in ((a, ball, b, node), (b, node, a, ball)):
        k, m = k[whole], m[whole]
        yield _link_rows(x.names[k], x.sizes[k], y.names[m], None, y.sizes[m])
    for k, m in zip(*(x[~single & ~whole & (apart - spread <= angle + SLACK)] for x in (ball, node))):
        left, right = slice(a.starts[k], a.starts[k + 1]), slice(b.starts[m], b.starts[m + 1])
        mine, theirs = np.zeros(a.sizes[k], np.int64), np.zeros(b.sizes[m], np.int64)
        step = max(1, (1 << 21) // len(theirs))
        for lo in range(0, len(mine), step):
            near = a.vectors[left][lo:lo + step] @ b.vectors[right].T >= cosine
            mine[lo:lo + step] = near.sum(axis=1)
            theirs += near.sum(axis=0)
        for x, own_ball, y, other, n, ids in ((a, k, b, m, mine, a.ids[left]), (b, m, a, k, theirs, b.ids[right])):
            met = n > 0
            count = int(met.sum())
            yield _link_rows(np.full(count, x.names[own_ball]), np.full(count, x.sizes[own_ball]),
                             np.full(count, y.names[other]), ids[met], n[met])


def _link_rows(ball: np.ndarray, size: np.ndarray, other: np.ndarray, vec_id: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"ball": ball, "size": size, "other": other,
                            "vec_id": pa.nulls(len(ball), pa.int64()) if vec_id is None else vec_id, "n": n})


def _linked(folder: str, cosine: float) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = lru_cache(2)(lambda number: Shard.load(f"{folder}/{number}.npz"))
        for batch in batches:
            for own, other, part in zip(*(c.to_pylist() for c in batch.columns)):
                yield from linked_balls(load(own), load(other), own == other, slice(part, None, SLICES), cosine)
    return task


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts other vectors with at least ``cosine``; a component has the smallest id that
    links lead to, and that vector is kept.  Vectors that are null, zero, of another length than most,
    or hold a null or non-finite number link with nothing.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    count, width = rows.agg(F.count("vector"), F.mode(F.size("vector"))).first()
    usable = F.coalesce((F.size("vector") == (width or 0)) & F.exists("vector", lambda x: x != 0)
                        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    shards = max(1, -(-count // shard_rows))
    folder = as_uri(new_run_dir(spark, "vector-graphs"))
    balls = store(rows.where(usable).select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
                  .repartitionById(shards, F.col("shard")).mapInArrow(_built(folder, float(np.arccos(cosine))), _BALLS), "vector-balls")
    built = F.broadcast(balls.select("shard").distinct())
    place, turn, tasks = F.col("id"), F.floor(F.col("id") / shards), shards * shards * SLICES
    links = store(spark.range(0, tasks, 1, min(tasks, 20_000))
                  .select(F.floor(turn / SLICES).cast("int").alias("own"), (place % shards).cast("int").alias("other"),
                          (turn % SLICES).cast("int").alias("part")).where("own >= other")
                  .join(built.withColumnRenamed("shard", "own"), "own", "left_semi")
                  .join(built.withColumnRenamed("shard", "other"), "other", "left_semi")
                  .select("own", "other", "part").mapInArrow(_linked(folder, cosine), _LINKS), "vector-links")
    return _summed(rows, usable, balls, links, count)


def _summed(rows: DataFrame, usable, balls: DataFrame, links: DataFrame, count: int) -> DataFrame:
    """Adds up links and components; balls of over a thousandth of the rows are joined by broadcast."""
    edges = links.select("ball", "other", F.concat_ws(" ", F.least("ball", "other"), F.greatest("ball", "other")).alias("key"))
    components = connected_components(edges.select(F.col("ball").alias("node")).distinct(), edges.select(F.col("ball").alias("node"), "key"))
    per_ball = (links.groupBy("ball").agg(F.max("size").alias("size"), F.sum(F.when(F.col("vec_id").isNull(), F.col("n"))).alias("whole"))
                .join(components.select(F.col("node").alias("ball"), "component"), "ball"))
    share = max(1000, count // 1000)
    large = F.col("size") > share
    joined = (balls.where(large).join(F.broadcast(per_ball.where(large).drop("size")), "ball", "left")
              .unionByName(balls.where(~large).join(per_ball.where(~large).drop("size"), "ball", "left")))
    single = links.where("vec_id is not null").groupBy("vec_id").agg(F.sum("n").alias("single"))
    none = F.lit(0)
    found = (joined.join(single, "vec_id", "left")
             .select("vec_id", (F.col("size") - 1 + F.coalesce("whole", none) + F.coalesce("single", none)).alias("n_links"),
                     F.coalesce("component", "ball").alias("component_id")))
    alone = rows.where(~usable).select("vec_id", none.cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    ship_package(spark)
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
