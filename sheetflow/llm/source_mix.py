"""Mixing sources to target weights: how often each document is taken, by pivotal rounding.

The targets share out as many words as the corpus has.  A source takes at most three times its
own words, and what is above that is shared among the others by weight.  Within a source every
document starts with the same share of copies, target / size.  Its whole part is certain; the
fraction is rounded:

* Two documents with fractions left meet, and words move from one to the other until one of
  them has no fraction.  A draw decides the direction, with odds that keep every document's
  expected share.  The words of the source never change.
* Documents meet in blocks of a source, in parallel.  Each block leaves one document with a
  fraction at most, and those meet in the next level of a tree until each source has one.
* That last document is taken in part.

Draws depend on the rows and ``seed`` only, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetflow.llm.storage import documents, free_name, store

MOST = 3
BLOCK = 10_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source_no, source, source_size, target, n_rows`` of each source, from ``source, size``.

    Weights 1, 2, 3 repeat over the sources by code point, null last.
    """
    every = Window.partitionBy()
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
              .withColumn("source_no", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
              .withColumn("full_at", MOST * F.col("source_size") / F.col("weight")))
    fullest = every.orderBy("full_at", "source_no")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(MOST * F.col("source_size")).over(before), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    whole = fullest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first(F.when(F.col("per_weight") <= F.col("full_at"), F.col("per_weight")), True).over(whole)
    return (totals.withColumn("per_weight", left / weights).withColumn("level", level)
            .withColumn("target", F.least(F.col("level") * F.col("weight"), MOST * F.col("source_size").cast("double")))
            .select("source_no", "source", "source_size", "target", "n_rows"))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs the fractions of each sorted block; one document at most keeps a fraction."""
    block, held = None, None
    for batch in batches:
        done: list[tuple] = []
        for source, node, row, size, part, draw in zip(*(batch[k].to_pylist() for k in (
                "source_no", "node", "row", "size", "part", "draw"))):
            if (source, node) != block:
                if held:
                    done.append(held)
                block, held = (source, node), None
            one = (source, node, row, size, part, draw)
            if not 0 < part < size:
                done.append(one)
                continue
            if held is None:
                held = one
                continue
            to_held = min(held[3] - held[4], part)
            from_held = min(held[4], size - part)
            chance = ((held[5] ^ draw) & 0xFFFFFFFFFFFF) / 2.0**48
            moved = to_held if chance * (to_held + from_held) < from_held else -from_held
            pair = [(*held[:4], _settled(held[4] + moved, held[3]), held[5]),
                    (*one[:4], _settled(part - moved, size), draw)]
            open_ = [p for p in pair if 0 < p[4] < p[3]]
            done += [p for p in pair if not 0 < p[4] < p[3]]
            held = open_[0] if open_ else None
        yield _parts(done)
    if held:
        yield _parts([held])


def _settled(part: float, size: int) -> float:
    """``part`` without the rounding error of the additions."""
    return 0.0 if part < 1e-6 else float(size) if part > size - 1e-6 else part


def _parts(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 6
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                           ["source_no", "node", "row", "size", "part", "draw"])


def mixed(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``_row, doc_id, size, source_size, target, copies, part`` for every row of ``docs``.

    A document is taken ``copies`` times whole and ``part`` words once more; only one document
    of a source has both ends open.  Documents without words have one copy, which adds none.
    ``docs`` (``doc_id, text, source``) has to be a stored table, since ``_row`` numbers its
    rows in scan order.  Equal rows are interchangeable.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = store(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", words.alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")), "sizes")
    targets = store(source_targets(sized), "targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (sized.join(targets, sized.source.eqNullSafe(targets.source))
               .select("row", "doc_id", "size", "source_size", "target", "source_no", "draw",
                       F.floor(share + 1e-12).alias("whole"), F.greatest(share - F.floor(share + 1e-12), F.lit(0.0)).alias("rest"),
                       F.pmod("draw", F.ceil(F.col("n_rows") / BLOCK)).alias("node")))
    level = planned.select("source_no", "node", "row", "size", (F.col("rest") * F.col("size")).alias("part"), "draw")
    schema = "source_no int, node long, row long, size long, part double, draw long"
    settled = []
    while True:
        met = store(level.repartition("source_no", "node").sortWithinPartitions("source_no", "node", "draw", "row")
                    .mapInArrow(_meet, schema), "parts")
        is_open = (F.col("part") > 0) & (F.col("part") < F.col("size"))
        if not met.where(is_open & (F.col("node") > 0)).limit(1).count():
            settled.append(met)
            break
        settled.append(met.where(~is_open))
        level = met.where(is_open).withColumn("node", F.floor(F.col("node") / BLOCK))
    parts = settled[0]
    for more in settled[1:]:
        parts = parts.unionByName(more)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + (F.col("part") >= F.col("size")).cast("int"))
    return (planned.join(parts.select("row", "part"), "row")
            .select(F.col("row").alias("_row"), "doc_id", "size", "source_size", "target", copies.cast("long").alias("copies"),
                    F.when(F.col("part") < F.col("size"), F.round("part")).otherwise(0).cast("long").alias("part")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; a part counts from one half on.

    Other columns are kept as they are.
    """
    row, copies, copy = (free_name(docs, name) for name in ("_row", "_copies", "_copy"))
    taken = F.col("copies") + (2 * F.col("part") >= F.greatest("size", F.lit(1))).cast("int")
    plan = mixed(docs).select(F.col("_row").alias(row), taken.alias(copies)).where(F.col(copies) > 0)
    return (docs.withColumn(row, F.monotonically_increasing_id()).join(plan, row)
            .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), copies))).drop(row, copies, copy))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixed(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))
