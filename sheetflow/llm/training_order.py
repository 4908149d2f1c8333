"""Writes a corpus as token-id shards in training order.

The corpus is one stream of token ids: those of each text, then the end id, which is the first one
that the vocabulary leaves free.  Ids are little-endian unsigned 16-bit integers.  Every text is
encoded once and its ids are stored; the stream is cut into sequences of equally many ids.  A keyed Feistel permutation,
walked until it lands inside the range, gives every sequence its slot; it needs no table, no
sort and no state, and its inverse tells which sequence a slot holds.  Slots are dealt by
range to shard files.  Every sequence has the same stride, so a trainer reads shards from front
to back and resumes at any slot by a seek.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm.byte_bpe import Vocabulary, rank_file, with_ids
from sheetflow.llm.storage import as_uri, documents, store
from sheetflow.llm.text_arrays import U64, mix
from sheetflow.session import new_run_dir

ID_BYTES = 2
#: Ids are stored and shuffled compressed; only the shards hold them as they are.
STORED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6"}
ROUNDS = 6
#: Rows that follow each other in the stream: those of one block of an input file, in one block of the stored ids.
UNIT = ["file", "block", "ids_file", "ids_block"]


class SlotOrder:
    """A keyed permutation of ``range(size)``."""

    def __init__(self, size: int, key: int):
        self.size = size
        self._half = U64(max(1, ((max(size, 2) - 1).bit_length() + 1) // 2))
        self._mask = U64((1 << int(self._half)) - 1)
        self._keys = mix(np.arange(1, ROUNDS + 1, dtype=U64) + U64(key * 0x9E3779B97F4A7C15 % 2**64))

    def _once(self, x: np.ndarray, keys: np.ndarray) -> np.ndarray:
        left, right = x >> self._half, x & self._mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & self._mask)
        return right << self._half | left

    def _walk(self, x: np.ndarray, keys: np.ndarray) -> np.ndarray:
        x = self._once(x.astype(U64), keys)
        while (out := np.flatnonzero(x >= U64(self.size))).size:
            x[out] = self._once(x[out], keys)
        return x.astype(np.int64)

    def slots(self, sequences: np.ndarray) -> np.ndarray:
        return self._walk(sequences, self._keys)

    def sequences(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, self._keys[::-1])


def end_id(path: str) -> int:
    """The id that ends every text: the first one above those of the rank file ``path``."""
    with open(path, "rb") as file:
        end = max(Vocabulary.of(file.read()).tokens) + 1
    if end >= 1 << 8 * ID_BYTES:
        raise ValueError(f"token ids up to {end} do not fit {ID_BYTES} bytes")
    return end


def _cut(length: int, per_shard: int, order: SlotOrder, starts: dict[tuple, int], end: bytes) -> Callable:
    """Cuts the ids of texts where sequences end; each piece knows its slot."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, at = None, 0
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            content = batch["ids"].to_pylist()
            size = np.array([len(ids) // ID_BYTES + 1 for ids in content], np.int64)
            place = np.zeros(len(size), np.int64)
            for i, own in enumerate(zip(*(batch[k].to_pylist() for k in UNIT))):
                if own != block:
                    block, at = own, starts[own]
                place[i] = at
                at += size[i]
            first, last = place // length, (place + size - 1) // length
            count = last - first + 1
            doc = np.repeat(np.arange(len(size)), count)
            sequence = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            begin = np.maximum(sequence * length - place[doc], 0)
            stop = np.minimum((sequence + 1) * length - place[doc], size[doc])
            cut = [pack(content[d][a * ID_BYTES:b * ID_BYTES] + (end if b == size[d] else b""))
                   for d, a, b in zip(doc.tolist(), begin.tolist(), stop.tolist())]
            slot = order.slots(sequence)
            yield pa.record_batch({
                "shard": (slot // per_shard).astype(np.int32), "slot": slot, "sequence": sequence,
                "part": (place[doc] + begin) % length, "doc_id": batch["doc_id"].take(pa.array(doc)),
                "ids": pa.array(cut, pa.binary())})
    return task


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _write(folder: str, stride: int, per_shard: int, end: bytes) -> Callable:
    """Writes sorted pieces one after the other; a shard gets its name when it is complete."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        shard, out, temporary, done = None, None, "", 0
        slot, entry, entries = None, None, []
        unpack = zstandard.ZstdDecompressor().decompress

        def close() -> None:
            if out is not None:
                out.write(end * (-done % stride // ID_BYTES))
                out.close()
                files.move(temporary, f"{path}/{shard_name(shard)}")

        for batch in batches:
            columns = [batch[k].to_pylist() for k in ("shard", "slot", "sequence", "doc_id", "ids")]
            for own, at, sequence, doc_id, ids in zip(*columns):
                if own != shard:
                    close()
                    shard, done, temporary = own, 0, f"{path}/_{uuid.uuid4().hex}.part"
                    out = files.open_output_stream(temporary)
                if at != slot:
                    if entry:
                        entries.append(entry)
                    done += -done % stride and out.write(end * (-done % stride // ID_BYTES))
                    slot, entry = at, (at, sequence, own, at % per_shard * stride, [])
                entry[4].append(doc_id)
                ids = unpack(ids)
                out.write(ids)
                done += len(ids)
            if len(entries) >= 1000:
                yield _entries(entries)
                entries = []
        close()
        yield _entries(entries + [entry] * (entry is not None))
    return task


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"slot": pa.int64(), "sequence": pa.int64(), "shard": pa.int32(), "offset": pa.int64(),
             "doc_ids": pa.list_(pa.int64())}
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def write_training_order(docs: DataFrame, folder: str, key: int = 1, length: int = 2048,
                         shard_bytes: int = 16 << 20, ranks: str | None = None) -> DataFrame:
    """Writes ``docs`` (``doc_id, text``) under the URI ``folder``; returns one row per sequence.

    Rows are ``slot, sequence, shard, offset, doc_ids``: where a sequence of ``length`` ids is, in
    bytes, and whose text it holds.  ``docs`` has to be read from Parquet files without a shuffle in
    between: the stream follows the files by path and their rows in order, so a task that runs
    again, or a second run, writes the same shards.  A null text is empty and takes its end id
    only.  The last sequence is filled up with end ids.  ``ranks`` is the vocabulary's rank file,
    by default that of ``byte_bpe``.
    """
    ranks = ranks or rank_file()
    end = end_id(ranks).to_bytes(ID_BYTES, "little")
    encoded = store(with_ids(docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("block")), ranks, id_bytes=ID_BYTES)
                    .drop("text"), "token-ids", **STORED)
    placed = encoded.select("doc_id", "ids", "file", "block", F.col("_metadata.file_path").alias("ids_file"),
                            F.col("_metadata.file_block_start").alias("ids_block"))
    blocks = sorted(placed.groupBy(*UNIT).agg(F.sum((F.octet_length("ids") / ID_BYTES + 1).cast("long"))).collect())
    starts, total = {}, 0
    for *unit, size in blocks:
        starts[tuple(unit)] = total
        total += size
    sequences = -(-total // length)
    stride = length * ID_BYTES
    per_shard = max(1, shard_bytes // stride)
    pieces = placed.mapInArrow(_cut(length, per_shard, SlotOrder(sequences, key), starts, end),
                               "shard int, slot long, sequence long, part long, doc_id long, ids binary")
    return store(pieces.repartitionById(max(1, -(-sequences // per_shard)), F.col("shard"))
                 .sortWithinPartitions("shard", "slot", "part")
                 .mapInArrow(_write(folder, stride, per_shard, end),
                             "slot long, sequence long, shard int, offset long, doc_ids array<long>"), "slots")


def read_slots(folder: str, start: int, count: int, length: int = 2048, shard_bytes: int = 16 << 20) -> Iterator[np.ndarray]:
    """The token ids of ``count`` slots from ``start`` on, in training order."""
    files, path = fs.FileSystem.from_uri(folder)
    stride = length * ID_BYTES
    per_shard = max(1, shard_bytes // stride)
    while count > 0:
        shard, at = divmod(start, per_shard)
        take = min(count, per_shard - at)
        with files.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(at * stride)
            for _ in range(take):
                yield np.frombuffer(file.read(stride), "<u2")
        start, count = start + take, count - take


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of all documents in training order; one row per sequence."""
    return write_training_order(documents(spark, tables_dir), as_uri(new_run_dir(spark, "training-order")))
