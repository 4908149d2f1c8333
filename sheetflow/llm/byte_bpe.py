"""Byte-level BPE with a queue of merge ranks, exact for given ranks and split pattern.

Texts are split where the kind of character changes, a whole block at once.  The distinct pre-tokens of
the block are merged together, end to end in one linked list of tokens.  First come rounds in which every
pre-token merges its lowest pair; they finish the short ones.  In those that are left, every neighbouring
pair that can merge waits in the bucket of its rank.  A two-level bitmap marks the buckets in use, so the
lowest rank is found with two find-first-set steps however much text is queued.  A bucket is merged as a
whole; entries whose pair has changed meanwhile are skipped, and where pairs overlap, the left one wins.
Merging only makes pairs of higher ranks, as a token's rank is above those of its parts, so this gives
what merging each pre-token alone would.
Pre-tokens of megabytes take no longer per byte than those of kilobytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.llm.storage import documents
from sheetflow.llm.text_arrays import pieces, utf8

#: How texts are split before merging; ``pretokens`` finds the starts of its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE, LETTER, NUMBER, OTHER = range(4)
#: What an apostrophe takes along.
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
LEAF = 256
#: Rounds of merging before the queue, and the positions that a round may look at for each pair it merges.
ROUNDS, REACH = 32, 1 << 14
#: Above every rank.
NO_PAIR = np.int64(1 << 62)
#: Bytes of text that are encoded together.  Nothing is kept from one block to the next.
BLOCK = 4 << 20


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point, as ``PATTERN`` tells them apart."""
    every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    kinds = np.full(len(every), OTHER, np.uint8)
    for kind, run in (SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"):
        for found in regex.finditer(run, every):
            kinds[found.start():found.end()] = kind
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    kinds = character_kinds()
    found = kinds[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    for n in (2, 3, 4):
        at = lead[size == n]
        code = data[at].astype(np.int32) & 0x7F >> n
        for k in range(1, n):
            code = code << 6 | data[at + k] & 0x3F
        for k in range(n):
            found[at + k] = kinds[code]
    return found


def pretokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the matches of ``PATTERN`` start in texts that lie end to end as UTF-8 bytes."""
    n, kind = len(data), _byte_kinds(data)
    text = np.zeros(n + 1, bool)
    text[offsets] = True
    start = text.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last white character before other text stands alone, or with that text if it is a blank.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~text[1:n])
    blank = data[last] == 0x20
    start[last[blank]], start[last[blank] + 1] = True, False
    last = last[~blank]
    while len(last):
        inside = data[last] & 0xC0 == 0x80
        start[last[~inside]] = True
        last = last[inside] - 1
    quote = np.flatnonzero((data == 0x27) & start[:n])
    for ending in ENDINGS:
        at = quote[quote + len(ending) < n]
        for k, byte in enumerate(ending, start=1):
            at = at[(data[at + k] == byte) & ~text[at + k]]
        start[at + 1], start[at + len(ending) + 1] = False, True
    return np.flatnonzero(start[:n])


class RankQueue:
    """Positions by rank; ``pop`` gives all those of the lowest rank."""

    def __init__(self) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._leaves: dict[int, int] = {}
        self._top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        first = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else order
        cuts = [*first.tolist(), len(ranks)]
        for rank, lo, hi in zip(ranks[first].tolist(), cuts, cuts[1:]):
            if rank in self._buckets:
                self._buckets[rank].append(positions[lo:hi])
            else:
                self._buckets[rank] = [positions[lo:hi]]
                leaf = rank // LEAF
                self._leaves[leaf] = self._leaves.get(leaf, 0) | 1 << rank % LEAF
                self._top |= 1 << leaf

    def pop(self) -> tuple[int, np.ndarray]:
        leaf = (self._top & -self._top).bit_length() - 1
        bits = self._leaves[leaf]
        rank = leaf * LEAF + (bits & -bits).bit_length() - 1
        self._leaves[leaf] = bits = bits & (bits - 1)
        if not bits:
            self._top &= self._top - 1
        return rank, np.concatenate(self._buckets.pop(rank))

    def __bool__(self) -> bool:
        return self._top > 0


class Merger:
    """Merges many pre-tokens at once; a pair of tokens is one number, its rank is looked up in a sorted array."""

    def __init__(self, ranks: dict[bytes, int]):
        self._bytes = np.full(256, -1, np.int32)
        for token, rank in ranks.items():
            if len(token) == 1:
                self._bytes[token[0]] = rank
        #: Stands between pre-tokens and merges with nothing.
        self._gap = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left * (self._gap + 1) + right] = rank
        self._pairs = np.array(sorted(pairs), np.int64)
        self._ranks = np.array([pairs[key] for key in self._pairs.tolist()], np.int32)
        self._first = self._rank(np.repeat(self._bytes, 256), np.tile(self._bytes, 256)).reshape(256, 256)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 for those that do not merge."""
        keys = left * np.int64(self._gap + 1) + right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._ranks[at], np.int32(-1))

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of the pre-tokens, end to end, and where those of each one end."""
        data, offsets = utf8(pieces)
        n = len(data) + len(pieces)
        ends = offsets[1:] + np.arange(len(pieces))
        text = np.ones(n, bool)
        text[ends] = False
        content = np.zeros(n, np.uint8)
        content[text] = data
        token = np.where(text, self._bytes[content], np.int32(self._gap))
        following, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        pair = np.append(np.where(text[:-1] & text[1:], self._first[content[:-1], content[1:]], np.int32(-1)), np.int32(-1))
        pair = self._merge_lowest(offsets[:-1] + np.arange(len(pieces)), token, following, before, pair)
        queue = RankQueue()
        start = np.flatnonzero(pair >= 0)
        queue.push(pair[start], start)
        while queue:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            at.sort()
            gone = following[at]
            overlap = np.append(False, gone[:-1] == at[1:])
            if overlap.any():
                run = np.arange(len(at))
                odd = (run - np.maximum.accumulate(np.where(overlap, 0, run))) % 2 == 1
                at, gone = at[~odd], gone[~odd]
            after = following[gone]
            following[at], before[after] = after, at
            token[at], token[gone], pair[gone] = rank, -1, -1
            left = before[at]
            left = left[(left >= 0) & (left != np.append(-1, at[:-1]))]
            changed = np.concatenate([at, left])
            pair[changed] = ranks = self._rank(token[changed], token[following[changed]])
            ranks = np.flatnonzero(ranks >= 0)
            queue.push(pair[changed[ranks]], changed[ranks])
        kept = token >= 0
        kept &= text
        return token[kept], np.cumsum(kept)[ends]

    def _merge_lowest(self, first: np.ndarray, token: np.ndarray, following: np.ndarray, before: np.ndarray,
                      pair: np.ndarray) -> np.ndarray:
        """Merges the lowest pair of every pre-token, the left one of equals, round by round; returns the pairs left."""
        keyed = lambda ranks, at: np.where(ranks >= 0, ranks.astype(np.int64) << 32 | at, NO_PAIR)
        keys = keyed(pair, np.arange(len(pair)))
        for _ in range(ROUNDS):
            lowest = np.minimum.reduceat(keys, first)
            lowest = lowest[lowest < NO_PAIR]
            if len(lowest) * REACH < len(keys):
                break
            at = lowest & 0xFFFFFFFF
            gone = following[at]
            after = following[gone]
            following[at], before[after] = after, at
            token[at], token[gone], keys[gone] = lowest >> 32, -1, NO_PAIR
            left = before[at]
            changed = np.concatenate([at, left[left >= 0]])
            keys[changed] = keyed(self._rank(token[changed], token[following[changed]]), changed)
        return np.where(keys < NO_PAIR, keys >> 32, -1).astype(np.int32)


class Vocabulary:
    """Ranks as the ``.tiktoken`` files hold them: base64 bytes and rank on each line."""

    _loaded: dict[bytes, Vocabulary] = {}

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._known = pa.array(list(self.ranks), pa.binary())
        self._rank = np.array(list(self.ranks.values()), np.int32)
        self._merged = Merger(self.ranks)

    @classmethod
    def of(cls, content: bytes) -> Vocabulary:
        """The vocabulary, parsed once in each Python worker."""
        key = content[:64] + len(content).to_bytes(8, "little")
        if key not in cls._loaded:
            cls._loaded[key] = cls(content)
        return cls._loaded[key]

    def encode(self, texts: list[str], id_bytes: int = 4) -> list[bytes]:
        """The ids of each text, as little-endian unsigned integers of ``id_bytes`` bytes."""
        data, offsets = utf8(pa.array(texts, pa.string()))
        if not len(data):
            return [b""] * len(texts)
        start = pretokens(data, offsets)
        cuts = pa.py_buffer(np.append(start, len(data)).astype(np.int32))
        split = pa.Array.from_buffers(pa.binary(), len(start), [None, cuts, pa.py_buffer(data)]).dictionary_encode()
        ids, ends = self._ids(split.dictionary)
        size, piece = np.diff(ends, prepend=0), split.indices.to_numpy()
        last = np.cumsum(size[piece])
        at = np.repeat((ends[piece] - last).astype(np.int32), size[piece])
        at += np.arange(len(at), dtype=np.int32)
        content = ids[at].astype(f"<u{id_bytes}").tobytes()
        cuts = (id_bytes * np.append(0, last)[np.searchsorted(start, offsets)]).tolist()
        return [content[a:b] for a, b in zip(cuts, cuts[1:])]

    def _ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pre-tokens, end to end, and where those of each one end."""
        known = pc.index_in(pieces, self._known).fill_null(-1).to_numpy()
        ids = np.where(known >= 0, self._rank[known], np.int32(-1))
        parts = np.flatnonzero(ids < 0)
        size = np.ones(len(ids), np.int64)
        if len(parts):
            merged, ends = self._merged(pieces.take(pa.array(parts)))
            size[parts] = np.diff(ends, prepend=0)
            ids = np.repeat(ids, size)
            ids[ids < 0] = merged
        return ids, np.cumsum(size)

    def decode(self, ids: bytes, id_bytes: int = 4) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, f"<u{id_bytes}").tolist()))


def with_ids(docs: DataFrame, path: str, decoded: bool = False, id_bytes: int = 4) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text`` as little-endian unsigned integers of ``id_bytes`` bytes.

    ``decoded`` adds the bytes that the ids stand for.  A null text has no ids.  The rank file
    ``path`` is read once, on the driver.  An existing column ``ids`` or ``decoded`` is replaced.
    """
    with open(path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    added = ["ids", "decoded"] if decoded else ["ids"]
    docs = docs.drop(*added)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary.of(content.value)
        for batch in batches:
            _, offsets = utf8(batch["text"])
            for lo, hi in pieces(offsets, BLOCK):
                part = batch.slice(lo, hi - lo)
                ids = own.encode([text or "" for text in part["text"].to_pylist()], id_bytes)
                found = [ids, [own.decode(i, id_bytes) for i in ids]] if decoded else [ids]
                yield pa.record_batch([*part.columns, *(pa.array(f, pa.binary()) for f in found)],
                                      [*part.schema.names, *added])

    return docs.mapInArrow(task, T.StructType([*docs.schema.fields, *(T.StructField(n, T.BinaryType()) for n in added)]))


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids`` and ``n_tokens``, the token ids of the whole text."""
    return with_ids(docs, path).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their decoded bytes."""
    encoded = with_ids(documents(spark, tables_dir).select("doc_id", "text"), rank_file(), decoded=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
