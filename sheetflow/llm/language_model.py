"""Scores texts by prediction by partial matching over a trie of byte contexts.

A text is its words in lower case with one space between them, and one end mark.  A byte is
predicted from up to ``ORDER`` bytes before it.  If the longest context in the trie has not been
followed by the byte, the model escapes to the next shorter one, which leaves out all bytes that
the longer one would have predicted (symbol exclusion).  A context's escape mass is one for each of
its followers.

Counts cover all training text, and none is left out.  Contexts that make up about 1 / 2**14 of the
symbols are frequent: all tasks get them with all their followers.  A byte after six frequent ones is
scored where its text is read.  Any other is scored by the task that its shortest rare context names.
Each block of texts sends that task its distinct byte sequences, with their counts in training texts,
and gets back one chance for each.  So the task knows every occurrence of the context, and counts all
longer ones itself.

A unigram model of whole words serves as the baseline.  Counts of words that make up at least
1 / 2**22 of the tokens (at most 2**22 words) are sent to all tasks; those of rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm.storage import documents, store
from sheetflow.llm.text_arrays import SPACE, U64, SpanHashes, mix, pieces, utf8, words

ORDER = 6
TRIE_SHARE = 2**14
WORD_SHARE = 2**22
BLOCK = 2 << 20
#: Bytes of text from which frequent contexts are chosen, bytes of text that send each byte sequence
#: once, and bytes of text for each task of rare contexts.
SAMPLE = 4 << 20
SHARED = 8 << 20
RARE_BLOCK = 12 << 20

#: Marks that no word holds: white space.
START, BETWEEN, END = 0x0D, 0x20, 0x0A
#: The key of the end token among the words.
END_KEY = np.int64(-1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Block:
    """The words and byte sequences of some texts."""

    keys: np.ndarray
    counts: np.ndarray
    word: np.ndarray
    word_text: np.ndarray
    grams: np.ndarray
    gram_text: np.ndarray


def text_block(data: np.ndarray, offsets: np.ndarray, located: bool = True) -> Block:
    """Distinct word ``keys`` with ``counts``, and every byte packed with the ``ORDER`` bytes before it.

    ``word``, the place of each word among the keys, is left empty unless ``located``.
    """
    data, texts = LOWER[data], len(offsets) - 1
    begin, end, first = words(data, offsets)
    hashes, word = SpanHashes(data)(begin, end), np.zeros(0, np.int64)
    if located:
        keys, word, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    else:
        keys, counts = np.unique(hashes, return_counts=True)
    inside = ~SPACE[data]
    last = np.zeros(len(begin) + 1, bool)
    last[first[1:] - 1] = True
    kept = inside.copy()
    kept[end[~last[:-1]]] = True
    symbols = np.where(inside, data, BETWEEN)[kept]
    total = np.concatenate([[0], np.cumsum(kept)])
    size = total[offsets[1:]] - total[offsets[:-1]]
    flat = np.zeros(len(symbols) + texts * (ORDER + 1), U64)
    flat[np.arange(len(symbols)) + np.repeat(np.arange(texts) * (ORDER + 1) + ORDER, size)] = symbols
    ends = np.cumsum(size + ORDER + 1)
    starts = ends - size - ORDER - 1
    flat[starts + ORDER - 1] = START
    flat[ends - 1] = END
    grams, width = flat, 1
    while width <= ORDER:
        step = min(width, ORDER + 1 - width)
        longer = grams.copy()
        longer[step:] |= grams[:-step] << U64(8 * step)
        grams, width = longer, width + step
    predicted = np.ones(len(flat), bool)
    for k in range(ORDER):
        predicted[starts + k] = False
    return Block(keys.view(np.int64), counts, word, np.repeat(np.arange(texts), np.diff(first)),
                 grams[predicted], np.repeat(np.arange(texts), size + 1))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def distinct(keys: np.ndarray) -> np.ndarray:
    """The sorted values in ``keys``, each once."""
    keys = np.sort(keys)
    return keys[np.append(keys[:1] == keys[:1], keys[1:] != keys[:-1])]


class Frequent:
    """The frequent contexts of each order; the shorter contexts in a frequent one are frequent, too."""

    def __init__(self, grams: np.ndarray):
        self._contexts = []
        for k in range(1, ORDER + 1):
            contexts, n = np.unique(grams >> U64(8) & U64((1 << 8 * k) - 1), return_counts=True)
            self._contexts.append(contexts[n * TRIE_SHARE >= len(grams)])

    def orders(self, grams: np.ndarray) -> np.ndarray:
        """The order of the longest frequent context before each byte."""
        out = np.zeros(len(grams), np.uint8)
        left = np.arange(len(grams))
        for k, contexts in enumerate(self._contexts, 1):
            if not len(contexts):
                break
            own = grams[left] >> U64(8) & U64((1 << 8 * k) - 1)
            left = left[contexts[np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)] == own]
            out[left] = k
        return out


def frequent_contexts(texts: DataFrame) -> Frequent:
    """Chosen from a sample of ``texts`` (``row, text``); the choice moves work, not results."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    sample = texts.where(F.pmod(F.xxhash64("row"), F.lit(-(-size // SAMPLE) or 1)) == 0).select(F.substring("text", 1, 1 << 16).alias("text"))
    grams = [np.zeros(0, U64)]
    for batch in sample.toArrow().to_batches():
        data, offsets = utf8(batch["text"])
        for lo, hi in pieces(offsets):
            part = offsets[lo:hi + 1]
            grams.append(text_block(data[part[0]:part[-1]], part - part[0], located=False).grams)
    return Frequent(np.concatenate(grams))


def _counted(parts: int, frequent: Callable[[], Frequent]) -> Callable:
    """Counts of words and of bytes after frequent contexts, summed in the task and packed for each of ``parts``.

    The top byte of a byte sequence is the order of its context.
    """
    def packed(is_word: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part = (mix(keys.view(U64)) % U64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.uint32)
        order = np.argsort(part, kind="stable")
        keys, counts = keys[order], counts[order]
        ends = np.searchsorted(part[order], np.arange(parts + 1))
        filled = np.flatnonzero(np.diff(ends))
        cut = lambda x: pa.array([x[ends[i]:ends[i + 1]].tobytes() for i in filled], pa.binary())
        return pa.record_batch({"part": filled.astype(np.int32), "is_word": np.full(len(filled), is_word),
                                "keys": cut(keys), "counts": cut(counts)})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for lo, hi in pieces(offsets, BLOCK):
                part = offsets[lo:hi + 1]
                block = text_block(data[part[0]:part[-1]], part - part[0], located=False)
                held[True].append((np.append(block.keys, END_KEY), np.append(block.counts, hi - lo)))
                grams, counts = np.unique(block.grams, return_counts=True)
                order = frequent().orders(grams).astype(U64)
                grams = grams & ((U64(1) << U64(8) * (order + U64(1))) - U64(1)) | order << U64(56)
                held[False].append(_summed(grams.view(np.int64), counts))
                for kind, found in held.items():
                    if len(found) > 1 and sum(len(k) for k, _ in found) > 1_200_000:
                        one = _summed(*(np.concatenate(x) for x in zip(*found)))
                        held[kind] = [one] if len(one[0]) < 900_000 else []
                        if not held[kind]:
                            yield packed(kind, *one)
        for kind, found in held.items():
            if found:
                yield packed(kind, *_summed(*(np.concatenate(x) for x in zip(*found))))
    return task


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the packed counts of one part."""
    held: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}
    for batch in batches:
        for is_word, keys, counts in zip(*(batch[k].to_pylist() for k in ("is_word", "keys", "counts"))):
            held[is_word].append((np.frombuffer(keys, np.int64), np.frombuffer(counts, np.int64)))
    for is_word, found in held.items():
        if found:
            keys, n = _summed(*(np.concatenate(x) for x in zip(*found)))
            for lo in range(0, len(keys), 100_000):
                part = keys[lo:lo + 100_000]
                yield pa.record_batch({"is_word": np.full(len(part), is_word), "key": part, "n": n[lo:lo + 100_000]})


def runs(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``values, which, place`` with ``values[which] == grams[place]``; few values repeat.

    The sort key holds the older bytes of a sequence, a hash of all of them, and its place.
    """
    width = U64(max(1, len(grams)).bit_length())
    rest = U64(34) - width if width < 34 else U64(0)
    key = (grams >> U64(26) << U64(34)) | (mix(grams) >> U64(64 - int(rest)) << width if rest else U64(0))
    key |= np.arange(len(grams), dtype=U64)
    key.sort()
    place = (key & ((U64(1) << width) - U64(1))).astype(np.int32)
    ordered = grams[place]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return ordered[new], np.cumsum(new, dtype=np.int32) - np.int32(1), place


class ContextTrie:
    """Followers of each context, by order; ``levels[k]`` are sorted ``(packed bytes, count)``."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        log = lambda x: np.log10(np.maximum(x, 1))
        self._keys, self._log_n, self._context = [], [], []
        self._first, self._later = [], []
        lower: tuple | None = None
        for k, (keys, n) in enumerate(levels):
            contexts, at, context = np.unique(keys >> U64(8), return_index=True, return_inverse=True)
            distinct = np.bincount(context, minlength=len(contexts))
            total = np.bincount(context, n, len(contexts))
            self._first.append((log(total + distinct), log(distinct)))
            if lower:
                under_keys, under_n, under_context, under = lower
                mask = U64((1 << 8 * k) - 1)
                same = np.searchsorted(under_keys, keys & mask)
                parent = under_context[same[at]]
                hidden = np.bincount(context, under_n[same], len(contexts))
                fresh = under["distinct"][parent] - distinct
                self._later.append((log(under["total"][parent] - hidden + fresh),
                                    log(fresh)))
            lower = (keys, n, context, {"total": total, "distinct": distinct})
            self._keys.append(keys)
            self._log_n.append(np.log10(n).astype(np.float32))
            self._context.append(context.astype(np.int32))
        self._rest = -np.log10(max(1, 256 - len(levels[0][0])))

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Log10 of the chance of each byte after the bytes before it."""
        out = np.zeros(len(grams))
        left = np.arange(len(grams))
        longer = np.full(len(grams), -1)
        for k in range(len(self._keys) - 1, -1, -1):
            keys = self._keys[k]
            if not len(keys):
                continue
            wanted = grams[left] & U64((1 << 8 * (k + 1)) - 1)
            at = np.searchsorted(keys, wanted)
            here = np.minimum(at, len(keys) - 1)
            found = keys[here] == wanted
            follows = keys[here] >> U64(8) == wanted >> U64(8)
            near = np.where(follows, here, np.maximum(at - 1, 0))
            known = keys[near] >> U64(8) == wanted >> U64(8)
            context, before = self._context[k][near], longer[left]
            weight, escape = (f[context] for f in self._first[k])
            if k < len(self._later):
                met = before >= 0
                weight, escape = (np.where(met, f[np.maximum(before, 0)], own) if len(f) else own
                                  for f, own in zip(self._later[k], (weight, escape)))
            out[left] += np.where(found, self._log_n[k][here] - weight, np.where(known, escape - weight, 0))
            longer[left] = np.where(known, context, -1)
            left = left[~found]
        out[left] += self._rest
        return out


@dataclass
class Model:
    frequent: Frequent
    levels: list[tuple[np.ndarray, np.ndarray]]
    trie: ContextTrie
    keys: np.ndarray
    counts: np.ndarray
    least: int
    tokens: int
    distinct: int
    texts: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))


def by_order(keys: np.ndarray, n: np.ndarray, longest: np.ndarray, above: np.ndarray | int = -1) -> list[tuple]:
    """Followers of the contexts of each order over ``above`` and up to ``longest``, with counts."""
    levels = []
    for k in range(ORDER + 1):
        own = (longest >= k) & (above < k)
        levels.append(_summed(keys[own] & U64((1 << 8 * (k + 1)) - 1), n[own]))
    return levels


def fit(counts: DataFrame, frequent: Frequent) -> Model:
    """The trie of frequent contexts and the frequent words, from stored ``is_word, key, n``."""
    of_words = counts.where("is_word")
    tokens, distinct = of_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = of_words.where(F.col("key") == int(END_KEY)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    grams = counts.where("not is_word").select("key", "n").toArrow()
    keys = grams["key"].to_numpy().view(U64)
    levels = by_order(keys & U64((1 << 56) - 1), grams["n"].to_numpy(), (keys >> U64(56)).astype(np.int64))
    least = -(-tokens // WORD_SHARE)
    head = of_words.where(F.col("n") >= least).select("key", "n").toArrow()
    keys, n = head["key"].to_numpy(), head["n"].to_numpy()
    order = np.argsort(keys)
    return Model(frequent, levels, ContextTrie(levels), keys[order], n[order], least, tokens, distinct, texts)


def _packed(x: np.ndarray) -> bytes:
    """Numbers by byte place, which compresses well."""
    return pa.compress(x.view(np.uint8).reshape(len(x), -1).T.tobytes(), "zstd", asbytes=True)


def _unpacked(x: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(x, n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


BLOCKS = "block long, texts array<string>, held_out array<boolean>"
SEQUENCES = "part int, block long, n int, grams binary, counts binary"
CHANCES = "block long, part int, n int, chances binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in rows of about ``SHARED`` bytes; ``block`` is the row number of the first, and the others follow it."""
    for batch in batches:
        _, offsets = utf8(batch["text"])
        for lo, hi in pieces(offsets, SHARED):
            listed = lambda name: pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), batch[name].slice(lo, hi - lo))
            yield pa.record_batch({"block": batch["row"].slice(lo, 1), "texts": listed("text"), "held_out": listed("held_out")})


def after_rare(frequent: Frequent, grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``grams`` after rare contexts, ordered by the part that counts the context, and those parts."""
    order = frequent.orders(grams)
    rare = np.flatnonzero(order < ORDER)
    k = order[rare].astype(U64) + U64(1)
    to = mix((grams[rare] >> U64(8) & ((U64(1) << U64(8) * k) - U64(1))) | k << U64(56)) % U64(parts)
    to = to.astype(np.uint16 if parts <= 1 << 16 else np.uint32)
    place = np.argsort(to, kind="stable")
    return rare[place], to[place]


def _sequences(model: Callable[[], Model], parts: int) -> Callable:
    """The distinct byte sequences after rare contexts of each block, packed for each of ``parts``.

    ``counts`` are those in training texts.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model()
        for batch in batches:
            for i in range(len(batch)):
                data, offsets = utf8(batch["texts"][i].values)
                learnt = ~batch["held_out"][i].values.to_numpy(zero_copy_only=False)
                found = []
                for lo, hi in pieces(offsets, BLOCK):
                    cut = offsets[lo:hi + 1]
                    block = text_block(data[cut[0]:cut[-1]], cut - cut[0], located=False)
                    training = learnt[lo:hi][block.gram_text]
                    found.append(np.unique(block.grams[training], return_counts=True))
                    others = distinct(block.grams[~training])
                    found.append((others, np.zeros(len(others), np.int64)))
                grams, counts = _summed(*(np.concatenate(x) for x in zip(*found)))
                place, to = after_rare(m.frequent, grams, parts)
                grams, counts = grams[place], counts[place].astype(np.uint32)
                ends = np.flatnonzero(np.diff(to.astype(np.int64), prepend=-1, append=parts))
                spans = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.record_batch({
                    "part": to[ends[:-1]].astype(np.int32), "block": np.full(len(spans), batch["block"][i].as_py()),
                    "n": np.diff(ends).astype(np.int32),
                    "grams": pa.array([_packed(np.diff(grams[x], prepend=U64(0))) for x in spans], pa.binary()),
                    "counts": pa.array([_packed(counts[x]) for x in spans], pa.binary())})
    return task


def _chances(model: Callable[[], Model]) -> Callable:
    """Counts the rare contexts of one part and returns to each block the chances of its byte sequences."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, grams, counts = [], [], []
        for batch in batches:
            for part, block, n, packed, learnt in zip(*(c.to_pylist() for c in batch.columns)):
                sent.append((block, part, n))
                grams.append(np.cumsum(_unpacked(packed, n, U64), dtype=U64))
                counts.append(_unpacked(learnt, n, np.uint32))
        if not grams:
            return
        m = model()
        grams, place = np.unique(np.concatenate(grams), return_inverse=True)
        n = np.bincount(place, np.concatenate(counts)).astype(np.int64)
        keys, n = grams[n > 0], n[n > 0]
        own = by_order(keys, n, np.full(len(keys), ORDER), m.frequent.orders(keys).astype(np.int64))
        trie = ContextTrie([_summed(*(np.concatenate(x) for x in zip(*both))) for both in zip(m.levels, own)])
        chances = trie.log_chances(grams).astype(np.float32)[place]
        blocks, parts, sizes = (np.array(x) for x in zip(*sent))
        cut = np.split(chances, np.cumsum(sizes)[:-1])
        yield pa.record_batch({"block": blocks, "part": parts.astype(np.int32), "n": sizes.astype(np.int32),
                               "chances": pa.array([_packed(x) for x in cut], pa.binary())})
    return task


def _scored(model: Callable[[], Model], parts: int) -> Callable:
    """Scores each block, which comes before the chances of its byte sequences, ordered by part."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, block, chances = model(), None, []
        for batch in batches:
            for i in range(len(batch)):
                if batch["part"][i].as_py() >= 0:
                    chances.append(_unpacked(batch["chances"][i].as_py(), batch["n"][i].as_py(), np.float32))
                    continue
                if block:
                    yield from _block_scores(m, *block, chances, parts)
                block, chances = (batch["block"][i].as_py(), batch["texts"][i].values), []
        if block:
            yield from _block_scores(m, *block, chances, parts)
    return task


def _block_scores(m: Model, first: int, texts: pa.Array, chances: list[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Rows to add up for each text, and one for each of its words that is too rare for the frequent ones."""
    data, offsets = utf8(texts)
    rows = first + np.arange(len(texts))
    found = []
    for lo, hi in pieces(offsets, BLOCK):
        cut, n, row = offsets[lo:hi + 1], hi - lo, rows[lo:hi]
        block = text_block(data[cut[0]:cut[-1]], cut - cut[0])
        values, which, place = runs(block.grams)
        found.append((values, which, (lo + block.gram_text[place]).astype(np.int32)))
        at = np.minimum(np.searchsorted(m.keys, block.keys), max(len(m.keys) - 1, 0))
        frequent = m.keys[at] == block.keys if len(m.keys) else np.zeros(len(block.keys), bool)
        base = np.where(frequent, m.base(m.counts[at] if len(m.keys) else 0), 0.0)
        if m.least <= 1:
            base[~frequent] = m.base(np.array(0))
        per_text = lambda values: np.bincount(block.word_text, values[block.word], n)
        yield _rows(row, None, np.bincount(block.word_text, minlength=n) + 1,
                    per_text(frequent.astype(float)) + (m.texts > 0), per_text(base) + m.base(np.array(m.texts)))
        if m.least > 1:
            rare = np.flatnonzero(~frequent[block.word])
            yield _rows(row[block.word_text[rare]], block.keys[block.word[rare]])
    grams = distinct(np.concatenate([values for values, _, _ in found]))
    place, _ = after_rare(m.frequent, grams, parts)
    known = np.ones(len(grams), bool)
    known[place] = False
    chance = np.zeros(len(grams))
    chance[place] = np.concatenate([np.zeros(0, np.float32), *chances])
    chance[known] = m.trie.log_chances(grams[known])
    score = np.zeros(len(texts))
    for values, which, text in found:
        score += np.bincount(text, chance[np.searchsorted(grams, values)][which], len(texts))
    yield _rows(rows, None, score=score)


def _rows(row: np.ndarray, key: np.ndarray | None, n_tokens: np.ndarray | int = 0, n_known: np.ndarray | int = 0,
          base: np.ndarray | float = 0.0, score: np.ndarray | float = 0.0) -> pa.RecordBatch:
    spread = lambda x, kind: np.broadcast_to(x, len(row)).astype(kind)
    return pa.record_batch({"row": row, "key": pa.nulls(len(row), pa.int64()) if key is None else key,
                            "n_tokens": spread(n_tokens, np.int64), "n_known": spread(n_known, np.int64),
                            "base_score": spread(base, float), "score": spread(score, float)})


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    The models learn from the rows that are not held out.  Scores are log10 probabilities.  A null
    or empty text is its end only.  ``docs`` (``doc_id, text``) has to be a stored table, whose rows
    are numbered alike on every read.
    """
    numbered = docs.select("doc_id", "text", held_out.alias("held_out"), F.monotonically_increasing_id().alias("row"))
    context = docs.sparkSession.sparkContext
    frequent = frequent_contexts(numbered.where("not held_out").select("row", "text"))
    chosen = context.broadcast(frequent)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = store(numbered.where("not held_out").select("text")
                   .mapInArrow(_counted(parts, lambda: chosen.value), "part int, is_word boolean, keys binary, counts binary")
                   .repartitionById(parts, F.col("part")).mapInArrow(_merged, "is_word boolean, key long, n long"), "counts")
    sent = context.broadcast(fit(counts, frequent))
    model = sent.value
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = max(parts, -(-size // RARE_BLOCK))
    blocks = store(numbered.select("row", "text", "held_out").mapInArrow(_blocks, BLOCKS), "text-blocks", compression="zstd")
    chances = (blocks.mapInArrow(_sequences(lambda: sent.value, tasks), SEQUENCES)
               .repartitionById(tasks, F.col("part")).mapInArrow(_chances(lambda: sent.value), CHANCES))
    parts = store(blocks.select("block", F.lit(-1).alias("part"), "texts").unionByName(chances, allowMissingColumns=True)
                  .repartition(tasks, "block").sortWithinPartitions("block", "part").mapInArrow(
        _scored(lambda: sent.value, tasks),
        "row long, key long, n_tokens long, n_known long, base_score double, score double"), "scores")
    rare = (parts.where("key is not null").select("row", "key")
            .join(counts.where(F.col("is_word") & (F.col("n") < model.least)).select("key", "n"), "key", "left"))
    c = F.coalesce("n", F.lit(0))
    floor = F.lit(model.tokens + 0.1 * (model.distinct + 1))
    sums = (parts.where("key is null").drop("key")
            .unionByName(rare.select("row", F.lit(0).cast("long").alias("n_tokens"), (c > 0).cast("long").alias("n_known"),
                                     F.log10((c + F.lit(0.1)) / floor).alias("base_score"), F.lit(0.0).alias("score")))
            .groupBy("row").agg(*[F.sum(x).alias(x) for x in ("n_tokens", "n_known", "base_score", "score")]))
    return (numbered.select("row", "doc_id", "held_out").join(sums, "row")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; a tenth of the ids is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return text_scores(documents(spark, tables_dir), held_out)
