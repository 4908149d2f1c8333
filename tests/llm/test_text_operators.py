"""Each text operator against a brute-force version, an exact round trip or held-out labels.

Every operator also runs over rows with nulls, empty and long texts, ties and repeats, and over
an empty table.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from sheetflow.llm import (byte_bpe, language_model, phrase_fingerprints, quality_classifier, quality_rules,
                           repeated_passages, similar_documents, source_mix, training_order, warc_archive)
from sheetflow.llm.text_arrays import utf8
from sheetflow.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(docs) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_similar_documents_match_all_pairs(odd_documents):
    docs = [(i, t, WORD.findall(t)) for i, t in texts(odd_documents)]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for _, _, w in docs]
    links, group = Counter(), list(range(len(docs)))
    for a, b in itertools.combinations(range(len(docs)), 2):
        common = len(sets[a] & sets[b])
        if docs[a][1] == docs[b][1] or common and common >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            group = [group[a] if g == group[b] else g for g in group]
    found = similar_documents.similarity_classes(odd_documents)
    rows = found.select("doc_id", "links").collect()
    assert Counter(map(tuple, rows)) == Counter((d[0], links[k]) for k, d in enumerate(docs))
    assert found.where("stays").count() == len(set(group))


def test_large_buckets_are_compared_in_blocks(stored, prose):
    base = prose(9, 120).split()
    rows = [(i, " ".join(base[:40] + [f"w{i}"] + base[41:]), "en", "a", 0) for i in range(60)]
    found = similar_documents.similarity_classes(stored(rows), bucket_size=16)
    assert [tuple(r) for r in found.select("links").distinct().collect()] == [(59,)]


def test_whole_sets_meet_in_smaller_blocks_than_sketches(monkeypatch, stored, prose):
    blocks, deal = {}, similar_documents.in_blocks
    monkeypatch.setattr(similar_documents, "in_blocks", lambda rows, key, block: blocks.update({key: block}) or deal(rows, key, block))
    similar_documents.similarity_classes(stored([(i, prose(i, 40), "en", "a", 0) for i in range(3)]))
    assert 2 * blocks["group"] <= blocks["path"]


def test_sketches_are_made_from_small_pieces_of_text(monkeypatch, prose):
    sizes, hashed = [], similar_documents.shingles
    monkeypatch.setattr(similar_documents, "shingles", lambda data, *rest: sizes.append(len(data)) or hashed(data, *rest))
    texts = [prose(i, 3000) for i in range(50)]
    batch = pa.record_batch({"row": range(50), "doc_id": range(50), "copy_key": texts, "text": texts})
    found = list(similar_documents._sketched(0.8, 1)(iter([batch])))
    assert sum(b.num_rows for b in found) == 50 and sum(sizes) == sum(len(t.encode()) for t in texts) > 1 << 19
    assert max(sizes) <= 1 << 18


def removed(docs: list[tuple], length: int) -> Counter:
    seen, out = set(), Counter()
    for doc_id, text in docs:
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            part = data[k:k + length]
            if part in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(part)
        out[doc_id, sum(gone), bytes(x for x, g in zip(data, gone) if not g)] += 1
    return out


@pytest.mark.parametrize("many", [1, 32])
def test_repeated_passages_match_a_scan(stored, prose, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    line = prose(3, 30)
    rows = [(i, prose(i, 30 + i) + "\n" + line + "\n" + prose(100 + i % 5, 60), "en", "a", 0) for i in range(40)]
    rows += [(50, "abc" * 200, "en", "a", 0), (51, "x" + "abc" * 90, "en", "a", 0), (52, "short", "en", "a", 0)]
    docs = stored(rows)
    found = repeated_passages.without_repeats(docs).select("doc_id", "cut.n_removed", "cut.kept").collect()
    assert Counter((r[0], r[1], bytes(r[2])) for r in found) == removed([r[:2] for r in rows], 100)


def test_trimmed_texts_hold_whole_characters_after_one_python_step(stored):
    passage = "".join(f"{i:03}" for i in range(50))
    # The second bytes of both first letters are equal, so the repeat starts inside a letter.
    found = repeated_passages.trimmed_documents(stored([(0, "ã" + passage, "en", "a", 151), (1, "£" + passage + "é", "en", "a", 152)]))
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.text, r.n_chars) for r in found.collect()) == [(0, "ã" + passage, 151), (1, "é", 1)]


def test_encoding_keeps_no_text_between_blocks(prose):
    vocabulary = byte_bpe.Vocabulary(open(byte_bpe.rank_file(), "rb").read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    held = lambda: sum(len(v) for v in vars(vocabulary).values() if isinstance(v, dict))
    before, texts = held(), ["", *(prose(i, 50) + f" xq{i}zj" for i in range(20)), ""]
    for size in (2, 4):
        found = vocabulary.encode(texts, size)
        assert [np.frombuffer(ids, f"<u{size}").tolist() for ids in found] == [known.encode_ordinary(t) for t in texts]
    assert vocabulary.encode([]) == [] and held() == before


def test_bpe_merges_short_words_without_the_queue(monkeypatch, prose):
    vocabulary = byte_bpe.Vocabulary(open(byte_bpe.rank_file(), "rb").read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    pops, pop = [], byte_bpe.RankQueue.pop
    monkeypatch.setattr(byte_bpe.RankQueue, "pop", lambda queue: pops.append(1) or pop(queue))
    ids = lambda texts: [np.frombuffer(found, "<u4").tolist() for found in vocabulary.encode(texts)]
    short = [prose(i, 500) for i in range(5)]
    assert ids(short) == [known.encode_ordinary(t) for t in short] and not pops
    draw = random.Random(4)
    long = ["".join(draw.choices("etaoinshr", k=draw.randint(1, 2000))) for _ in range(100)]
    assert ids(long) == [known.encode_ordinary(t) for t in long] and pops


def test_pretokens_are_the_matches_of_the_pattern():
    # Made-up texts: white space, quotes and characters of one to four bytes next to each other.
    draw, signs = random.Random(5), "  \n\t'''ssttrevemlldSa1٣²é 　 ​\U0001f600́漢.-\x00\x1c\x85"
    for _ in range(300):
        texts = ["".join(draw.choices(signs, k=draw.randint(1, 12))) for _ in range(20)]
        data, offsets = utf8(pa.array(texts))
        start = [*byte_bpe.pretokens(data, offsets).tolist(), len(data)]
        found = [data[a:b].tobytes().decode() for a, b in zip(start, start[1:])]
        assert found == [piece for text in texts for piece in regex.findall(byte_bpe.PATTERN, text)]


def test_bpe_is_exact_and_decodes(odd_documents):
    path = byte_bpe.rank_file()
    ranks = byte_bpe.Vocabulary(open(path, "rb").read()).ranks
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.with_ids(odd_documents, path, decoded=True).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")


def test_quality_statistics_match_a_count(odd_documents):
    want = Counter()
    for _, text in texts(odd_documents):
        w = WORD.findall(text)
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want[len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)] += 1
    found = quality_rules.text_statistics(odd_documents.withColumn("_row", F.monotonically_increasing_id()))
    assert Counter(map(tuple, found.select("n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect())) == want


def test_binomial_chance_is_exact(spark):
    for n, k, rate in [(50, 0, 0.05), (400, 7, 0.02), (30_000, 580, 0.02)]:
        row = spark.range(1).select(quality_rules.log_chance(F.lit(n).cast("long"), F.lit(k).cast("long"), rate)).first()
        log = [math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(rate)
               + (n - j) * math.log(1 - rate) for j in range(k + 1)]
        top = max(log)
        assert math.isclose(row[0], top + math.log(sum(math.exp(x - top) for x in log)), rel_tol=1e-9)


def test_rules_reject_junk_and_keep_good_texts(stored, prose):
    good = [(i, prose(i, 80), "en", "a", 0) for i in range(300)]
    junk = [(1000 + i, prose(i, 80).replace(" ", "### "), "en", "a", 0) for i in range(60)]
    labels = stored([(r[0], int(r[0] < 1000), 0) for r in good + junk], "doc_id long, quality int, toxic int")
    kept = quality_rules.accepted(stored(good + junk), labels).select("doc_id").collect()
    assert sorted(r[0] for r in kept) == list(range(300))


def shared_words(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """The words each source should give, by handing out shares until no source is above three times its size."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: k % 3 + 1 for k, source in enumerate(order)}
    targets, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        share = {source: left * weights[source] / sum(weights[s] for s in open_) for source in open_}
        full = {source for source in open_ if share[source] > 3 * sizes[source]}
        if not full:
            return {**targets, **share}
        targets |= {source: 3.0 * sizes[source] for source in full}
        left -= sum(3.0 * sizes[source] for source in full)
        open_ -= full
    return targets


@pytest.mark.parametrize("sources", [["a", "b", "c", "d"], ["a", "b", None, "é"], ["x"]])
def test_mix_meets_its_targets(stored, prose, sources):
    rows = [(i, prose(i, 1 + i % 90), "en", sources[min(i % 9, len(sources) - 1)], 0) for i in range(800)]
    docs = stored(rows)
    plan = source_mix.mixed(docs).collect()
    source = {r[0]: r[3] for r in rows}
    sizes, taken = Counter(), Counter()
    for r in plan:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.copies * r.size + r.part
        assert r.copies * r.size + r.part <= 3 * r.size
    want = shared_words(sizes)
    assert all(abs(r.target - want[source[r.doc_id]]) < 1e-6 for r in plan)
    assert all(abs(taken[s] - want[s]) < 2 and taken[s] > 0 for s in sizes)
    assert sorted(plan) == sorted(source_mix.mixed(docs).collect())


def test_mix_of_odd_rows_takes_no_text_too_often(odd_documents):
    plan = source_mix.mixed(odd_documents).collect()
    assert len(plan) == odd_documents.count() and all(r.copies * r.size + r.part <= 3 * r.size for r in plan)


@pytest.mark.parametrize("share", [2**22, 20])
def test_language_model_baseline_and_chances(odd_documents, monkeypatch, share):
    monkeypatch.setattr(language_model, "WORD_SHARE", share)
    held_out = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    docs = [(i, WORD.findall(lower(t)) + ["\n"]) for i, t in texts(odd_documents)]
    counts = Counter(w for i, words in docs if i is None or i % 3 for w in words)
    total = sum(counts.values())
    base = lambda words: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
    want = Counter((i, len(w), sum(x in counts for x in w), round(base(w), 3)) for i, w in docs)
    found = language_model.text_scores(odd_documents, held_out).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in found) == want
    assert all(r.score < 0 for r in found)


def test_chances_of_all_bytes_sum_to_one():
    data = b"the cat sat on the mat and the rat sat on the cat " * 3
    block = language_model.text_block(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    levels = [np.unique(block.grams & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True)
              for k in range(language_model.ORDER + 1)]
    trie = language_model.ContextTrie(levels)
    for gram in block.grams[[0, 1, 5, 40]]:
        every = (gram & ~np.uint64(0xFF)) | np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** trie.log_chances(every)).sum(), 1, rel_tol=1e-6)


@pytest.mark.parametrize("share", [2**14, 50, 1])
def test_scores_count_every_byte_sequence(odd_documents, monkeypatch, share):
    monkeypatch.setattr(language_model, "TRIE_SHARE", share)
    docs = texts(odd_documents)

    def grams(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return language_model.text_block(data, np.array([0, len(data)])).grams

    learnt = np.concatenate([grams(t) for i, t in docs if i is None or i % 3])
    trie = language_model.ContextTrie([np.unique(learnt & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True)
                                       for k in range(language_model.ORDER + 1)])
    want = sorted((i or 0, trie.log_chances(grams(t)).sum()) for i, t in docs)
    found = language_model.text_scores(odd_documents, F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))).collect()
    assert np.allclose(sorted((r.doc_id or 0, r.score) for r in found), want)


def test_classifier_separates_held_out_junk(stored, prose):
    rows = [(i, prose(i, 60) if i % 4 else prose(i, 60).upper(), "en", "a", 0) for i in range(400)]
    labels = stored([(r[0], int(r[0] % 4 > 0), 0) for r in rows], "doc_id long, quality int, toxic int")
    found = quality_classifier.scored(stored(rows), labels, F.col("doc_id") % 5 == 0).where("held_out").collect()
    assert len(found) == 80 and all((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in found)


def test_fingerprints_follow_content(stored, prose):
    one, two = prose(1, 900), prose(2, 900)
    rows = stored([(1, one, two, one, 0), (2, one, "shifted " + one, None, 0)], "id long, a string, b string, c string, d long")
    found = {r.id: r for r in phrase_fingerprints.with_fingerprints(rows, ["a", "b", "c"]).select(
        "id", phrase_fingerprints.alike(F.col("a_print"), F.col("b_print")).alias("ab"),
        phrase_fingerprints.alike(F.col("a_print"), F.col("c_print")).alias("ac")).collect()}
    assert found[1].ab < 0.05 and found[1].ac == 1 and found[2].ab > 0.9 and found[2].ac == 0


def test_shards_hold_the_corpus_in_slot_order(odd_documents, spark):
    folder = training_order.as_uri(new_run_dir(spark, "order"))
    slots = training_order.write_training_order(odd_documents, folder, length=64, shard_bytes=1 << 14).collect()
    held = list(training_order.read_slots(folder, 0, len(slots), length=64, shard_bytes=1 << 14))
    stream = np.concatenate([held[r.slot] for r in sorted(slots, key=lambda r: r.sequence)]).tolist()
    path = byte_bpe.rank_file()
    ranks = byte_bpe.Vocabulary(open(path, "rb").read()).ranks
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    end, docs = training_order.end_id(path), texts(odd_documents)
    ends = [-1] + [i for i, x in enumerate(stream) if x == end]
    found = [tuple(stream[a + 1:b]) for a, b in zip(ends, ends[1:])]
    assert end == len(ranks)
    assert Counter(found[:len(docs)]) == Counter(tuple(known.encode_ordinary(t)) for _, t in docs)
    assert not any(found[len(docs):]) and len(stream) - ends[len(docs)] - 1 < 64 and stream[-1] == end
    order = training_order.SlotOrder(1001, 5)
    assert (order.sequences(order.slots(np.arange(1001))) == np.arange(1001)).all()


def test_archive_round_trip(stored, spark, prose):
    page = "<p>" + prose(1, 900)
    rows = [(1, "u", page), (5, None, page), (3, "u", page), (7, "v", "small"), (8, "v", "small"), (9, "w", None), (None, "w", "x" * 2000)]
    folder = training_order.as_uri(new_run_dir(spark, "archive"))
    files = warc_archive.archive(stored(rows, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in warc_archive.read_archive(folder, files).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 7: ("response", None), 8: ("response", None),
        9: ("response", None), None: ("response", None)}
    assert bytes(found[5].payload).decode() == page and not found[1].payload
    assert all(r.payload_digest == hashlib.sha1((dict((i, h) for i, _, h in rows)[r.page_id] or "").encode()).hexdigest()
               and r.payload_bytes == len(dict((i, h) for i, _, h in rows)[r.page_id] or "") for r in found.values())


def test_odd_and_empty_tables_pass_every_stage(odd_documents, no_documents, stored, spark):
    labels = stored([(1, 1, 0), (1, 0, 0), (2, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for docs in (odd_documents, no_documents):
        n = docs.count()
        assert quality_rules.judged(docs, labels).count() == n
        assert quality_classifier.scored(docs, labels, F.lit(False)).count() == n
        assert similar_documents.one_per_class(docs).columns == docs.columns
        assert repeated_passages.trimmed_documents(docs).count() == n
        assert source_mix.mixed_documents(docs).columns == docs.columns
        assert language_model.text_scores(docs, F.lit(False)).count() == n
        assert phrase_fingerprints.with_fingerprints(docs, ["text"]).count() == n
        folder = training_order.as_uri(new_run_dir(spark, "order"))
        assert (training_order.write_training_order(docs, folder).count() > 0) == (n > 0)
        pages = docs.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"))
        files = warc_archive.archive(pages, folder + "-pages")
        assert sum(r.records for r in files.collect()) == n
