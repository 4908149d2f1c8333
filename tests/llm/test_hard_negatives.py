"""Hard negatives against a plain sort of all scores; the vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetflow.llm import hard_negatives as H

ROWS = "vec_id long, label int, embedding array<float>"


def by_sorting(rows: list[tuple], every: int) -> list[tuple]:
    good = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
            if label is not None and v and None not in v and all(map(math.isfinite, v))]
    out = []
    for anchor, own, a in good:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in good)
        for score, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
            hard = [s for s in scored if s[2] != own and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            out += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


def vectors(count: int, size: int, scale: float) -> list[tuple]:
    draw = random.Random(count)
    centres = [[draw.gauss(0, scale) for _ in range(size)] for _ in range(6)]
    rows = [(i, draw.choice([0, 1, 2, None]), [x + draw.gauss(0, scale / 2) for x in draw.choice(centres)]) for i in range(count)]
    return rows + [(count + i, i % 2, rows[5][2]) for i in range(40)]


@pytest.mark.parametrize("count, size, scale", [(700, 8, 1.0), (1500, 4, 0.02), (200, 3, 2e5)])
def test_same_as_sorting_all_scores(stored, monkeypatch, count, size, scale):
    monkeypatch.setattr(H, "ANCHORS", 20)
    rows = vectors(count, size, scale)
    zero = [0.0] * size
    rows += [(5000, 0, None), (5010, 1, zero), (5020, 1, [None] + zero[1:]), (5030, 1, [float("nan")] + zero[1:]), (5040, 0, [])]
    table = stored([(*r, "x") for r in rows], f"{ROWS}, score string")
    found = H.hard_negatives(H.prepared(table), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == by_sorting(rows, 10)


def test_bounds_hold_every_score():
    draw = np.random.default_rng(2)
    rows, anchors = (np.floor(draw.normal(size=(300, 6)) * s) for s in (40, 90))
    references = np.linalg.qr(draw.normal(size=(6, 6)))[0]
    norm, own = np.linalg.norm(rows, axis=1), np.linalg.norm(anchors, axis=1)
    spread = H.angles(rows, norm, references)
    near = np.argsort(spread[:, 0])[:20]
    low, high = H.score_bounds(H.angles(anchors, own, references), own, spread[near].min(axis=0), spread[near].max(axis=0),
                               norm[near].min(), norm[near].max())
    scores = anchors @ rows[near].T
    assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all() and (high < own * norm.max()).any()


def test_no_vectors(stored):
    assert H.hard_negatives(H.prepared(stored([], ROWS, files=1)), F.col("vec_id") % 10 == 0).collect() == []
    assert H.hard_negatives(H.prepared(stored([(1, 1, [1.0])], ROWS)), F.col("vec_id") % 10 == 0).collect() == []
