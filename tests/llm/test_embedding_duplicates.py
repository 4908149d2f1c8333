"""Near-duplicate embeddings against all pairs; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from sheetflow.llm import embedding_duplicates as E

ROWS = "vec_id long, embedding array<float>"


def by_all_pairs(rows: list[tuple], cosine: float) -> dict[int, tuple]:
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows
            if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(good)
    out = {i: (0, i) for i, _ in rows}
    if ids:
        v = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
        near = v @ v.T >= cosine
        label = np.array(ids)
        while True:
            least = np.where(near, label[None], label.max()).min(axis=1)
            if (least == label).all():
                break
            label = least
        out |= {i: (int(near[k].sum()) - 1, int(label[k])) for k, i in enumerate(ids)}
    return out


def vectors(groups: int, wide: int) -> list[tuple]:
    """Random vectors, tight and loose groups of copies, and a chain whose ends are not alike."""
    draw = np.random.default_rng(3)
    rows = [draw.normal(size=16) for _ in range(300)]
    for k, noise in zip(range(groups), [0.02, 0.05, 0.08, 0.1] * groups):
        centre = draw.normal(size=16)
        rows += [centre + noise * draw.normal(size=16) for _ in range(wide)]
    a, b = np.linalg.qr(draw.normal(size=(16, 2)))[0].T
    rows += [np.cos(t) * a + np.sin(t) * b for t in np.arange(0, 1.5, 0.2)] + [rows[0]] * 5 + [rows[1] * 1e-20]
    order = draw.permutation(len(rows))
    return [(int(7 * i), [float(np.float32(x)) for x in rows[k]]) for i, k in enumerate(order)]


@pytest.mark.parametrize("shard_rows", [100, 10_000])
def test_links_and_components(stored, shard_rows):
    rows = vectors(8, 40)
    width = [0.0] * 16
    rows += [(1, None), (2, width), (3, [None] + width[1:]), (4, [float("nan")] + width[1:]), (5, [float("inf")] + width[1:]), (6, []), (8, [1.0])]
    found = E.near_duplicates(stored([(*r, 0) for r in rows], f"{ROWS}, size int"), shard_rows=shard_rows).collect()
    want = by_all_pairs([r for r in rows if r[0] != 8] + [(8, None)], 0.95)
    assert len(found) == len(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found}
    missed = sum(want[i][0] - got[i][0] for i in want)
    assert all(got[i][0] <= want[i][0] for i in want) and missed <= 0.01 * sum(n for n, _ in want.values())
    assert sum(got[i] != want[i] for i in want) <= 0.02 * len(want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_vectors(stored):
    assert E.near_duplicates(stored([], ROWS, files=1)).collect() == []
    assert [tuple(r) for r in E.near_duplicates(stored([(4, None)], ROWS)).collect()] == [(4, 0, 4, True)]


def test_graph_finds_nearest():
    draw = np.random.default_rng(1)
    v = E.units(draw.normal(size=(3000, 32))).astype(np.float32)
    graph = E.SmallWorld(v)
    while graph.size < len(v):
        count = min(max(64, graph.size), 500, len(v) - graph.size)
        graph.add(count, graph.descend(v[graph.size:graph.size + count], 32) if graph.size else None)
    queries = E.units(v[::7] + 0.05 * draw.normal(size=v[::7].shape)).astype(np.float32)
    found = graph.search(queries, 32)[0][:, 0]
    assert (found == (queries @ v.T).argmax(axis=1)).mean() > 0.98
