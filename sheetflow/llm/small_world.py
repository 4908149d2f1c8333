"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Nodes are numbered as they come, and the first ones also form the upper layers: layer k holds the
first ``TOP * GROWTH**k`` nodes, the last layer all.  The top layer is compared whole.  Below it, a
beam of the best nodes found so far is widened along the links, a hop of all queries at a time.
"""

from __future__ import annotations

import numpy as np

TOP, GROWTH = 64, 16
LINKS = 12
#: Nodes of each query's beam whose links are followed in one hop.
STEP = 4


class SmallWorld:
    def __init__(self, vectors: np.ndarray):
        """An empty graph with room for ``vectors`` (unit length, float32); ``add`` takes them in order."""
        self.vectors, self.size = vectors, 0
        upper = []
        while TOP * GROWTH ** (len(upper) + 1) < len(vectors):
            upper.append((TOP * GROWTH ** (len(upper) + 1), LINKS))
        room = [*upper, (len(vectors), 2 * LINKS)]
        self.links = [np.full(shape, -1, np.int32) for shape in room]
        self._near = [np.full(shape, -2, np.float32) for shape in room]

    @classmethod
    def of(cls, vectors: np.ndarray, links: list[np.ndarray]) -> SmallWorld:
        """A complete graph to search, from its ``vectors`` and ``links``."""
        graph = cls.__new__(cls)
        graph.vectors, graph.size, graph.links = vectors, len(vectors), links
        return graph

    def descend(self, queries: np.ndarray, beam: int, above: int | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """The best nodes found for each query in every layer below the top one, with cosines.

        There are ``beam`` of them, or ``above`` in all layers but the last; -1 and -2 fill up.
        """
        top = queries @ self.vectors[:min(TOP, self.size)].T
        order = np.argsort(-top, axis=1)[:, :beam]
        found = [(order.astype(np.int32), np.take_along_axis(top, order, 1))]
        for links in self.links[:-1]:
            found.append(self._widen(queries, links, *found[-1], above or beam))
        return [*found[1:], self._widen(queries, self.links[-1], *found[-1], beam)]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes found for each query, with cosines; -1 and -2 fill up."""
        return self.descend(queries, beam, min(beam, 16))[-1]

    def _widen(self, queries: np.ndarray, links: np.ndarray, nodes: np.ndarray, near: np.ndarray,
               beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, own = len(queries), min(self.size, len(links))
        fill = max(0, beam - nodes.shape[1])
        nodes = np.pad(nodes[:, :beam], ((0, 0), (0, fill)), constant_values=-1)
        near = np.pad(near[:, :beam], ((0, 0), (0, fill)), constant_values=-2)
        done = nodes < 0
        met = np.full(n * own, -1, np.int32)
        start = np.arange(n)[:, None] * own
        met[(start + nodes)[~done]] = 0
        rows = np.arange(n)
        while rows.size:
            at = np.argsort(done[rows], axis=1, kind="stable")[:, :STEP]
            fresh = ~np.take_along_axis(done[rows], at, 1)
            rows, at, fresh = (x[fresh[:, 0]] for x in (rows, at, fresh))
            if not rows.size:
                break
            done[rows[:, None], at] = True
            ahead = links[np.where(fresh, nodes[rows[:, None], at], 0)]
            ahead = np.where(fresh[:, :, None], ahead, -1).reshape(len(rows), -1)
            place = start[rows] + ahead
            new = np.flatnonzero((ahead >= 0) & (met[np.maximum(place, 0)] < 0))
            to = place.ravel()[new]
            met[to] = np.arange(len(new), dtype=np.int32)
            new = new[met[to] == np.arange(len(new))]
            own_row = new // ahead.shape[1]
            close = np.full(ahead.shape, -2, np.float32)
            close.ravel()[new] = np.einsum("ij,ij->i", self.vectors[ahead.ravel()[new]], queries[rows[own_row]])
            both = np.concatenate([near[rows], close], axis=1)
            best = np.argpartition(-both, beam - 1, axis=1)[:, :beam]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(both, best, 1), axis=1), 1)
            near[rows] = np.take_along_axis(both, best, 1)
            nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], ahead], axis=1), best, 1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros(ahead.shape, bool)], axis=1), best, 1) | (near[rows] <= -2)
        return np.where(near > -2, nodes, -1), near

    def add(self, count: int, found: list[tuple[np.ndarray, np.ndarray]] | None = None) -> None:
        """Links the next ``count`` vectors to what they are near to, as ``descend`` found it."""
        first = self.size
        fresh = self.vectors[first:first + count]
        if not first:
            found = [(np.zeros((count, 0), np.int32), np.zeros((count, 0), np.float32))] * len(self.links)
        among = fresh @ fresh.T
        np.fill_diagonal(among, -2)
        peers = np.argsort(-among, axis=1)[:, :LINKS]
        self.size += count
        for links, held, (nodes, near) in zip(self.links, self._near, found):
            room = min(count, len(links) - first)
            if room <= 0:
                continue
            allowed = peers[:room] < room
            nodes = np.concatenate([nodes[:room], np.where(allowed, peers[:room] + first, -1)], axis=1)
            near = np.concatenate([near[:room], np.where(allowed, np.take_along_axis(among[:room], peers[:room], 1), -2)], axis=1)
            chosen, kept = self._spread(nodes, near, LINKS)
            links[first:first + room, :LINKS], held[first:first + room, :LINKS] = chosen, kept
            self._answer(links, held, np.repeat(np.arange(first, first + room), LINKS), chosen.ravel(), kept.ravel())

    def _spread(self, nodes: np.ndarray, near: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes that are nearer to the row's vector than to one chosen before; others fill up."""
        order = np.argsort(-near, axis=1)[:, :2 * most]
        nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        vectors = self.vectors[np.maximum(nodes, 0)]
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        chosen = np.zeros(nodes.shape, bool)
        for k in range(nodes.shape[1]):
            chosen[:, k] = ~((between[:, k] > near[:, k:k + 1]) & chosen).any(axis=1)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
        nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        fill = most - nodes.shape[1]
        nodes, near = np.pad(nodes, ((0, 0), (0, fill)), constant_values=-1), np.pad(near, ((0, 0), (0, fill)), constant_values=-2)
        return np.where(near > -2, nodes, -1), near

    def _answer(self, links: np.ndarray, held: np.ndarray, source: np.ndarray, target: np.ndarray, near: np.ndarray) -> None:
        """Links back; a full node keeps its nearest links."""
        known = target >= 0
        source, target, near = source[known], target[known], near[known]
        order = np.lexsort((-near, target))
        source, target, near = source[order], target[order], near[order]
        nodes, at, count = np.unique(target, return_index=True, return_counts=True)
        width = links.shape[1]
        place = np.arange(len(target)) - np.repeat(at, count)
        fits = place < width
        offer = np.full((len(nodes), width), -1, np.int32)
        offered = np.full((len(nodes), width), -2, np.float32)
        row = np.repeat(np.arange(len(nodes)), count)
        offer[row[fits], place[fits]], offered[row[fits], place[fits]] = source[fits], near[fits]
        offered[(offer[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -2
        both, closeness = np.concatenate([links[nodes], offer], axis=1), np.concatenate([held[nodes], offered], axis=1)
        best = np.argsort(-closeness, axis=1, kind="stable")[:, :width]
        held[nodes] = np.take_along_axis(closeness, best, 1)
        links[nodes] = np.where(held[nodes] > -2, np.take_along_axis(both, best, 1), -1)
