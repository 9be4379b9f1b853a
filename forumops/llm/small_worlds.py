"""A hierarchical navigable small-world graph over one shard of vectors.

Every vector stands in the lowest layer, and a shrinking random part of them in each layer above.
Rows are ordered by their top layer, so each layer holds the first rows of the table. A search walks
down the layers towards the query and keeps a beam of the nearest rows in the lowest one. All steps
run for many vectors at once: rows are inserted in growing batches, and queries searched in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Vectors handled at a time, and the widest beam of a search.
BATCH, WIDEST = 512, 128


class SmallWorld:
    """``vectors`` must have length 1."""

    def __init__(self, vectors: np.ndarray, width: int = 16, beam: int = 48, seed: int = 1):
        self.width = width
        level = (-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(width)).astype(int)
        #: Where each row of the graph stood in the given table.
        self.order = np.argsort(-level, kind="stable")
        self.vectors = vectors[self.order].astype(np.float32)
        counts = [int((level >= x).sum()) for x in range(level.max(initial=0), -1, -1)]
        self.layers: list[np.ndarray] = []  # from the highest; neighbours of each row, or -1
        for count in counts:
            links = np.full((count, width), -1, dtype=np.int64)
            if self.layers:
                done = len(self.layers[-1])
                links[:done] = self.layers[-1]
            else:
                done = min(count, width)
                links[:done] = self._choose(np.arange(done), np.tile(np.arange(done), (done, 1)))
            self.layers.append(links)
            while done < count:
                new = np.arange(done, min(count, 2 * done, done + BATCH))
                near, _ = self.search(self.vectors[new], beam, done)
                among = self.vectors[new] @ self.vectors[new].T
                own = new[np.argsort(-among, axis=1)[:, : width + 1]]
                links[new] = self._choose(new, np.hstack([near, own]))
                self._link_back(links, new)
                done = int(new[-1]) + 1

    def _choose(self, rows: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to ``width`` neighbours for each row: first those that are nearer to the row than to
        any neighbour chosen before, so that links lead in all directions, then the nearest others."""
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == rows[:, None]] = -1
        likeness = np.where(near >= 0, np.einsum("rcd,rd->rc", self.vectors[near], self.vectors[rows]), -np.inf)
        order = np.argsort(-likeness, axis=1, kind="stable")[:, : 3 * self.width]
        near, likeness = np.take_along_axis(near, order, 1), np.take_along_axis(likeness, order, 1)
        between = self.vectors[near] @ self.vectors[near].transpose(0, 2, 1)
        spread = np.zeros(near.shape, dtype=bool)
        for c in range(near.shape[1]):
            spread[:, c] = (near[:, c] >= 0) & ~(spread & (between[:, c] > likeness[:, c, None])).any(axis=1)
        first = np.argsort(np.where(near < 0, 2, ~spread), axis=1, kind="stable")[:, : self.width]
        out = np.full((len(rows), self.width), -1, dtype=np.int64)
        out[:, : first.shape[1]] = np.take_along_axis(near, first, 1)
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        source, target = np.repeat(new, self.width), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        likeness = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-likeness, target))
        source, target = source[order], target[order]
        rows, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        offered = np.full((len(rows), 2 * self.width), -1, dtype=np.int64)
        fits = place < offered.shape[1]
        offered[np.searchsorted(rows, target[fits]), place[fits]] = source[fits]
        for at in range(0, len(rows), BATCH):
            part = rows[at: at + BATCH]
            links[part] = self._choose(part, np.hstack([links[part], offered[at: at + BATCH]]))

    def search(self, queries: np.ndarray, beam: int, known: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest rows that the walk finds for each query (-1 for none), and their
        cosines, both in descending order. Only the first ``known`` rows of the lowest layer exist."""
        queries = queries.astype(np.float32)
        entry = np.zeros((len(queries), 1), dtype=np.int64)
        for links in self.layers[:-1]:
            entry = self._walk(queries, links, entry, 4)[0][:, :1]
        return self._walk(queries, self.layers[-1][:known], entry, beam)

    def _walk(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        all_near, all_likeness = [], []
        for at in range(0, len(queries), BATCH):
            q = queries[at: at + BATCH]
            one = np.arange(len(q))[:, None]
            near = np.full((len(q), beam), -1, dtype=np.int64)
            near[:, :1] = entry[at: at + BATCH]
            likeness = np.full((len(q), beam), -np.inf, dtype=np.float32)
            likeness[:, 0] = np.einsum("qd,qd->q", self.vectors[near[:, 0]], q)
            seen = np.zeros((len(q), len(links) + 1), dtype=bool)  # the last column stands for -1
            seen[:, -1] = True
            seen[one, near[:, :1]] = True
            todo = near >= 0
            while todo.any():
                best = np.argsort(np.where(todo, -likeness, np.inf), axis=1, kind="stable")[:, :4]
                rows = np.where(np.take_along_axis(todo, best, 1), np.take_along_axis(near, best, 1), -1)
                np.put_along_axis(todo, best, False, axis=1)
                found = np.where(rows[:, :, None] >= 0, links[rows], -1).reshape(len(q), -1)
                found = np.sort(found, axis=1)
                found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
                found[seen[one, found]] = -1
                seen[one, found] = True
                close = np.where(found >= 0, np.einsum("qcd,qd->qc", self.vectors[found], q), -np.inf)
                near, likeness, todo = np.hstack([near, found]), np.hstack([likeness, close]), np.hstack([todo, found >= 0])
                keep = np.argsort(-likeness, axis=1, kind="stable")[:, :beam]
                near, likeness, todo = (np.take_along_axis(x, keep, 1) for x in (near, likeness, todo))
            all_near.append(near)
            all_likeness.append(likeness)
        if not all_near:
            return np.zeros((0, beam), dtype=np.int64), np.zeros((0, beam), dtype=np.float32)
        return np.concatenate(all_near), np.concatenate(all_likeness)


def _close(graph: SmallWorld, queries: np.ndarray, floor: float, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``queries`` and of the graph whose cosine is ``floor`` or more, as far as the beams
    reach, and the rows of ``queries`` that were compared with the whole graph.

    A query's beam is doubled while all of it is that close. Beyond ``WIDEST`` a walk costs more than
    comparing the query with every row of the graph, which is done instead and misses none.
    """
    rows, found, open_rows = [], [], np.arange(len(queries))
    while len(open_rows) and beam <= WIDEST and beam < len(graph.vectors):
        near, likeness = graph.search(queries[open_rows], beam)
        close = likeness >= floor
        full = close.all(axis=1)
        i, j = np.nonzero(close & ~full[:, None])
        rows.append(open_rows[i])
        found.append(near[i, j])
        open_rows, beam = open_rows[full], 2 * beam
    i, j = np.nonzero(queries[open_rows] @ graph.vectors.T >= floor)
    return np.concatenate([*rows, open_rows[i]]), np.concatenate([*found, j]), open_rows


def _mean_recall(graph: SmallWorld, queries: np.ndarray, own: np.ndarray, floor: float, beam: int) -> float:
    """The share of its close rows that a query's walk finds, without the query's own row.

    It is averaged over the queries that have such rows, so that a large group counts no more than a
    pair. Queries compared with the whole graph miss nothing and would hide the others: they are
    left out. Without any query to judge by, the recall is 1.
    """
    shares = []
    for at in range(0, len(queries), BATCH):
        part, self_row = queries[at: at + BATCH], own[at: at + BATCH]
        i, j, compared = _close(graph, part, floor, beam)
        found = np.bincount(i[graph.order[j] != self_row[i]], minlength=len(part))
        i, j = np.nonzero(part @ graph.vectors.T >= floor)
        truth = np.bincount(i[graph.order[j] != self_row[i]], minlength=len(part))
        truth[compared] = 0
        shares.append(np.minimum(found, truth)[truth > 0] / truth[truth > 0])
    shares = np.concatenate(shares) if shares else np.zeros(0)
    return float(shares.mean()) if len(shares) else 1.0


def close_pairs(graph: SmallWorld, queries: np.ndarray, own: np.ndarray, least: float, recall: float = 0.999, beam: int = 32,
                audit: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of unit ``queries`` and of the graph's table whose cosine may reach ``least``, in blocks.

    ``own`` is each query's own row in the graph's table, or -1 if it has none. First about ``audit``
    queries are compared with all rows of the graph; while their walks find less than ``recall`` of
    the other close rows, averaged over these queries, all beams are doubled.
    """
    floor = least - 1e-5  # the graph works in single precision; callers verify in double
    queries = queries.astype(np.float32)
    sample = slice(None, None, max(1, len(queries) // audit))
    while beam <= WIDEST and _mean_recall(graph, queries[sample], own[sample], floor, beam) < recall:
        beam *= 2
    for at in range(0, len(queries), BATCH):
        i, j, _ = _close(graph, queries[at: at + BATCH], floor, beam)
        yield i + at, graph.order[j]
