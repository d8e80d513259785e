"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Vectors lie in random order and every level links the first sixteenth of the
level below, so a position means the same vector on all levels. Vectors join a
level in batches: a search from the level above finds their neighbours, and
links are kept both ways, the nearest first. A few random links per vector hold
dense groups together. Searches run for many queries at once.
"""

from __future__ import annotations

import numpy as np

LINKS = 24
RANDOM_LINKS = 4
THINNING = 16
BATCH = 512


def _search_level(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                  beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (-1 for none) and cosines of the ``beam`` nearest found from ``entry``, best first."""
    count, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, -1] = True
    found = np.full((count, beam), -1)
    score = np.full((count, beam), -2.0, np.float32)
    done = np.ones((count, beam), bool)
    found[:, 0], done[:, 0] = entry, False
    score[:, 0] = np.einsum("ij,ij->i", queries, vectors[entry])
    seen[rows, entry] = True
    while len(active := rows[~done.all(axis=1)]):
        # The four best unexpanded candidates of every query; -2 marks the others.
        open_ = np.where(done[active], -3, score[active])
        best = np.argsort(-open_, axis=1)[:, :4]
        usable = np.take_along_axis(open_, best, 1) > -3
        done[active[:, None], best] = True
        near = np.where(usable[:, :, None], links[found[active[:, None], best]], -1)
        near = near.reshape(len(active), -1)
        near = np.where(seen[active[:, None], near], -1, near)
        # A neighbour reached twice in one step counts once.
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        seen[active[:, None], near] = True
        cosine = np.einsum("ijk,ik->ij", vectors[near], queries[active])
        cosine[near < 0] = -2
        ids = np.concatenate([found[active], near], axis=1)
        values = np.concatenate([score[active], cosine], axis=1)
        closed = np.concatenate([done[active], near < 0], axis=1)
        order = np.argsort(-values, axis=1, kind="stable")[:, :beam]
        found[active] = np.take_along_axis(ids, order, 1)
        score[active] = np.take_along_axis(values, order, 1)
        done[active] = np.take_along_axis(closed, order, 1)
    return found, score


def _nearest_links(links: np.ndarray, weight: np.ndarray, a: np.ndarray, b: np.ndarray,
                   cosine: np.ndarray) -> None:
    """Adds links from ``a`` to ``b`` and keeps the LINKS nearest of each ``a``."""
    nodes = np.unique(a)
    old = links[nodes] >= 0
    a = np.concatenate([np.repeat(nodes, old.sum(axis=1)), a])
    b = np.concatenate([links[nodes][old], b])
    cosine = np.concatenate([weight[nodes][old], cosine])
    order = np.lexsort((b, -cosine, a))
    a, b, cosine = a[order], b[order], cosine[order]
    fresh = np.ones(len(a), bool)
    fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b, cosine = a[fresh], b[fresh], cosine[fresh]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    keep = rank < LINKS
    links[a[keep], rank[keep]], weight[a[keep], rank[keep]] = b[keep], cosine[keep]


def build(vectors: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Link tables of all levels, the smallest first; -1 stands for no link.

    ``vectors`` are in random order and of length 1.
    """
    rng = np.random.default_rng(seed)
    sizes = [len(vectors)]
    while sizes[0] > 4 * THINNING:
        sizes.insert(0, sizes[0] // THINNING)
    levels: list[np.ndarray] = []
    for size in sizes:
        links = np.full((size, LINKS + RANDOM_LINKS), -1)
        links[:, LINKS:] = rng.integers(0, size, (size, RANDOM_LINKS))
        weight = np.full((size, LINKS), -2.0, np.float32)
        start = 0
        while start < size:
            end = min(size, start + max(LINKS, min(start, BATCH)))
            new = vectors[start:end]
            cosine = new @ new.T
            np.fill_diagonal(cosine, -2)
            near = np.broadcast_to(np.arange(start, end), cosine.shape)
            if start:
                known = np.where(links[:start] < start, links[:start], -1)
                found, score = _search_level(vectors[:start], known, new,
                                             np.minimum(_entries(vectors, levels, new), start - 1),
                                             2 * LINKS)
                near = np.concatenate([found, near], axis=1)
                cosine = np.concatenate([score, cosine], axis=1)
            order = np.argsort(-cosine, axis=1)[:, :LINKS]
            near, cosine = (np.take_along_axis(x, order, 1) for x in (near, cosine))
            used = cosine > -2
            a = np.repeat(np.arange(start, end), used.sum(axis=1))
            b, cosine = near[used], cosine[used]
            _nearest_links(links[:, :LINKS], weight, np.concatenate([a, b]), np.concatenate([b, a]),
                           np.concatenate([cosine, cosine]))
            start = end
        levels.append(links)
    return levels


def _entries(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where each query enters the level below ``levels``."""
    entry = np.zeros(len(queries), np.int64)
    for links in levels:
        entry = _search_level(vectors[:len(links)], links, queries, entry, 8)[0][:, 0]
    return entry


def search(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray,
           beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (-1 for none) and cosines of the ``beam`` nearest vectors found, best first."""
    entry = _entries(vectors, levels[:-1], queries)
    return _search_level(vectors, levels[-1], queries, entry, min(beam, len(vectors)))
