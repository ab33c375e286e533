"""A directed graph over unit vectors in which greedy walks reach near neighbours.

Vectors join the graph in batches.  A beam search through the graph so far
proposes neighbours for each new vector; pruning then keeps diverse ones: a
candidate goes if a kept neighbour is clearly closer to it than the new vector
is.  Each edge is also offered to its far end, which prunes by the same rule
when it has too many.  All steps work on whole batches of vectors.

Searches start from several nodes that lie far apart, so that a small group of
vectors far from a crowd is reached, too.  These nodes come first.
"""

from __future__ import annotations

import numpy as np

#: Most edges that leave a node.
DEGREE = 40
#: A candidate is pruned if a kept neighbour is nearer to it by this factor.
RELAXATION = 1.2
#: Candidates that a search keeps in view while the graph grows, and how many it follows at once.
BUILD_BEAM, FOLLOWED = 64, 4
#: The largest number of vectors that join at once; the first ones join in smaller batches.
LARGEST_BATCH = 256
#: Cells of the table in which a batch of searches marks the nodes it has seen.
SEEN_CELLS = 1 << 24
#: Nodes where searches start.
ENTRIES = 48
NONE = -1


def searches_at_once(nodes: int) -> int:
    return int(np.clip(SEEN_CELLS // max(nodes, 1), 16, LARGEST_BATCH))


def spread_first(vectors: np.ndarray) -> np.ndarray:
    """An order of all unit vectors that begins with ``ENTRIES`` far apart: each is the farthest from those before it."""
    nearest = np.full(len(vectors), -np.inf, np.float32)
    entries = []
    for _ in range(min(ENTRIES, len(vectors))):
        entries.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[entries[-1]])
        nearest[entries[-1]] = np.inf
    return np.concatenate([np.array(entries, np.int64), np.setdiff1d(np.arange(len(vectors)), entries)])


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, wanted: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk from the first ``ENTRIES`` nodes towards each wanted vector; all vectors have length one.

    Returns the nodes in view at the end, nearest first, their cosine
    similarities, and all nodes that were followed (``NONE`` where there are fewer).
    """
    count, entries = len(wanted), min(ENTRIES, len(vectors))
    beam = max(beam, entries)
    seen = np.full(count * len(vectors), NONE, np.int32)
    nodes = np.full((count, beam), NONE, np.int64)
    near = np.full((count, beam), -np.inf, np.float32)
    nodes[:, :entries] = np.arange(entries)
    near[:, :entries] = wanted @ vectors[:entries].T
    seen.reshape(count, -1)[:, :entries] = 0
    open_ = nodes != NONE
    followed = []
    while open_.any():
        ranked = np.where(open_, near, -np.inf)
        take = np.argpartition(-ranked, min(FOLLOWED, beam - 1), axis=1)[:, :FOLLOWED]
        chosen = np.where(np.take_along_axis(open_, take, 1), np.take_along_axis(nodes, take, 1), NONE)
        np.put_along_axis(open_, take, False, 1)
        followed.append(chosen)
        found = np.where((chosen != NONE)[:, :, None], edges[chosen], NONE).reshape(count, -1)
        # Each node is measured once for each search, also when several followed nodes lead to it.
        row, at = np.nonzero(found != NONE)
        cell = row * len(vectors) + found[row, at]
        new = seen[cell] == NONE
        row, at, cell = row[new], at[new], cell[new]
        order = np.arange(len(cell), dtype=np.int32)
        seen[cell] = order
        first = seen[cell] == order
        row, at = row[first], at[first]
        gain = np.full(found.shape, -np.inf, np.float32)
        gain[row, at] = np.einsum("ij,ij->i", wanted[row], vectors[found[row, at]])
        all_near = np.concatenate([near, gain], 1)
        best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near = np.take_along_axis(all_near, best, 1)
        nodes = np.where(near > -np.inf, np.take_along_axis(np.concatenate([nodes, found], 1), best, 1), NONE)
        open_ = np.take_along_axis(np.concatenate([open_, gain > -np.inf], 1), best, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1), np.concatenate(followed, 1)


def prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each node of ``own``, at most ``DEGREE`` diverse neighbours among its candidates."""
    near = np.einsum("id,icd->ic", vectors[own], vectors[candidates])
    near[(candidates == NONE) | (candidates == own[:, None])] = -np.inf
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    left = near > -np.inf
    left[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    # Squared distances of unit vectors are 2 - 2 * cosine.
    gap = 1 - near
    there = vectors[candidates]
    apart = 1 - there @ there.transpose(0, 2, 1)
    kept = np.full((len(own), DEGREE), NONE, np.int32)
    rows = np.arange(len(own))
    for k in range(DEGREE):
        pick = left.argmax(1)
        some = left[rows, pick]
        if not some.any():
            break
        kept[some, k] = candidates[rows, pick][some]
        left &= RELAXATION**2 * apart[rows, pick] > gap
        left[rows, pick] = False
    return kept


def _offer_back(vectors: np.ndarray, edges: np.ndarray, own: np.ndarray) -> None:
    """Give the far ends of the new nodes' edges an edge back; of very many, the nearest are considered."""
    source, at = np.nonzero(edges[own] != NONE)
    target, source = edges[own][source, at].astype(np.int64), own[source]
    near = np.einsum("ij,ij->i", vectors[target], vectors[source])
    order = np.lexsort((-near, target))
    target, source = target[order], source[order]
    ends, start, size = np.unique(target, return_index=True, return_counts=True)
    rank = np.arange(len(target)) - np.repeat(start, size)
    row = np.repeat(np.arange(len(ends)), size)
    few = rank < 2 * DEGREE
    offered = np.full((len(ends), int(min(size.max(initial=0), 2 * DEGREE))), NONE, np.int64)
    offered[row[few], rank[few]] = source[few]
    together = np.concatenate([edges[ends].astype(np.int64), offered], 1)
    full = (together != NONE).sum(1) > DEGREE
    packed = np.take_along_axis(together, np.argsort(together == NONE, axis=1, kind="stable"), 1)
    edges[ends[~full]] = packed[~full, :DEGREE]
    for part in np.array_split(np.flatnonzero(full), max(1, int(full.sum()) // LARGEST_BATCH)):
        if len(part):
            edges[ends[part]] = prune(vectors, ends[part], together[part])


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """``edges[i]``: the neighbours of unit vector ``i``, padded with ``NONE``; ``vectors`` are ordered by :func:`spread_first`."""
    edges = np.full((len(vectors), DEGREE), NONE, np.int32)
    done = min(1, len(vectors))
    while done < len(vectors):
        new = np.arange(done, min(len(vectors), done + min(done, searches_at_once(len(vectors)))))
        own = vectors[new]
        _, _, met = beam_search(vectors[:done], edges[:done], own, BUILD_BEAM)
        # Vectors of one batch can't meet in the graph yet, so the nearest of them are proposed directly.
        beside = own @ own.T
        np.fill_diagonal(beside, -np.inf)
        few = min(8, len(new) - 1)
        mates = new[np.argpartition(-beside, few, axis=1)[:, :few]] if few else np.zeros((len(new), 0), np.int64)
        edges[new] = prune(vectors, new, np.concatenate([met, mates], 1))
        _offer_back(vectors, edges, new)
        done = int(new[-1]) + 1
    return edges
