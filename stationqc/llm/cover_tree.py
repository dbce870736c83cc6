"""Cover trees over integer vectors, with exact dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006), with many points per leaf so that scoring can use
matrix multiplication. The pruning bound is from Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014).
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from stationqc.llm.words import concat_ranges

# The covering radius shrinks by this factor at each level.
BASE = 1.3
# Cap the fan-out: in high dimensions all points are far apart, so each would otherwise become its own child.
MAX_CHILDREN = 64
NO_SCORE = -np.iinfo(np.int64).max

_BATCH_POINTS = 512


class CoverTree(NamedTuple):
    """Array-backed cover tree. Node ``n`` holds ``points[start[n]:end[n]]``, all within ``radius[n]`` of the first.

    Its children are the nodes in ``range(children[n], children[n + 1])``. Node 0 is the root.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        downcast_points = self.points.astype(
            np.min_scalar_type(-np.abs(self.points).max(initial=0) - 1)
        )
        np.savez(buffer, **self._replace(points=downcast_points)._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(serialized)))


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int = 64) -> CoverTree:
    """Build a tree over at least one point, picking child centres by farthest-first traversal from the parent's."""
    order = np.arange(len(ids))
    coordinates = points.astype(np.float64)
    nodes, radii, children = [(0, len(ids))], [], []
    for start, end in nodes:
        node_points = coordinates[order[start:end]]
        min_distances = _l2_norms(node_points - node_points[0])
        assignments = np.zeros(end - start, np.int64)
        radii.append(min_distances.max())
        children.append(len(nodes))
        if end - start <= leaf_size or radii[-1] == 0:
            continue
        for child in range(1, min(MAX_CHILDREN, 2 * (end - start) // leaf_size)):
            if min_distances.max() <= radii[-1] / BASE:
                break
            distances = _l2_norms(node_points - node_points[min_distances.argmax()])
            assignments[distances < min_distances] = child
            min_distances = np.minimum(min_distances, distances)
        order[start:end] = order[start:end][np.lexsort((min_distances, assignments))]
        child_offsets = start + np.cumsum([0, *np.bincount(assignments)])
        nodes.extend(zip(child_offsets[:-1], child_offsets[1:]))
    return CoverTree(
        ids[order],
        points[order],
        *np.array(nodes).T,
        np.array(radii),
        np.array([*children, len(nodes)]),
    )


class DualTreeSearch:
    """Find the top ``k`` ``scores`` and ``ids`` in ``data`` for each point in ``queries``, excluding its own id.

    Ties are broken by the smaller id. ``bars`` holds per-query thresholds: only higher scores are returned, and
    unfilled slots hold the threshold. ``scored`` counts the inner products computed after pruning.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        bars: np.ndarray | int = NO_SCORE,
    ) -> None:
        self.queries = queries
        self.data = data
        self.k = k
        self.scored = 0
        self.scores = np.full((len(queries.ids), k), np.reshape(bars, (-1, 1)))
        self.ids = np.zeros_like(self.scores)
        self._query_centres = queries.points[queries.start].astype(np.float64)
        self._data_centres = data.points[data.start].astype(np.float64)
        self._query_reach = _l2_norms(self._query_centres) + queries.radius
        self._data_lengths = _l2_norms(self._data_centres)
        score_bound = self._query_reach[0] * (self._data_lengths[0] + data.radius[0])
        self._rounding = 1e-9 * score_bound
        # Doubles are exact up to 2**53, and much faster than integers.
        self._number = np.float64 if score_bound < 2**52 else np.int64
        stack = [(0, np.array([0]))]
        while stack:
            stack += self._visit(*stack.pop())

    def _visit(
        self, query_node: int, nodes: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Prune the data ``nodes`` for one query node and return the pairs to visit next, most promising last."""
        queries, data = self.queries, self.data
        rows = slice(queries.start[query_node], queries.end[query_node])
        centre_scores = self._data_centres[nodes] @ self._query_centres[query_node]
        slack = (
            queries.radius[query_node] * self._data_lengths[nodes]
            + data.radius[nodes] * self._query_reach[query_node]
        )
        is_candidate = (
            centre_scores + slack + self._rounding >= self.scores[rows, -1].min()
        )
        nodes = nodes[is_candidate][np.argsort(-centre_scores[is_candidate])]
        if not len(nodes):
            return []

        query_children = range(
            queries.children[query_node], queries.children[query_node + 1]
        )
        starts = data.children[nodes]
        ends = data.children[nodes + 1]
        expand = (starts < ends) & (
            data.radius[nodes] >= (queries.radius[query_node] if query_children else 0)
        )
        batch_size = max(
            1,
            np.searchsorted(
                np.cumsum(data.end[nodes] - data.start[nodes]), _BATCH_POINTS, "right"
            ),
        )
        if batch_size < len(nodes):
            return [(query_node, nodes[batch_size:]), (query_node, nodes[:batch_size])]
        if expand.any():
            return [
                (
                    query_node,
                    np.concatenate(
                        [
                            nodes[~expand],
                            concat_ranges(starts[expand], (ends - starts)[expand]),
                        ]
                    ),
                )
            ]
        if not query_children:
            self._score(rows, nodes)
        return [(child, nodes) for child in query_children]

    def _score(self, query_rows: slice, leaves: np.ndarray) -> None:
        """Score a query leaf against data leaves and update the top k, pruning with per-query upper bounds."""
        points = self.queries.points[query_rows].astype(np.float64)
        upper_bounds = points @ self._data_centres[leaves].T + np.outer(
            _l2_norms(points), self.data.radius[leaves]
        )
        is_candidate = upper_bounds + self._rounding >= self.scores[query_rows, -1:]
        rows = query_rows.start + np.flatnonzero(is_candidate.any(axis=1))
        leaves = leaves[is_candidate.any(axis=0)]
        data_rows = concat_ranges(
            self.data.start[leaves], self.data.end[leaves] - self.data.start[leaves]
        )
        query_points = self.queries.points[rows].astype(self._number)
        for batch in np.split(
            data_rows, range(_BATCH_POINTS, len(data_rows), _BATCH_POINTS)
        ):
            scores = (
                query_points @ self.data.points[batch].astype(self._number).T
            ).astype(np.int64)
            ids = self.data.ids[batch]
            scores[self.queries.ids[rows, None] == ids] = NO_SCORE
            self.scored += scores.size
            scores = np.hstack([self.scores[rows], scores])
            ids = np.hstack(
                [self.ids[rows], np.broadcast_to(ids, (len(query_points), len(ids)))]
            )
            row, column = np.nonzero(
                scores >= np.partition(scores, -self.k, axis=1)[:, [-self.k]]
            )
            ranked = np.lexsort((ids[row, column], -scores[row, column], row))
            top_k = ranked[
                np.searchsorted(row, np.arange(len(query_points)))[:, None]
                + np.arange(self.k)
            ]
            self.scores[rows], self.ids[rows] = (
                scores[row[top_k], column[top_k]],
                ids[row[top_k], column[top_k]],
            )
