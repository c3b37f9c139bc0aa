"""KD-tree for nearest-neighbor search over one shard of integer vectors (Friedman, Bentley and Finkel, 1977)."""

import heapq
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Metric(NamedTuple):
    """Functions to score points against a query (higher is closer) and find the best point in each bounding box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best_in_box: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


METRICS = {
    "inner_product": Metric(
        scores=lambda points, query: points @ query,
        best_in_box=lambda lows, highs, query: np.where(query < 0, lows, highs),
    ),
    "euclidean": Metric(
        scores=lambda points, query: -((points - query) ** 2).sum(axis=1),
        best_in_box=lambda lows, highs, query: np.minimum(
            np.maximum(query, lows), highs
        ),
    ),
}


class KDTree(NamedTuple):
    """A KD-tree stored in arrays as a complete binary tree.

    Node `i` has children `2i + 1` and `2i + 2` and a bounding box from `lows[i]` to `highs[i]`. Leaf `j` holds the
    slice `edges[j]:edges[j + 1]` of `ids` and `points`.
    """

    ids: np.ndarray
    edges: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KDTree":
        """Build a tree by median splits on the widest dimension until leaves have at most `leaf_size` (>= 2) points."""
        level, lows, highs = [np.arange(len(ids))], [], []
        while True:
            lows += [points[rows].min(axis=0) for rows in level]
            highs += [points[rows].max(axis=0) for rows in level]
            if max(map(len, level)) <= leaf_size:
                order = np.concatenate(level)
                leaf_offsets = np.cumsum([0, *map(len, level)])
                return cls(
                    ids[order],
                    leaf_offsets,
                    points[order],
                    np.array(lows),
                    np.array(highs),
                )
            split_axes = np.argmax(
                np.subtract(highs[-len(level) :], lows[-len(level) :]), axis=1
            )
            partitioned = [
                rows[np.argpartition(points[rows, axis], len(rows) // 2)]
                for rows, axis in zip(level, split_axes)
            ]
            level = [
                half
                for rows in partitioned
                for half in np.split(rows, [len(rows) // 2])
            ]

    def search(
        self, query: np.ndarray, k: int, min_score: int, skip_id: int, metric: Metric
    ) -> list[tuple[int, int]]:
        """Return the top `k` (id, score) pairs scoring at least `min_score`, breaking ties by smallest id.

        Uses best-first search: nodes are visited in descending order of their bounding box's upper bound on the
        score, until that bound falls below the k-th best score found so far.
        """
        first_leaf, top_k, frontier = len(self.lows) // 2, [], []

        def push_nodes(start: int, end: int) -> None:
            bounds = metric.scores(
                metric.best_in_box(self.lows[start:end], self.highs[start:end], query),
                query,
            )
            for node, bound in enumerate(bounds.tolist(), start):
                heapq.heappush(frontier, (-bound, node))

        push_nodes(0, 1)
        while frontier and -frontier[0][0] >= min_score:
            _, node = heapq.heappop(frontier)
            if node < first_leaf:
                push_nodes(2 * node + 1, 2 * node + 3)
                continue
            rows = slice(*self.edges[node - first_leaf : node - first_leaf + 2])
            scores = metric.scores(self.points[rows], query)
            if scores.max() >= min_score:
                mask = (scores >= min_score) & (self.ids[rows] != skip_id)
                top_k = sorted(
                    [
                        *top_k,
                        *zip((-scores[mask]).tolist(), self.ids[rows][mask].tolist()),
                    ]
                )[:k]
                min_score = -top_k[-1][0] if len(top_k) == k else min_score
        return [(point_id, -int(neg_score)) for neg_score, point_id in top_k]
