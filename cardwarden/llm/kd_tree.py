"""KD-tree for best-first maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

from math import ceil, log2

import numpy as np

# Sentinels for empty result slots: any real score beats NO_SCORE, and no id loses a tie to NO_ID.
NO_SCORE, NO_ID = -(2**63) + 2, 2**63 - 1
_NOT_QUEUED = NO_SCORE - 1


class KDTree:
    """KD-tree that splits each node at the median of its widest dimension and stores its tight bounding box.

    Nodes use binary heap indexing: the root is 1, and the children of n are 2n and 2n + 1.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self.first_leaf = 1 << max(0, ceil(log2(len(ids) / max(leaf_size, 2))))
        self.lows, self.highs = np.zeros(
            (2, 2 * self.first_leaf, points.shape[1]), np.int64
        )
        self.spans = {1: slice(0, len(ids))}
        order = np.argsort(ids)
        for node in range(1, 2 * self.first_leaf):
            span = self.spans[node]
            node_points = points[order[span]]
            self.lows[node], self.highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self.first_leaf:
                split_dim = np.argmax(self.highs[node] - self.lows[node])
                order[span] = order[span][
                    np.argsort(node_points[:, split_dim], kind="stable")
                ]
                median = (span.start + span.stop) // 2
                self.spans[2 * node], self.spans[2 * node + 1] = slice(
                    span.start, median
                ), slice(median, span.stop)
        self.ids, self.points = ids[order], points[order]
        self.leaves_scanned = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Update each query's top-k ``scores`` and ``ids`` in place, sorted by descending score.

        The last score in a row is the pruning threshold for points and bounding boxes. Each query has its own
        priority queue of nodes. On each iteration, every active query expands the node with the highest upper
        bound, and stops once that bound falls below its threshold.
        """
        queued_bounds = np.full((len(queries), 2 * self.first_leaf), _NOT_QUEUED)
        queued_bounds[:, 1] = self._bounds(queries, 1)
        # Floating-point products are much faster, and are exact as long as every sum stays below 2^53.
        max_abs_score = (
            int(np.abs(queries).max(initial=0))
            * int(np.abs(self.points).max())
            * queries.shape[1]
        )
        dtype = np.float64 if max_abs_score < 2**53 else np.int64
        query_matrix = queries.astype(dtype)
        point_matrix = self.points.astype(dtype)

        active = np.arange(len(queries))
        while len(active):
            nodes = queued_bounds[active].argmax(axis=1)
            can_improve = queued_bounds[active, nodes] >= scores[active, -1]
            active = active[can_improve]
            nodes = nodes[can_improve]
            queued_bounds[active, nodes] = _NOT_QUEUED
            is_internal = nodes < self.first_leaf
            for children in (2 * nodes[is_internal], 2 * nodes[is_internal] + 1):
                queued_bounds[active[is_internal], children] = self._bounds(
                    queries[active[is_internal]], children
                )
            for leaf in np.unique(nodes[~is_internal]):
                query_rows = active[nodes == leaf]
                span = self.spans[leaf]
                products = (query_matrix[query_rows] @ point_matrix[span].T).astype(
                    np.int64
                )
                products[query_ids[query_rows, None] == self.ids[span]] = _NOT_QUEUED
                _merge_top_k(scores, ids, query_rows, products, self.ids[span])
                self.leaves_scanned += len(query_rows)

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return each query's maximum possible inner product within its node's bounding box."""
        return np.maximum(queries * self.lows[nodes], queries * self.highs[nodes]).sum(
            axis=1
        )


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
):
    """Merge new candidates into the top-k results of ``rows`` in place. Ties go to the smaller id."""
    can_improve = new_scores.max(axis=1) >= scores[rows, -1]
    if can_improve.any():
        rows = rows[can_improve]
        new_scores = new_scores[can_improve]
        all_scores = np.hstack([scores[rows], new_scores])
        all_ids = np.hstack([ids[rows], np.broadcast_to(new_ids, new_scores.shape)])
        top_k = np.lexsort((all_ids, -all_scores))[:, : scores.shape[1]]
        scores[rows], ids[rows] = np.take_along_axis(
            all_scores, top_k, 1
        ), np.take_along_axis(all_ids, top_k, 1)
