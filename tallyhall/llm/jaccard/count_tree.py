"""An R-tree over the count vectors of sets (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).

A set's elements are hashed into buckets, and the bucket counts form a point. The intersection size of two sets is at
most the sum of their points' element-wise minima, and the union size is at least the sum of the maxima. The corners of
a bounding box give the same two bounds for every point inside it.
"""

import numpy as np

from tallyhall.llm.arrays import offsets_to_segment_ids

FANOUT = 16


def build_count_vectors(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one count vector per set. Buckets average about two elements, which keeps the bounds tight."""
    n_sets = len(offsets) - 1
    n_buckets = max(8, len(hashes) // (2 * n_sets))
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_buckets + hashes % n_buckets,
        minlength=n_sets * n_buckets,
    )
    return counts.astype(np.int32).reshape(n_sets, n_buckets)


class CountTree:
    """A packed R-tree: node i of a level has up to `FANOUT` children, starting at ``i * FANOUT`` in the level below."""

    def __init__(self, points: np.ndarray):
        self._order = _bulk_load_order(points, np.arange(len(points)))
        self._points = points[self._order]
        self._sizes = self._points.sum(axis=1)
        self._boxes = []
        low = self._points
        high = self._points
        min_sizes = self._sizes
        while (n_children := len(low)) > FANOUT:
            starts = np.arange(0, n_children, FANOUT)
            low = np.minimum.reduceat(low, starts)
            high = np.maximum.reduceat(high, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._boxes.insert(0, (low, high, min_sizes, n_children))
        self._roots = np.arange(len(low))

    def candidates(
        self, query: np.ndarray, percent: int, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return the indices of eligible points whose sets may be at least ``percent`` similar to the ``query`` set."""
        nodes, query_size = self._roots, query.sum()
        for low, high, min_sizes, n_children in self._boxes:
            overlap = np.minimum(high[nodes], query).sum(axis=1)
            union = np.maximum(
                np.maximum(low[nodes], query).sum(axis=1),
                query_size + min_sizes[nodes] - overlap,
            )
            children = (
                nodes[100 * overlap >= percent * union, None] * FANOUT
                + np.arange(FANOUT)
            ).ravel()
            nodes = children[children < n_children]
        nodes = nodes[is_eligible[self._order[nodes]]]
        overlap = np.minimum(self._points[nodes], query).sum(axis=1)
        return self._order[
            nodes[
                100 * overlap >= percent * (query_size + self._sizes[nodes] - overlap)
            ]
        ]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively splitting the highest-variance dimension at a node boundary, down to leaf size."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    split_at = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split_at]),
            _bulk_load_order(points, indices[split_at:]),
        ]
    )
