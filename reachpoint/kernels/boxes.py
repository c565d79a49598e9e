"""A bounding-box spatial index for pruning distance comparisons within a task."""

import math
from collections.abc import Iterator

import numpy as np

from reachpoint.kernels.geometry import box_gap

# Target number of (query, box) pairs per batch; larger batches are split.
_PAIRS_PER_BATCH = 2**15


class BoxTree:
    """A k-d tree that recursively splits points at the median of their widest axis.

    `rows[leaf]` holds a leaf's point indices. Leaves are padded to equal length with duplicate
    points, and the `real[leaf]` mask is false for padding entries.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        depth = max(0, math.ceil(math.log2(len(points) / leaf_size)))
        padding = np.linspace(0, len(points) - 1, -len(points) % 2**depth, dtype=int)
        padded_rows = np.concatenate([np.arange(len(points)), padding])
        coords = np.ascontiguousarray(points[padded_rows].T)
        order = np.arange(len(padded_rows))[None]
        self._splits = []
        for _ in range(depth):
            axis = np.ptp(coords.take(order, axis=1), axis=2).argmax(axis=0)
            mid = order.shape[1] // 2
            partition_order = np.argpartition(coords[axis[:, None], order], mid, axis=1)
            order = np.take_along_axis(order, partition_order, axis=1)
            self._splits.append((axis, coords[axis, order[:, mid]]))
            order = order.reshape(-1, mid)
        self.rows = padded_rows[order]
        self.real = order < len(points)
        self.set_boxes(points[self.rows].min(axis=1), points[self.rows].max(axis=1))

    def set_boxes(self, low: np.ndarray, high: np.ndarray) -> None:
        """Set the leaf bounding boxes and rebuild each internal node's box from its children."""
        self.low, self.high = low, high
        self._levels = []
        while len(low) > 1:
            self._levels.insert(0, (low, high))
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each query point."""
        node = np.zeros(len(queries), int)
        query = np.arange(len(queries))
        for axis, split_value in self._splits:
            node = 2 * node + (queries[query, axis[node]] >= split_value[node])
        return node

    def within(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query, leaf) indices for leaf boxes within `reach`, in query order."""
        queries = np.ascontiguousarray(queries)
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries), int))]
        while stack:
            level, query, node = stack.pop()
            if len(query) > _PAIRS_PER_BATCH and query[0] < query[-1]:
                mid = np.searchsorted(query, (query[0] + query[-1]) // 2, side="right")
                stack += [
                    (level, query[mid:], node[mid:]),
                    (level, query[:mid], node[:mid]),
                ]
            elif level == len(self._levels):
                yield query, node
            else:
                query, node = query.repeat(2), (2 * node[:, None] + [0, 1]).ravel()
                low, high = (
                    corner.take(node, axis=0) for corner in self._levels[level]
                )
                query_points = queries.take(query, axis=0)
                in_radius = (
                    box_gap(low, high, query_points, query_points) <= reach[query]
                )
                stack.append((level + 1, query[in_radius], node[in_radius]))
