"""Batched nearest-neighbour search. Ties are broken by the lowest target index."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachpoint.kernels.arrays import to_lists, to_matrix
from reachpoint.kernels.boxes import BoxTree
from reachpoint.kernels.geometry import distance
from reachpoint.kernels.traversal import Assignment

# Up to this many centers, brute force is faster than a BoxTree search.
_MAX_BRUTE_FORCE_CENTERS = 512


def first_occurrence_indices(points: np.ndarray, max_copies: int = 1) -> np.ndarray:
    """Return the sorted row indices of the first `max_copies` occurrences of each vector."""
    order = np.lexsort(points.T)
    is_excess = (points[order[max_copies:]] == points[order[:-max_copies]]).all(axis=1)
    return np.delete(np.arange(len(points)), order[max_copies:][is_excess])


def rowwise_distances(
    features: pa.Array, targets: pa.Array, dimension: int
) -> pa.ListArray:
    """Compute distances from each vector to its row's targets, given as flattened coordinates."""
    counts = pc.list_value_length(targets).to_numpy() // dimension
    repeated = to_matrix(features, dimension).repeat(counts, axis=0)
    return to_lists(distance(repeated, to_matrix(targets, dimension)), counts)


class NearestCenter:
    """Finds the rank of each query's nearest center and the distance to it."""

    def __init__(self, centers: np.ndarray, ranks: np.ndarray):
        self._centers, self._ranks = centers, ranks
        self._index = (
            NeighbourIndex(centers, 1)
            if len(centers) > _MAX_BRUTE_FORCE_CENTERS
            else None
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self._index is None:
            assignment = Assignment(queries).add(*self._centers)
            return self._ranks[assignment.owner], assignment.distance
        rows, distances = self._index.search(queries)
        return self._ranks[rows], distances[:, 0]


class NeighbourIndex:
    """Exact k-nearest-neighbour index. `k` is capped at the number of targets."""

    def __init__(self, targets: np.ndarray, k: int):
        self.k = min(k, len(targets))
        candidate_rows = first_occurrence_indices(targets, k)
        self._tree = BoxTree(targets[candidate_rows], leaf_size=max(16, 4 * k))
        self._rows = candidate_rows[self._tree.rows]
        self._leaves = targets[self._rows]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest target index and its `k` smallest distances, ascending."""
        leaf_distances = self._distances(queries, self._tree.home(queries))
        radii = np.fmin(np.sort(leaf_distances, axis=1)[:, self.k - 1], np.inf)
        nearest = np.full(len(queries), np.iinfo(np.int64).max)
        distances = np.empty((len(queries), self.k))
        for query, leaf in self._tree.within(queries, radii):
            pair_dists = self._distances(queries[query], leaf)
            pair, slot = np.nonzero(pair_dists <= radii[query, None])
            query = query[pair]
            row = self._rows[leaf[pair], slot]
            pair_dists = pair_dists[pair, slot]
            starts = np.flatnonzero(np.diff(query, prepend=-1))
            first_k = starts[:, None] + np.arange(self.k)
            distances[query[starts]] = _sort_within_groups(query, pair_dists)[first_k]
            is_nearest = pair_dists == distances[query, 0]
            np.minimum.at(nearest, query[is_nearest], row[is_nearest])
        return nearest, distances

    def _distances(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Compute distances from each query to the targets in its given leaf; NaN for padding."""
        distances = distance(queries[:, None], self._leaves.take(leaves, axis=0))
        return np.where(self._tree.real.take(leaves, axis=0), distances, np.nan)


def _sort_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sort values by group, then value. Two single-key sorts are faster than one two-key sort."""
    value_order = values.argsort()
    positions = np.sort(
        groups[value_order] * len(values) + np.arange(len(values))
    ) % len(values)
    return values[value_order[positions]]
