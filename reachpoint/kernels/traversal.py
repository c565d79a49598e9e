"""Select well-separated centers within one block. Ties go to the lowest row or center index."""

from collections.abc import Iterator

import numpy as np

from reachpoint.kernels.geometry import distance

# Rows per chunk, sized so that intermediate results fit in the CPU cache.
_CACHED_ROWS = 2**15


class Assignment:
    """Tracks each point's nearest center so far (`owner`) and the `distance` to it."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.distance = np.full(len(points), np.inf)
        self.owner = np.zeros(len(points), np.int32)
        self.size = 0

    @classmethod
    def resume(
        cls, points: np.ndarray, distances: np.ndarray, owners: np.ndarray, size: int
    ) -> "Assignment":
        """Restore an assignment with `size` centers. Updates modify the given arrays in place."""
        assignment = cls(points[:0])
        assignment.points, assignment.distance = points, distances
        assignment.owner, assignment.size = owners, size
        return assignment

    def add(self, *centers: np.ndarray) -> "Assignment":
        for center in centers:
            for start in range(0, len(self.points), _CACHED_ROWS):
                chunk = slice(start, start + _CACHED_ROWS)
                distances = distance(self.points[chunk], center)
                np.putmask(
                    self.owner[chunk], distances < self.distance[chunk], self.size
                )
                np.minimum(self.distance[chunk], distances, out=self.distance[chunk])
            self.size += 1
        return self

    def traverse(self, size: int) -> Iterator[tuple[int, float]]:
        """Add the farthest point until there are `size` centers; yield each index and distance."""
        while self.size < size:
            row = self.distance.argmax()
            max_distance = self.distance[row]
            if max_distance == 0:
                return
            self.add(self.points[row])
            yield row, max_distance

    def farthest(self, count: int) -> np.ndarray:
        """Return the indices of about `count` farthest points, always including the next center."""
        count = min(count, len(self.points))
        return np.union1d(
            np.argpartition(self.distance, -count)[-count:], self.distance.argmax()
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight assigned to each center."""
        totals = np.zeros(self.size, np.int64)
        np.add.at(totals, self.owner, weights)
        return totals

    def errors(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of distances from each center to its assigned points."""
        errors = np.zeros(self.size)
        for start in range(0, len(self.points), _CACHED_ROWS):
            chunk = slice(start, start + _CACHED_ROWS)
            np.add.at(errors, self.owner[chunk], self.distance[chunk] * weights[chunk])
        return errors


def weighted_objective(distances: np.ndarray, weights: np.ndarray, z: int) -> float:
    """Return the maximum distance after excluding outliers with total weight at most `z`."""
    order = np.argsort(-distances)
    n_outliers = np.searchsorted(np.cumsum(weights[order]), z, side="right")
    return distances[order[n_outliers]] if n_outliers < len(order) else 0.0


def greedy_net(points: np.ndarray, radius: float) -> Iterator[int]:
    """Yield, in order, the index of each point at least `radius` from all those already yielded."""
    rows = np.arange(len(points))
    while len(rows):
        yield rows[0]
        is_uncovered = distance(points, points[0]) >= radius
        rows = rows[is_uncovered]
        points = points[is_uncovered]
