"""Greedy cover and radius search for a weighted point set that fits in a single task."""

import math
import sys
from typing import NamedTuple

import numpy as np

from reachpoint.kernels.boxes import BoxTree
from reachpoint.kernels.geometry import box_gap, box_span, distance, distance_matrix
from reachpoint.kernels.nearest import NeighbourIndex, first_occurrence_indices
from reachpoint.kernels.traversal import Assignment

# Larger distances overflow when squared and evaluate to infinity.
_MAX_DISTANCE = math.sqrt(sys.float_info.max)

# Up to this many points, a full distance matrix is cheaper than a BoxTree.
_MAX_MATRIX_POINTS = 400
_LEAF_SIZE = 64
_MAX_LEAVES = 1024
# Maximum number of farthest-first picks used to compute a lower bound on the radius.
_PACKING_PICKS = 256


class Pick(NamedTuple):
    row: int
    ball_weight: int
    covered_weight: int
    uncovered_weight: int


class Solution(NamedTuple):
    """Radius search result. If no guess can succeed, the radius is infinite and `guesses` is None."""

    picks: list[Pick]
    initial_radius: float
    final_radius: float
    guesses: int | None


def should_double_radius(radius: float) -> bool:
    """Return whether doubling could cover more points; false on distance underflow or overflow."""
    return 0 < radius <= _MAX_DISTANCE


def selection_factor(alpha: float) -> float:
    """Return the radius multiplier used to score candidate centers by uncovered weight."""
    return 1 + 2 * alpha


def covering_factor(alpha: float) -> float:
    """Return the radius multiplier used to mark points as covered by a selected center."""
    return 3 + 4 * alpha


def smallest_distance(points: np.ndarray) -> float:
    """Return the minimum pairwise distance, or 0 if there are fewer than two points."""
    if len(points) < 2:
        return 0.0
    if len(points) > _MAX_MATRIX_POINTS:
        return NeighbourIndex(points, 2).search(points)[1][:, 1].min()
    distances = distance_matrix(points, points)
    np.fill_diagonal(distances, np.inf)
    return distances.min()


class CoverProblem:
    """Weighted points in priority order, indexed for computing covers at multiple radii."""

    def __init__(self, points: np.ndarray, weights: np.ndarray):
        self.points, self.weights = points, weights
        self._balls = (
            _MatrixBallIndex if len(points) <= _MAX_MATRIX_POINTS else _BoxTreeBallIndex
        )(points)

    def cover(self, k: int, radius: float, alpha: float) -> list[Pick]:
        """Greedily select up to `k` centers, each maximizing the uncovered weight in its ball."""
        uncovered = self.weights.copy()
        remaining = self.weights.sum()
        self._balls.restart(selection_factor(alpha) * radius)
        picks = []
        while remaining > 0 and len(picks) < k:
            row, ball_weight = self._balls.heaviest(uncovered)
            uncovered[
                distance(self.points, self.points[row])
                < covering_factor(alpha) * radius
            ] = 0
            prev_remaining = remaining
            remaining = uncovered.sum()
            picks.append(Pick(row, ball_weight, prev_remaining - remaining, remaining))
        return picks

    def search(self, k: int, z: int, alpha: float) -> Solution:
        """Double the radius until the greedy cover leaves at most `z` weight uncovered."""
        initial_radius = smallest_distance(self.points[: k + z + 1]) / 2
        if initial_radius == 0:
            distinct_rows = first_occurrence_indices(self.points)
            if len(distinct_rows) == 1:
                return Solution(self.cover(k, math.inf, alpha), 0.0, 0.0, 1)
            initial_radius = (
                smallest_distance(self.points[distinct_rows[: k + z + 1]]) / 2
            )
        lower_bound = min(
            self._packing_radius(k, z), _MAX_DISTANCE / 3
        ) / covering_factor(alpha)
        radius, guesses = initial_radius, 1
        while radius > 0:
            if radius >= lower_bound:
                picks = self.cover(k, radius, alpha)
                if not picks or picks[-1].uncovered_weight <= z:
                    return Solution(picks, initial_radius, radius, guesses)
            if not should_double_radius(radius):
                break
            radius, guesses = 2 * radius, guesses + 1
        return Solution(self.cover(k, math.inf, alpha), initial_radius, math.inf, None)

    def _packing_radius(self, k: int, z: int) -> float:
        """Return a lower bound on the feasible radius, based on k+z+1 well-separated points."""
        positive_weight_points = self.points[self.weights > 0]
        if k + z >= min(len(positive_weight_points), _PACKING_PICKS):
            return 0.0
        picks = list(Assignment(positive_weight_points).traverse(k + z + 1))
        # Use slightly less than half the separation to allow for rounding error.
        return 0.499 * picks[-1][1] if len(picks) > k + z else 0.0


class _MatrixBallIndex:
    """Brute-force index that recomputes every ball's weight on each query."""

    def __init__(self, points: np.ndarray):
        self._distances = distance_matrix(points, points)

    def restart(self, radius: float) -> None:
        self._members = (self._distances < radius).astype(np.int64)

    def heaviest(self, weights: np.ndarray) -> tuple[int, int]:
        totals = self._members @ weights
        row = totals.argmax()
        return row, totals[row]


class _BoxTreeBallIndex:
    """Branch-and-bound index that prunes leaves whose upper bound cannot beat the best ball.

    Weights never increase between restarts, so a leaf's last exact maximum remains an upper bound.
    """

    def __init__(self, points: np.ndarray):
        self._tree = tree = BoxTree(
            points, max(_LEAF_SIZE, math.ceil(len(points) / _MAX_LEAVES))
        )
        self._leaves = points[tree.rows]
        self._first_rows = tree.rows.min(axis=1)
        corners = tree.low[:, None], tree.high[:, None], tree.low, tree.high
        self._gaps = box_gap(*corners)
        self._spans = box_span(*corners)

    def restart(self, radius: float) -> None:
        self._radius = radius
        self._touching, self._inside = self._gaps < radius, self._spans < radius
        self._bounds = np.full(len(self._leaves), np.iinfo(np.int64).max)

    def heaviest(self, weights: np.ndarray) -> tuple[int, int]:
        weights = weights[self._tree.rows] * self._tree.real
        leaf_weights = weights.sum(axis=1)
        np.minimum(self._bounds, self._touching @ leaf_weights, out=self._bounds)
        best_weight, best_row = -1, 0
        for leaf in np.lexsort((self._first_rows, -self._bounds)):
            if (self._bounds[leaf], best_row) < (best_weight, self._first_rows[leaf]):
                break
            on_boundary = (
                self._touching[leaf] & ~self._inside[leaf] & (leaf_weights > 0)
            )
            points = np.asfortranarray(
                self._leaves[on_boundary].reshape(-1, self._leaves.shape[2])
            )
            in_radius = distance_matrix(self._leaves[leaf], points) < self._radius
            totals = (
                in_radius @ weights[on_boundary].ravel()
                + leaf_weights[self._inside[leaf]].sum()
            )
            self._bounds[leaf] = weight = totals.max()
            row = self._tree.rows[leaf][totals == weight].min()
            if (weight, best_row) > (best_weight, row):
                best_weight, best_row = weight, row
        return best_row, best_weight
