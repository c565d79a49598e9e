"""Single-swap local search for refining centers on a small weighted summary."""

from collections.abc import Iterator, Sequence

import numpy as np

from reachpoint.kernels.cover import CoverProblem
from reachpoint.kernels.geometry import distance, distance_matrix
from reachpoint.kernels.traversal import Assignment, weighted_objective

# Target number of candidate-to-point distances computed per batch.
_MATRIX_CELLS = 2**17
_BISECTIONS = 4


def iter_improving_swaps(
    points: np.ndarray,
    weights: np.ndarray,
    initial_rows: Sequence[int],
    k: int,
    z: int,
    seed: int = 0,
) -> Iterator[np.ndarray]:
    """Yield the center indices after each swap or addition (up to `k`) that lowers the objective.

    Every point is a candidate, so the final result is a local optimum under single swaps.
    """
    centers = list(initial_rows)
    rng = np.random.default_rng(seed)
    best_objective = weighted_objective(
        Assignment(points).add(*points[centers]).distance, weights, z
    )
    improved = True
    while improved and best_objective > 0:
        improved = False
        for i in rng.permutation(k):
            distances = (
                Assignment(points).add(*points[centers[:i] + centers[i + 1 :]]).distance
            )
            candidate, objective = _find_best_addition(
                points, distances, weights, z, best_objective
            )
            if objective < best_objective:
                centers[i : i + 1], best_objective, improved = (
                    [candidate],
                    objective,
                    True,
                )
                yield np.array(centers)


def find_centers_by_bisection(
    points: np.ndarray, weights: np.ndarray, k: int, z: int
) -> np.ndarray:
    """Return center indices that give roughly a 3-approximation when the points are distinct.

    Bisect between the last rejected and first accepted radius of the doubling search, then refine
    the resulting cover with single-swap local search.
    """
    problem = CoverProblem(points, weights)
    picks, initial_radius, high, _ = problem.search(k, z, alpha=0)
    low = high / 2
    for _ in range(_BISECTIONS if high > initial_radius else 0):
        mid = (low + high) / 2
        trial_picks = problem.cover(k, mid, alpha=0)
        if trial_picks[-1].uncovered_weight <= z:
            picks, high = trial_picks, mid
        else:
            low = mid

    def compute_objective(rows: np.ndarray) -> float:
        return weighted_objective(
            Assignment(points).add(*points[rows]).distance, weights, z
        )

    # With very few distinct points even the initial radius is too large, so also try the top k
    # points by weight.
    top_k_rows = np.argsort(-weights, kind="stable")[:k]
    initial_rows = min(
        np.array([pick.row for pick in picks]), top_k_rows, key=compute_objective
    )
    return [initial_rows, *iter_improving_swaps(points, weights, initial_rows, k, z)][
        -1
    ]


def _find_best_addition(
    points: np.ndarray, distances: np.ndarray, weights: np.ndarray, z: int, bound: float
) -> tuple[int, float]:
    """Return the index of the best center to add and the resulting objective.

    `distances` holds each point's distance to its nearest retained center. If no candidate brings
    the objective below `bound`, return `(-1, bound)`.
    """
    feasible, best_row = np.arange(len(points)), -1
    while bound > 0:
        uncovered = np.flatnonzero(distances >= bound)
        outlier_weight = np.zeros(len(feasible), np.int64)
        # Prune a candidate as soon as its outlier weight exceeds `z`; most are pruned early.
        while len(uncovered) and len(feasible):
            batch, uncovered = np.split(uncovered, [1 + _MATRIX_CELLS // len(feasible)])
            candidates = np.asfortranarray(points[feasible])
            outlier_weight += weights[batch] @ (
                distance_matrix(points[batch], candidates) >= bound
            )
            feasible = feasible[outlier_weight <= z]
            outlier_weight = outlier_weight[outlier_weight <= z]
        if not len(feasible):
            break
        best_row = feasible[outlier_weight.argmin()]
        updated_distances = np.minimum(distances, distance(points, points[best_row]))
        bound = weighted_objective(updated_distances, weights, z)
    return best_row, bound
