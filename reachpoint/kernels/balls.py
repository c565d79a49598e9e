"""Sum `measures` (one row per point) within a fixed radius of each center.

Centers and points are both partitioned into spatial tree leaves. Pairwise distances are computed
only for leaf pairs that may straddle a ball's boundary.
"""

from collections.abc import Iterator

import numpy as np

from reachpoint.kernels.boxes import BoxTree
from reachpoint.kernels.geometry import box_gap, box_span, distance_matrix

_LEAF_SIZE = 32


def ball_totals(
    centers: np.ndarray, points: np.ndarray, measures: np.ndarray, radius: float
) -> np.ndarray:
    """Sum the measures of all points strictly within `radius` of each center."""
    totals = np.empty((len(centers), measures.shape[1]), np.int64)
    for rows, interior_sum, boundary in _iter_leaf_boundaries(
        centers, centers, points, points, measures, radius
    ):
        in_radius = (
            distance_matrix(centers[rows], np.asfortranarray(points[boundary])) < radius
        )
        totals[rows] = interior_sum + in_radius @ measures[boundary]
    return totals


def ball_bounds(
    low: np.ndarray,
    high: np.ndarray,
    other_low: np.ndarray,
    other_high: np.ndarray,
    measures: np.ndarray,
    radius: float,
) -> np.ndarray:
    """Return lower and upper bounds on the ball totals for each bounding box of centers."""
    bounds = np.empty((2, len(low), measures.shape[1]), np.int64)
    for rows, interior_sum, boundary in _iter_leaf_boundaries(
        low, high, other_low, other_high, measures, radius
    ):
        boxes = np.asfortranarray(other_low[boundary]), np.asfortranarray(
            other_high[boundary]
        )
        for bound, distance_fn in zip(bounds, (box_span, box_gap)):
            in_radius = distance_fn(low[rows, None], high[rows, None], *boxes) < radius
            bound[rows] = interior_sum + in_radius @ measures[boundary]
    return bounds


def _iter_leaf_boundaries(
    low: np.ndarray,
    high: np.ndarray,
    other_low: np.ndarray,
    other_high: np.ndarray,
    measures: np.ndarray,
    radius: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (center indices, interior totals, boundary indices) for each leaf of centers.

    Interior totals sum the leaves that lie inside every center's ball. Boundary rows still need an
    exact distance check.
    """
    tree = BoxTree(other_low, _LEAF_SIZE)
    leaf_boxes = other_low[tree.rows].min(axis=1), other_high[tree.rows].max(axis=1)
    leaf_totals = (measures[tree.rows] * tree.real[..., None]).sum(axis=1)
    for rows in BoxTree(low, _LEAF_SIZE).rows:
        box = low[rows].min(axis=0), high[rows].max(axis=0)
        inside = box_span(*box, *leaf_boxes) < radius
        on_boundary = (box_gap(*box, *leaf_boxes) < radius) & ~inside
        yield rows, leaf_totals[inside].sum(axis=0), tree.rows[on_boundary][
            tree.real[on_boundary]
        ]
