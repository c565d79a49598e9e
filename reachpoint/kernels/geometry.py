"""Point and bounding-box distances. The last axis of every array holds the coordinates.

Floating-point rounding is monotonic, so the computed minimum and maximum box distances always bound
the computed distance between their points. Bounding-box pruning therefore needs no tolerance.
"""

from collections.abc import Iterator

import numpy as np


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances that are bit-identical to `functions.vectors.euclidean`."""
    return _norm(a[..., axis] - b[..., axis] for axis in range(a.shape[-1]))


def distance_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return distance(a[:, None], b[None])


def box_gap(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return the minimum possible distance between points in two bounding boxes."""
    axis_bounds = _by_axis(low, high, other_low, other_high)
    return _norm(
        np.maximum(np.maximum(a - d, c - b), 0.0) for a, b, c, d in axis_bounds
    )


def box_span(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return the maximum possible distance between points in two bounding boxes."""
    axis_bounds = _by_axis(low, high, other_low, other_high)
    return _norm(np.maximum(b - c, d - a) for a, b, c, d in axis_bounds)


def _by_axis(*corners: np.ndarray) -> Iterator[list[np.ndarray]]:
    return (
        [corner[..., axis] for corner in corners]
        for axis in range(corners[0].shape[-1])
    )


def _norm(components: Iterator[np.ndarray]) -> np.ndarray:
    # `np.sum` uses pairwise summation and can differ in the last bit from Spark's sequential sum.
    total = np.square(next(components))
    for component in components:
        total += np.square(component, out=component)
    return np.sqrt(total, out=total)
