"""Brute-force reference implementations. Input rows are ordered by priority."""

from dataclasses import dataclass

import numpy as np


def distances(a, b):
    squared_distances = np.zeros((len(a), len(b)))
    for axis in range(a.shape[1]):
        squared_distances += np.subtract.outer(a[:, axis], b[:, axis]) ** 2
    return np.sqrt(squared_distances)


def find_nearest_centers(points, centers):
    """Return the index of each point's nearest center and the distance to it."""
    dist_matrix = distances(points, centers)
    return dist_matrix.argmin(axis=1), dist_matrix.min(axis=1)


def objective(points, centers, z):
    sorted_dists = sorted(find_nearest_centers(points, centers)[1], reverse=True)
    return sorted_dists[z] if z < len(sorted_dists) else 0.0


def outlier_mask(min_dists, z):
    mask = np.zeros(len(min_dists), bool)
    mask[np.argsort(-min_dists, kind="stable")[:z]] = True
    return mask


def farthest_first(points, m):
    selected_rows = [0]
    min_dists = distances(points, points[:1])[:, 0]
    while len(selected_rows) < m and min_dists.max() > 0:
        selected_rows.append(int(min_dists.argmax()))
        min_dists = np.minimum(
            min_dists, distances(points, points[selected_rows[-1:]])[:, 0]
        )
    return selected_rows


def select_representatives(points, m, weights=None):
    """Return the rows selected by farthest-first traversal and the weight assigned to each."""
    selected_rows = farthest_first(points, m)
    labels = find_nearest_centers(points, points[selected_rows])[0]
    return np.array(selected_rows), np.bincount(
        labels, weights, len(selected_rows)
    ).astype(int)


def build_coreset(ids, points, m, num_shards, weights=None):
    """Return the coreset as (shard, rank, row, weight) tuples."""
    entries = []
    weights = np.ones(len(points)) if weights is None else weights
    for shard in np.unique(ids % num_shards):
        shard_rows = np.flatnonzero(ids % num_shards == shard)
        selected_rows, totals = select_representatives(
            points[shard_rows], m, weights[shard_rows]
        )
        entries += zip(
            [shard] * len(selected_rows), range(m), shard_rows[selected_rows], totals
        )
    return entries


def greedy_cover(points, weights, k, radius, alpha=0):
    """Return (row, ball weight, newly covered weight, uncovered weight) for each center."""
    dist_matrix = distances(points, points)
    uncovered = np.array(weights)
    centers = []
    in_ball = (dist_matrix < (1 + 2 * alpha) * radius).astype(float)
    while len(centers) < k and uncovered.sum() > 0:
        ball_weights = in_ball @ uncovered
        row = int(ball_weights.argmax())
        prev_uncovered = uncovered.sum()
        uncovered[dist_matrix[row] < (3 + 4 * alpha) * radius] = 0
        centers.append(
            (
                row,
                int(ball_weights[row]),
                prev_uncovered - uncovered.sum(),
                uncovered.sum(),
            )
        )
    return centers


def initial_radius(points, k, z):
    first_distinct = np.array(list(dict.fromkeys(map(tuple, points)))[: k + z + 1])
    pair_dists = distances(first_distinct, first_distinct)[
        np.triu_indices(len(first_distinct), 1)
    ]
    return pair_dists.min() / 2 if len(pair_dists) else 0.0


@dataclass
class Solution:
    rows: np.ndarray
    history: list[tuple]

    @property
    def statistics(self):
        """The initial radius, the final radius and the number of guesses."""
        return self.history[0][1], self.history[-1][1], len(self.history)

    def table(self, ids):
        return [
            (rank, ids[row], *self.statistics) for rank, row in enumerate(self.rows)
        ]


def radius_search(points, k, z, alpha=0, weights=None):
    weights = np.ones(len(points), int) if weights is None else weights
    radius, history = initial_radius(points, k, z), []
    while True:
        centers = greedy_cover(points, weights, k, radius or 1.0, alpha)
        uncovered = centers[-1][3] if centers else 0
        history.append(
            (len(history) + 1, radius, len(centers), uncovered, uncovered <= z)
        )
        if uncovered <= z:
            return Solution(np.array([center[0] for center in centers], int), history)
        radius *= 2


def solve_coreset(entries, points, k, z):
    _, _, rows, weights = map(np.array, zip(*entries))
    solution = radius_search(points[rows], k, z, 2, weights)
    return Solution(rows[solution.rows], solution.history)


def kcenter_outliers(ids, points, k, z, num_shards):
    return solve_coreset(
        build_coreset(ids, points, k + z + 1, num_shards), points, k, z
    )


def connected_components(points, radius):
    """Label each row with the smallest row index in its connected component."""
    adjacency = distances(points, points) < radius
    labels = np.full(len(points), -1)
    for start in range(len(points)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def can_assign(points, centers, capacities, radius):
    """Return whether all points can be assigned within `radius` without exceeding a capacity."""
    dist_matrix = distances(points, centers)
    allowed = dist_matrix <= radius
    labels = np.full(len(points), -1)
    free_capacity = np.array(capacities)
    for point in range(len(points)):
        predecessors = {
            c: point for c in np.argsort(dist_matrix[point]) if allowed[point, c]
        }
        queue = list(predecessors)
        for center in queue:
            if free_capacity[center] > 0:
                break
            for member in np.flatnonzero(labels == center):
                unvisited = [
                    c for c in np.flatnonzero(allowed[member]) if c not in predecessors
                ]
                predecessors |= dict.fromkeys(unvisited, member)
                queue += unvisited
        else:
            return False
        free_capacity[center] -= 1
        while center >= 0:
            path_point = predecessors[center]
            labels[path_point], center = center, labels[path_point]
    return True
