"""Check executor-side kernels against brute-force implementations on small generated inputs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reachpoint.kernels.balls import ball_bounds, ball_totals
from reachpoint.kernels.cover import CoverProblem
from reachpoint.kernels.exchange import iter_improving_swaps
from reachpoint.kernels.nearest import NeighbourIndex
from reachpoint.kernels.traversal import Assignment, greedy_net
from tests import brute_force
from tests.support import clumps

point_sets = st.builds(
    clumps,
    seed=st.integers(0, 10**6),
    n=st.integers(1, 12) | st.integers(380, 700),
    dimension=st.integers(1, 4),
    spread=st.sampled_from([0.3, 3, 30]),
)
deterministic_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


@deterministic_settings
@given(point_sets, st.integers(1, 5), st.integers(0, 40), st.sampled_from([0, 2]))
def test_radius_search_matches_brute_force(points, k, z, alpha):
    weights = (np.arange(len(points)) + 1) % 4
    centers, *statistics = CoverProblem(points, weights).search(k, z, alpha)
    expected = brute_force.radius_search(points, k, z, alpha, weights)
    assert [center.row for center in centers] == list(expected.rows)
    assert tuple(statistics) == expected.statistics


@deterministic_settings
@given(point_sets, st.integers(1, 5), st.integers(0, 40))
def test_objective_is_below_three_times_final_radius(points, k, z):
    centers, initial_radius, final_radius, _ = CoverProblem(
        points, np.ones(len(points), int)
    ).search(k, z, 0)
    objective = brute_force.objective(
        points, points[[center.row for center in centers]], z
    )
    assert len(centers) <= k
    assert objective < 3 * final_radius or objective == initial_radius == 0


@deterministic_settings
@given(point_sets, st.integers(1, 40))
def test_farthest_first_traversal_matches_brute_force(points, num_centers):
    assignment = Assignment(points)
    center_indices = [index for index, _ in assignment.traverse(num_centers)]
    labels, distances = brute_force.find_nearest_centers(points, points[center_indices])
    assert center_indices == brute_force.farthest_first(points, num_centers)
    assert np.array_equal(assignment.owner, labels) and np.array_equal(
        assignment.distance, distances
    )


@deterministic_settings
@given(point_sets, st.integers(1, 7))
def test_neighbour_search_matches_brute_force(targets, k):
    queries = np.vstack([targets[::3] + 0.5, 10 * targets[::5], targets[:9]])
    indices, distances = NeighbourIndex(targets, k).search(queries)
    distance_matrix = brute_force.distances(queries, targets)
    assert np.array_equal(indices, distance_matrix.argmin(axis=1))
    assert np.array_equal(distances, np.sort(distance_matrix)[:, :k])


def test_neighbour_search_when_bounding_boxes_cannot_prune():
    queries, targets = np.random.default_rng(0).normal(size=(2, 1500, 20))
    indices, _ = NeighbourIndex(targets, 1).search(queries)
    assert np.array_equal(
        indices, brute_force.find_nearest_centers(queries, targets)[0]
    )


@deterministic_settings
@given(point_sets, st.sampled_from([1, 5, 50]))
def test_ball_totals_are_exact_and_within_bounds(points, radius):
    weights = np.arange(len(points))[:, None] % 5
    expected = (brute_force.distances(points, points) < radius) @ weights
    lower_bounds, upper_bounds = ball_bounds(
        points - 1, points, points, points + 0.5, weights, radius
    )
    assert np.array_equal(ball_totals(points, points, weights, radius), expected)
    assert (lower_bounds <= expected).all() and (expected <= upper_bounds).all()


@deterministic_settings
@given(point_sets, st.sampled_from([1, 5, 50]))
def test_greedy_net_satisfies_coverage_and_separation(points, radius):
    net = points[list(greedy_net(points, radius))]
    assert brute_force.objective(points, net, 0) < radius
    assert (brute_force.distances(net, net) < radius).sum() == len(net)


@deterministic_settings
@given(point_sets, st.integers(1, 5), st.integers(0, 20))
def test_every_swap_decreases_objective(points, k, z):
    solutions = [
        [0],
        *iter_improving_swaps(points, np.ones(len(points), int), [0], k, z),
    ]
    objectives = [
        brute_force.objective(points, points[indices], z) for indices in solutions
    ]
    assert objectives == sorted(set(objectives), reverse=True)
    assert all(len(set(indices)) == len(indices) <= k for indices in solutions)


def test_swap_search_finds_only_improving_candidate_in_large_coreset():
    angles = np.linspace(0, 2 * np.pi, 5000, endpoint=False)
    points = np.vstack(
        [(1e-4, 0), np.column_stack([np.cos(angles), np.sin(angles)]), (0, 0)]
    )
    solutions = iter_improving_swaps(points, np.ones(len(points), int), [0], k=1, z=0)
    assert [list(indices) for indices in solutions] == [[len(points) - 1]]
