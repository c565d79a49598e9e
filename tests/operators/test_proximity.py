import numpy as np
import pytest

from reachpoint.operators.balls import ball_weights, heaviest_ball
from reachpoint.operators.components import radius_components
from reachpoint.operators.density import approx_ball_weights
from reachpoint.operators.nets import radius_net
from reachpoint.operators.proximity import (
    pairwise_distances,
    radius_join,
    uncovered_points,
    uncovered_weight,
)
from reachpoint.operators.similarity import approx_radius_join
from reachpoint.scale.limits import BROADCAST_VALUES, JOIN_KEY_ROWS, TASK_VALUES
from tests import brute_force
from tests.support import (
    create_centers_df,
    clumps,
    make_point_table,
    collect_sorted_rows,
)

parametrize_join_key_limit = pytest.mark.parametrize(
    "key_rows", [JOIN_KEY_ROWS.default, 6], ids=["sparse", "crowded"]
)


@pytest.mark.parametrize(
    ("dimension", "key_rows"), [(1, 4096), (2, 20), (3, 4096), (5, 20)]
)
def test_radius_join_matches_brute_force(spark, configure, dimension, key_rows):
    configure(JOIN_KEY_ROWS.setting, key_rows)
    left = clumps(1, 300, dimension, spread=3)
    right = clumps(1, 400, dimension, spread=3)
    distances = brute_force.distances(left, right)
    pairs = radius_join(
        make_point_table(spark, left), make_point_table(spark, right), radius=5
    )
    assert (distances == 5).any()
    assert collect_sorted_rows(pairs) == [
        (a, b, distances[a, b]) for a, b in np.argwhere(distances < 5)
    ]


def test_radius_join_with_extreme_coordinates(spark):
    points = make_point_table(
        spark, [(1e150, 0), (1e150, 0.05), (2e150, 0), (-1e150, 0), (0.3, 0.3)]
    )
    pairs = radius_join(points, points, radius=0.1).where("left_id < right_id")
    assert collect_sorted_rows(pairs) == [(0, 1, 0.05)]
    assert radius_join(points, points, radius=0).isEmpty()


@parametrize_join_key_limit
def test_pairwise_distances_returns_each_pair_once_per_group(
    spark, configure, key_rows
):
    configure(JOIN_KEY_ROWS.setting, key_rows)
    configure(BROADCAST_VALUES.setting, 3)
    vectors = clumps(2, 90)
    set_ids = np.arange(90) % 5 // 2
    distances = brute_force.distances(vectors, vectors)
    pairs = pairwise_distances(
        make_point_table(spark, vectors, set_id=set_ids), by=["set_id"]
    )
    expected_pairs = np.argwhere(np.triu(np.equal.outer(set_ids, set_ids), 1))
    assert collect_sorted_rows(pairs) == sorted(
        (set_ids[a], a, b, distances[a, b]) for a, b in expected_pairs
    )


@parametrize_join_key_limit
@pytest.mark.parametrize(("dimension", "radius"), [(2, 5), (2, 100), (4, 13)])
def test_ball_weights_match_brute_force(spark, configure, key_rows, dimension, radius):
    configure(JOIN_KEY_ROWS.setting, key_rows)
    sites = clumps(4, 2000, dimension)
    vectors = clumps(4, 4000, dimension)
    weights = np.random.default_rng(4).integers(0, 9, len(vectors))
    within_radius = brute_force.distances(sites, vectors) < radius
    input_dfs = make_point_table(spark, sites), make_point_table(
        spark, vectors, weight=weights
    )

    weights_df = ball_weights(*input_dfs, radius)
    heaviest_df = heaviest_ball(*input_dfs, radius)

    totals = within_radius @ weights
    expected = zip(range(len(sites)), within_radius.sum(axis=1), totals)
    assert collect_sorted_rows(weights_df.drop("features")) == list(expected)
    assert collect_sorted_rows(heaviest_df.drop("features")) == [
        (totals.argmax(), totals.max())
    ]


def test_empty_balls_have_zero_weight_and_ties_break_by_lowest_id(spark):
    sites = make_point_table(spark, [50, 60], ids=[9, -3])
    points = make_point_table(spark, [0, 50])
    assert collect_sorted_rows(ball_weights(sites, points, 0).drop("features")) == [
        (-3, 0, 0),
        (9, 0, 0),
    ]
    assert collect_sorted_rows(heaviest_ball(sites, points.limit(0), 5)) == [
        (-3, [60.0], 0)
    ]
    assert heaviest_ball(sites.limit(0), points, 5).isEmpty()


def test_point_on_radius_boundary_is_uncovered(spark):
    points = make_point_table(spark, [0, 1, 2, 9], weight=[1, 2, 4, 8])
    centers = create_centers_df(spark, [0])
    assert collect_sorted_rows(
        uncovered_points(points, centers, 2).select("point_id")
    ) == [(2,), (3,)]
    assert collect_sorted_rows(uncovered_weight(points, centers, [2, 3])) == [
        (15, 2, 12),
        (15, 3, 8),
    ]
    assert collect_sorted_rows(uncovered_weight(points, centers.limit(0), [2])) == [
        (15, 2, 15)
    ]
    assert collect_sorted_rows(uncovered_weight(points.limit(0), centers, [2])) == [
        (0, 2, 0)
    ]


@pytest.mark.parametrize(("dimension", "task_values"), [(1, 2**21), (2, 8), (4, 2**21)])
def test_radius_components_connects_long_chains(
    spark, configure, dimension, task_values
):
    configure(TASK_VALUES.setting, task_values)
    chain = np.zeros((1500, dimension))
    chain[:, 0] = 1000 + np.cumsum(np.where(np.arange(1500) % 700 == 0, 5, 4))
    vectors = np.random.default_rng(1).permutation(
        np.vstack([clumps(7, 900, dimension), chain])
    )
    labels = brute_force.connected_components(vectors, 5)
    expected = zip(range(len(vectors)), labels, np.bincount(labels)[labels])
    assert collect_sorted_rows(
        radius_components(make_point_table(spark, vectors), 5)
    ) == list(expected)


@pytest.mark.parametrize(
    ("outpost", "n_components"), [((6.0, 1.5), 1), ((6.0, -1.5), 2)]
)
def test_single_pair_determines_connectivity_of_dense_cells(
    spark, outpost, n_components
):
    dense_cluster = np.random.default_rng(2).uniform(-0.1, 0.1, (5000, 2))
    vectors = np.vstack([dense_cluster, dense_cluster + (8, 0), (1.5, 1.5), outpost])
    components = (
        radius_components(make_point_table(spark, vectors), 5)
        .drop("point_id")
        .distinct()
    )
    assert [size for _, size in collect_sorted_rows(components)] == [
        10_002 // n_components
    ] * n_components


@pytest.mark.parametrize("dimension", [2, 3])
def test_radius_net_across_many_tiles(spark, configure, dimension):
    configure(TASK_VALUES.setting, 3000)
    configure(JOIN_KEY_ROWS.setting, 30)
    vectors = clumps(3, 3000, dimension, spread=12)
    ids, _, weights = zip(
        *collect_sorted_rows(radius_net(make_point_table(spark, vectors), radius=5))
    )
    centers = vectors[list(ids)]
    labels, distances = brute_force.find_nearest_centers(vectors, centers)
    assert distances.max() < 5
    assert (brute_force.distances(centers, centers) < 5).sum() == len(ids)
    assert list(weights) == list(np.bincount(labels))


@pytest.mark.parametrize("dimension", [1, 2, 3])
def test_approx_ball_weights_are_within_tolerance_across_tiles(
    spark, configure, dimension
):
    configure(TASK_VALUES.setting, 1)
    vectors = clumps(6, 1500, dimension, spread=40, extent=300) / 7
    distances = brute_force.distances(vectors, vectors)
    estimates_df = approx_ball_weights(
        make_point_table(spark, vectors), radius=5, tolerance=0.2
    )
    estimates = np.array(collect_sorted_rows(estimates_df.drop("features")))[:, 1]
    assert ((distances < 4).sum(axis=1) <= estimates).all()
    assert (estimates <= (distances < 6).sum(axis=1)).all()


def test_approx_radius_join_recall_for_pairs_just_inside_radius(spark):
    rng = np.random.default_rng(12)
    vectors, directions = rng.normal(size=(2, 2000, 12))
    neighbors = vectors + 0.499 * directions / np.linalg.norm(
        directions, axis=1, keepdims=True
    )
    pairs = approx_radius_join(
        make_point_table(spark, np.vstack([vectors, neighbors])), radius=0.5
    )
    assert pairs.where("right_id = left_id + 2000").count() >= 0.96 * 2000
