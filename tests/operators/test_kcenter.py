import numpy as np
import pytest
from pyspark.errors import PySparkException

from reachpoint.operators.cover import greedy_cover
from reachpoint.operators.kcenter import (
    kcenter_outliers,
    kcenter_outliers_by_group,
    kcenter_outliers_direct,
    scored_direct_solutions,
)
from reachpoint.operators.radius_search import initial_radius, weighted_kcenter_outliers
from reachpoint.operators.scoring import kcenter_objective
from reachpoint.scale.limits import (
    BROADCAST_VALUES,
    COVER_POINTS,
    JOIN_KEY_ROWS,
    TASK_VALUES,
    TOP_ROWS,
)
from tests import brute_force
from tests.support import clumps, make_point_table, collect_sorted_rows


def make_three_clusters(far_coord, outliers):
    centers = np.array([(1, 1), (far_coord, 1), (1, far_coord)])
    offsets = np.array([(0, 0), (0.1, 0.1), (-0.1, -0.1), (0, -0.1)])
    return np.vstack([(centers[:, None] + offsets).reshape(-1, 2), outliers]).round(1)


NEARBY_CLUSTERS = make_three_clusters(4, [(2, 2), (2.2, 2), (4, 4)])
DISTANT_CLUSTERS = make_three_clusters(10, [(2, 2), (2.2, 2), (50, 50), (-50, -50)])


def assert_solution(solution_df, ids, final_radius, guesses):
    actual = collect_sorted_rows(solution_df.drop("features"))
    assert [row[:2] for row in actual] == list(enumerate(ids))
    expected_stats = final_radius / 2 ** (guesses - 1), final_radius, guesses
    assert [row[2:] for row in actual] == [
        pytest.approx(expected_stats, abs=1e-9)
    ] * len(ids)


@pytest.mark.parametrize(
    ("vectors", "z", "ids", "final_radius", "guesses", "objective"),
    [
        (NEARBY_CLUSTERS, 0, [0], 1.6, 6, 4.2426406871),
        (NEARBY_CLUSTERS, 1, [0, 4, 8], 0.8, 5, 1.5620499352),
        (NEARBY_CLUSTERS, 3, [0, 4, 8], 0.05, 1, 0.1414213562),
        (DISTANT_CLUSTERS, 0, [0, 14, 15], 3.2, 7, 9.1005494340),
        (DISTANT_CLUSTERS, 2, [0, 4, 8], 0.8, 5, 1.5620499352),
        (DISTANT_CLUSTERS, 4, [0, 4, 8], 0.05, 1, 0.1414213562),
    ],
)
def test_direct_solver_on_three_clusters(
    spark, vectors, z, ids, final_radius, guesses, objective
):
    points_df = make_point_table(spark, vectors)
    solution_df = kcenter_outliers_direct(points_df, 3, z)
    assert_solution(solution_df, ids, final_radius, guesses)
    assert kcenter_objective(points_df, solution_df, z) == pytest.approx(
        objective, abs=1e-9
    )


@pytest.mark.parametrize(
    ("z", "num_shards", "ids", "final_radius", "guesses"),
    [
        (2, 1, [0, 5, 9], 0.7810249676, 1),
        (2, 2, [1, 4, 8], 0.2828427125, 3),
        (0, 2, [0, 14, 15], 4.5, 1),
    ],
)
def test_coreset_solver_on_three_clusters(
    spark, z, num_shards, ids, final_radius, guesses
):
    solution_df = kcenter_outliers(
        make_point_table(spark, DISTANT_CLUSTERS), 3, z, num_shards
    )
    assert_solution(solution_df, ids, final_radius, guesses)


@pytest.mark.parametrize(
    ("places", "weights", "k", "z", "ids", "final_radius", "guesses"),
    [
        pytest.param([0, 2, 3], [1, 1, 1], 1, 0, [1], 2.0, 2, id="radii are strict"),
        pytest.param(
            [0, 0, 4], [1, 1, 1], 1, 0, [0], 2.0, 1, id="copies among the first"
        ),
        pytest.param([5, 5, 5], [0, 1, 1], 2, 0, [0], 0.0, 1, id="one distinct vector"),
        pytest.param(
            [0.0, -0.0], [1, 1], 1, 0, [0], 0.0, 1, id="both zeros are one vector"
        ),
        pytest.param(
            [0, 2, 4], [1, 1, 1], 3, 0, [0, 2], 1.0, 1, id="fewer than k centers"
        ),
        pytest.param([0, 2, 100], [1, 1, 5], 1, 2, [2], 1.0, 1, id="weight decides"),
        pytest.param([0, 2, 100], [0, 0, 0], 1, 0, [], 0.0, 1, id="no weight"),
    ],
)
def test_radius_search_edge_cases(
    spark, places, weights, k, z, ids, final_radius, guesses
):
    points_df = make_point_table(spark, places, weight=weights)
    for is_summary in (False, True):
        solution_df = weighted_kcenter_outliers(points_df, k, z, is_summary=is_summary)
        assert_solution(solution_df, ids, final_radius, guesses)


@pytest.mark.parametrize("cover_points", [1, 100])
def test_distance_overflow_does_not_affect_other_groups(spark, configure, cover_points):
    configure(COVER_POINTS.setting, cover_points)
    coords_by_group = {
        "fine": [0, 2, 3],
        "far": [1, 1e200],
        "hopeless": [-1e200, 0, 1e200],
    }
    names = [name for name, coords in coords_by_group.items() for _ in coords]
    points_df = make_point_table(
        spark, np.concatenate([*coords_by_group.values()]), name=names
    )
    solutions_df = scored_direct_solutions(points_df, k=1, z=1, by=["name"])
    assert collect_sorted_rows(solutions_df.drop("center_rank", "features")) == [
        ("far", 3, np.inf, np.inf, 1, 2, 0.0),
        ("fine", 0, 0.5, 1.0, 2, 3, 2.0),
        ("hopeless", 5, np.inf, np.inf, None, 3, np.inf),
    ]


@pytest.mark.parametrize(("radius", "alpha"), [(8, 0), (3, 1.5), (0, 0)])
def test_greedy_cover_on_large_input_matches_brute_force(
    spark, configure, radius, alpha
):
    configure(COVER_POINTS.setting, 50)
    configure(JOIN_KEY_ROWS.setting, 8)
    vectors = clumps(8, 900)
    weights = np.random.default_rng(8).integers(0, 4, 900)
    centers_df = greedy_cover(
        make_point_table(spark, vectors, weight=weights), 3, radius, alpha
    )
    expected = brute_force.greedy_cover(vectors, weights, 3, radius, alpha)
    assert collect_sorted_rows(centers_df.drop("features")) == [
        (n, *center) for n, center in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("dimension", "radius", "alpha"), [(1, 30, 0), (2, 11, 0), (2, 4, 1)]
)
def test_batched_center_selection_matches_sequential_selection(
    spark, configure, dimension, radius, alpha
):
    configure(COVER_POINTS.setting, 300)
    configure(JOIN_KEY_ROWS.setting, 8)
    rng = np.random.default_rng(dimension)
    lattice = (
        np.indices([round(900 ** (1 / dimension))] * dimension).reshape(dimension, -1).T
    )
    point_sets = [
        *(rng.permutation(step * lattice) for step in (1, 3, 5, 20)),
        *(
            clumps(seed, 1500, dimension, 60 // dimension**2, extent=300)
            for seed in range(4)
        ),
        *(rng.uniform(0, width, (1500, dimension)) for width in (30, 100, 400)),
    ]
    vectors = np.vstack(point_sets).astype(float)
    set_ids = np.repeat(
        range(len(point_sets)), [len(point_set) for point_set in point_sets]
    )
    weights = np.where(set_ids % 2, rng.integers(0, 3, len(set_ids)), 1)
    points_df = make_point_table(spark, vectors, set_id=set_ids, weight=weights)

    centers_df = greedy_cover(points_df, 7, radius, alpha, by=["set_id"])

    expected = []
    for set_id in range(len(point_sets)):
        members = np.flatnonzero(set_ids == set_id)
        cover = brute_force.greedy_cover(
            vectors[members], weights[members], 7, radius, alpha
        )
        expected += [
            (set_id, rank, members[row], *rest)
            for rank, (row, *rest) in enumerate(cover)
        ]
    assert collect_sorted_rows(centers_df.drop("features")) == expected


def test_large_and_small_groups_match_brute_force(spark, configure):
    configure(COVER_POINTS.setting, 60)
    configure(BROADCAST_VALUES.setting, 256)
    rng = np.random.default_rng(5)
    vectors = clumps(5, 1200, dimension=3)
    weights = rng.integers(0, 4, 1200)
    set_ids = rng.choice(6, 1200, p=[0.4, 0.3, 0.13, 0.13, 0.03, 0.01])
    weights[set_ids == 2], vectors[set_ids == 3] = 0, 7
    points_df = make_point_table(spark, vectors, set_id=set_ids, weight=weights)

    solutions_df = kcenter_outliers_by_group(points_df, ["set_id"], k=2, z=9)

    expected = []
    for set_id in range(6):
        members = np.flatnonzero(set_ids == set_id)
        solution = brute_force.radius_search(
            vectors[members], 2, 9, weights=weights[members]
        )
        expected += [(set_id, *row) for row in solution.table(members)]
    assert collect_sorted_rows(solutions_df.drop("features")) == expected


def test_radius_search_on_large_input_converges_after_many_infeasible_guesses(
    spark, configure
):
    configure(COVER_POINTS.setting, 60)
    vectors = np.vstack([(0, 0), (0, 1e-7), clumps(1, 300), (1e120, 0)])
    solution_df = kcenter_outliers_direct(make_point_table(spark, vectors), k=2, z=20)
    expected = brute_force.radius_search(vectors, 2, 20)
    assert len(expected.history) > 24
    assert collect_sorted_rows(solution_df.drop("features")) == expected.table(
        range(len(vectors))
    )


def test_coreset_exceeding_task_limit_preserves_order(spark, configure):
    configure(COVER_POINTS.setting, 20)
    vectors = clumps(6, 600)
    ids = np.arange(600) * 3 - 900
    solution_df = kcenter_outliers(
        make_point_table(spark, vectors, ids), k=2, z=12, num_shards=7
    )
    expected = brute_force.kcenter_outliers(ids, vectors, 2, 12, 7).table(ids)
    assert collect_sorted_rows(solution_df.drop("features")) == expected


def test_initial_radius_when_prefix_exceeds_task_limit(spark, configure):
    configure(TASK_VALUES.setting, 160)
    configure(TOP_ROWS.setting, 10)
    vectors = np.random.default_rng(2).random((500, 2))
    vectors[7] = vectors[3]
    radius_df = initial_radius(make_point_table(spark, vectors), k=5, z=300)
    assert collect_sorted_rows(radius_df) == [
        (500, brute_force.initial_radius(vectors, 5, 300), True)
    ]


def test_coreset_solver_does_not_treat_high_weight_point_as_outlier(spark):
    points_df = make_point_table(spark, [0, 1, 2, 900], weight=[1, 1, 1, 9])
    assert kcenter_outliers(points_df, k=1, z=3, num_shards=2).first().point_id == 3
    assert (
        kcenter_outliers(points_df.drop("weight"), k=1, z=3, num_shards=2)
        .first()
        .point_id
        == 0
    )


def test_result_does_not_depend_on_partitioning(spark, configure):
    points_df = make_point_table(spark, clumps(9, 800))
    expected = collect_sorted_rows(kcenter_outliers(points_df, 4, 6, 5))
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_sorted_rows(kcenter_outliers(points_df.repartition(11), 4, 6, 5))
        == expected
    )


@pytest.mark.parametrize(
    "call",
    [
        lambda df: kcenter_outliers(df, 0, 0, 1),
        lambda df: kcenter_outliers(df, 1, -1, 1),
        lambda df: kcenter_outliers(df, 1, 0, 0),
        lambda df: kcenter_outliers_direct(df, None, 0),
        lambda df: kcenter_outliers_by_group(df, [], 1, -1),
        lambda df: weighted_kcenter_outliers(df, 1, 0, alpha=-1),
        lambda df: greedy_cover(df, 0, 1.0),
        lambda df: greedy_cover(df, 1, -1.0),
        lambda df: greedy_cover(df, 1, float("nan")),
    ],
)
def test_rejects_invalid_arguments(spark, call):
    with pytest.raises(ValueError):
        call(make_point_table(spark, [1]))


@pytest.mark.parametrize(
    ("features", "weight", "complaint"),
    [
        ([1.0], 1, "expected 2 finite coordinates"),
        ([1.0, float("nan")], 1, "expected 2 finite coordinates"),
        (None, 1, "expected 2 finite coordinates"),
        ([1.0, 1.0], -1, "weights must be at least 0"),
    ],
)
def test_invalid_input_rows_raise_error(spark, features, weight, complaint):
    rows = [(0, [0.0, 0.0], 1), (1, features, weight)]
    points_df = spark.createDataFrame(
        rows, "point_id long, features array<double>, weight long"
    )
    with pytest.raises(PySparkException, match=complaint):
        weighted_kcenter_outliers(points_df, 1, 0).collect()
