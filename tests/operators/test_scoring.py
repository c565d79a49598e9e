import numpy as np
import pytest

from reachpoint.operators.layouts import center_removal_impact
from reachpoint.operators.means import kmeans, trimmed_kmeans
from reachpoint.operators.refinement import sampled_kcenter_outliers, solve_summary
from reachpoint.operators.scoring import (
    center_weights,
    cluster_profiles,
    kcenter_objective,
    label_points,
    outlier_budget_curve,
    compute_weighted_objective,
)
from reachpoint.scale.limits import TOP_ROWS
from tests import brute_force
from tests.support import (
    create_centers_df,
    clumps,
    make_point_table,
    collect_sorted_rows,
)

parametrize_top_rows_limit = pytest.mark.parametrize("top_rows", [TOP_ROWS.default, 1])


@parametrize_top_rows_limit
def test_objective_counts_tied_distances_separately(spark, configure, top_rows):
    configure(TOP_ROWS.setting, top_rows)
    points = make_point_table(spark, [0, 5, 5, -5])
    centers = create_centers_df(spark, [0])
    assert [kcenter_objective(points, centers, z) for z in (0, 2, 3, 4)] == [5, 5, 0, 0]


@parametrize_top_rows_limit
@pytest.mark.parametrize(("z", "outliers"), [(0, []), (2, [1, 2]), (9, [0, 1, 2, 3])])
def test_outlier_ties_break_by_lowest_id(spark, configure, top_rows, z, outliers):
    configure(TOP_ROWS.setting, top_rows)
    labeled_df = label_points(
        make_point_table(spark, [0, 5, 5, -5]), create_centers_df(spark, [0]), z
    )
    assert [
        row[0] for row in collect_sorted_rows(labeled_df.where("is_outlier"))
    ] == outliers


def test_weighted_objective_excludes_point_only_if_full_weight_fits_budget(spark):
    points = make_point_table(spark, [1, 5, 7, 90], weight=[2, 3, 1, 0])
    objectives = [
        compute_weighted_objective(points, create_centers_df(spark, [0]), z)
        for z in (0, 1, 3, 4, 6)
    ]
    assert objectives == [7, 5, 5, 1, 0]


def test_weights_and_profiles_include_empty_clusters(spark):
    points = make_point_table(spark, [0, 1, 90])
    centers = create_centers_df(spark, [0, 0, 80])
    assert collect_sorted_rows(center_weights(points, centers)) == [
        (0, 2),
        (1, 0),
        (2, 1),
    ]
    profiles = cluster_profiles(
        points, centers.withColumn("point_id", centers.center_rank), z=1
    )
    assert collect_sorted_rows(profiles.drop("point_id")) == [
        (0, 2, 0, 1.0, 0.5),
        (1, 0, 0, None, None),
        (2, 0, 1, None, None),
    ]


def test_budget_curve_stops_below_point_count(spark):
    points = make_point_table(spark, range(100))
    centers = create_centers_df(spark, [0])
    assert collect_sorted_rows(outlier_budget_curve(points, centers)) == [
        (0, 99),
        (1, 98),
        (10, 89),
    ]
    assert outlier_budget_curve(points.limit(0), centers).isEmpty()


def test_removal_impact_matches_brute_force(spark):
    vectors, centers = clumps(3, 800), clumps(3, 9)
    impact = center_removal_impact(
        make_point_table(spark, vectors), create_centers_df(spark, centers), z=30
    )
    sizes = np.bincount(
        brute_force.find_nearest_centers(vectors, centers)[0], minlength=9
    )
    baseline = brute_force.objective(vectors, centers, 30)
    assert collect_sorted_rows(impact) == [
        (
            rank,
            size,
            baseline,
            brute_force.objective(vectors, np.delete(centers, rank, 0), 30),
        )
        for rank, size in enumerate(sizes)
    ]


def test_objective_after_removing_only_center_is_null(spark):
    impact = center_removal_impact(
        make_point_table(spark, [1, 2]), create_centers_df(spark, [0]), z=1
    )
    assert collect_sorted_rows(impact) == [(0, 2, 1.0, None)]


def test_trimmed_kmeans_excludes_outliers_from_centroids(spark):
    points = make_point_table(spark, [0, 2, 10, 14, 1e6])
    initial_centers = create_centers_df(spark, [0, 10])
    assert collect_sorted_rows(trimmed_kmeans(points, initial_centers, z=1)) == [
        (0, [1.0], 2, 0, 2.0),
        (1, [12.0], 2, 1, 8.0),
    ]


def test_kmeans_seeds_missing_centers_from_rare_vectors_and_drops_empty_clusters(spark):
    points = make_point_table(spark, [0.1] * 20_000 + [5, 7])
    clusters = kmeans(points, create_centers_df(spark, [0.1, 0.1]), k=4)
    expected = [([0.1], 20_000, 0), ([5], 1, 0), ([7], 1, 0)]
    assert collect_sorted_rows(clusters.drop("center_rank")) == expected


def test_kmeans_and_sampling_do_not_depend_on_partitioning(spark):
    points = make_point_table(spark, clumps(4, 3000) / 7)
    initial_centers = create_centers_df(spark, [(0, 0)])
    for solve in (
        lambda df: kmeans(df, initial_centers, k=5).select("center_rank", "features"),
        lambda df: sampled_kcenter_outliers(df, k=5, z=60, sample_size=500),
    ):
        assert collect_sorted_rows(solve(points)) == collect_sorted_rows(
            solve(points.repartition(5))
        )


def test_solve_summary_is_within_approximation_factor(spark):
    vectors = np.unique(clumps(2, 60), axis=0)
    weights = np.arange(60) % 3 + 1
    weights = weights[: len(vectors)]
    expanded_vectors = vectors.repeat(weights, axis=0)
    pairs = zip(*np.triu_indices(len(vectors), 1))
    optimum = min(
        brute_force.objective(expanded_vectors, vectors[list(pair)], 6)
        for pair in pairs
    )
    centers = solve_summary(make_point_table(spark, vectors, weight=weights), k=2, z=6)
    center_vectors = np.array([row.features for row in centers.collect()])
    assert brute_force.objective(expanded_vectors, center_vectors, 6) <= 3.2 * optimum
