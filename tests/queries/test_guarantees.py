"""Check that queries with multiple valid results stay within their guaranteed error bounds."""

import math

import numpy as np
import pytest

from reachpoint.queries import (
    clustering,
    layouts,
    loading,
    popularity,
    proximity,
    streams,
)
from reachpoint.queries.inputs_sql import NEAREST_PER_LAYOUT, PURCHASES
from reachpoint.queries.popularity_sql import PRODUCT_POPULARITY
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.fixture
def columns(result):
    """Return a function that collects a query's sorted rows as one array per column."""
    return lambda query: list(map(np.array, zip(*collect_sorted_rows(result(query)))))


def assert_close_counts(approx_rows, exact_rows):
    estimates, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (approx_rows, exact_rows)
    )
    assert len(approx_rows) == len(exact) and estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
    assert min(estimates.values()) >= 1
    assert all(error <= max(3, 0.15 * count) for error, count in errors)
    assert (
        sum(error > max(2, 0.05 * count) for error, count in errors)
        <= len(errors) / 100
    )


def test_shards_are_balanced(columns, tables):
    ids, shards = columns(loading.assign_shards)
    assert (
        list(zip(ids))
        == tables.sql("SELECT point_id FROM pickup_points ORDER BY 1").fetchall()
    )
    mean_size = len(ids) / 16
    assert set(shards) == set(range(16))
    assert np.abs(np.bincount(shards) - mean_size).max() <= 1 + 6 * math.sqrt(mean_size)


def test_approx_popularity_is_within_tolerance(result, tables):
    estimates = collect_sorted_rows(result(popularity.approx_product_popularity))
    assert_close_counts(estimates, tables.sql(PRODUCT_POPULARITY).fetchall())


def test_approx_top_products_differ_from_exact_only_near_cutoff(result, tables):
    exact = dict(tables.sql(PRODUCT_POPULARITY).fetchall())
    cutoff = sorted(exact.values(), reverse=True)[49]
    top_products_df = result(popularity.approx_top_products)
    ranks, products, estimates = zip(*collect_sorted_rows(top_products_df))
    ranking = list(zip(products, estimates))
    assert list(ranks) == list(range(1, 51))
    assert ranking == sorted(ranking, key=lambda entry: (-entry[1], entry[0]))
    assert all(
        abs(count - exact[name]) <= max(2, 0.05 * exact[name])
        for name, count in ranking
    )
    assert {name for name, count in exact.items() if count > 1.1 * cutoff + 4} <= set(
        products
    )
    assert min(exact[name] for name in products) >= 0.9 * cutoff - 4


def test_sketch_rollup_is_within_tolerance(result, tables):
    exact = tables.sql(f"""WITH {PURCHASES}
        SELECT kind, date_trunc(kind, invoice_ts)::DATE, product_id, count(DISTINCT customer_id)
        FROM purchases, (VALUES ('quarter'), ('year')) AS periods(kind)
        WHERE invoice_ts IS NOT NULL GROUP BY ALL""").fetchall()
    estimates = result(popularity.popularity_sketch_rollup)
    assert_close_counts(collect_sorted_rows(estimates), exact)


def test_approx_quantiles_are_within_rank_error(result, tables):
    distances_sql = "SELECT layout_name, list(distance ORDER BY distance DESC) FROM nearest GROUP BY ALL"
    distances = dict(
        tables.sql(f"WITH {NEAREST_PER_LAYOUT} {distances_sql}").fetchall()
    )
    actual = collect_sorted_rows(result(layouts.approx_objective_quantiles))
    assert [row[:2] for row in actual] == [
        (n, s) for n in sorted(distances) for s in (1, 10, 100, 500)
    ]
    for name, per_mille, n, estimate in actual:
        rank = n * per_mille // 1000
        tolerance = 2 + n // 5000
        assert n == len(distances[name])
        allowed = distances[name][max(0, rank - tolerance) : rank + tolerance + 1]
        assert allowed[-1] <= estimate <= allowed[0]


def test_approx_ball_weights_are_bounded_by_exact_counts(columns, tables):
    ids, estimates = columns(proximity.approx_ball_weights)
    vectors = tables.pickups.vectors
    assert list(ids) == list(tables.pickups.ids)
    for batch in np.array_split(np.argsort(vectors[:, 0]), len(ids) // 100):
        min_x = vectors[batch, 0].min() - 0.02
        max_x = vectors[batch, 0].max() + 0.02
        candidates = vectors[(min_x < vectors[:, 0]) & (vectors[:, 0] < max_x)]
        distances = brute_force.distances(vectors[batch], candidates)
        assert ((distances < 0.009).sum(axis=1) <= estimates[batch]).all()
        assert (estimates[batch] <= (distances < 0.011).sum(axis=1)).all()


def test_approx_radius_join_meets_recall_target(result, tables):
    points = tables.points("signal_points")
    distances = brute_force.distances(points.vectors, points.vectors)
    left, right = np.nonzero(np.triu(distances < 0.5, 1))
    true_pairs = set(zip(points.ids[left], points.ids[right], distances[left, right]))
    actual = collect_sorted_rows(result(proximity.approx_radius_join))
    false_negatives = true_pairs - set(actual)
    assert len(set(actual)) == len(actual) and set(actual) <= true_pairs
    assert len(false_negatives) <= math.ceil(0.05 * len(true_pairs))
    assert all(distance > 0 for _, _, distance in false_negatives)


def test_radius_net_satisfies_separation_and_coverage(columns, tables):
    ids, x, y, weights = columns(proximity.radius_net)
    centers = tables.pickups.vectors_of(ids)
    labels, distances = brute_force.find_nearest_centers(
        tables.pickups.vectors, centers
    )
    assert np.array_equal(centers, np.column_stack([x, y]))
    assert distances.max() < 0.05
    assert (brute_force.distances(centers, centers) < 0.05).sum() == len(centers)
    assert list(weights) == list(np.bincount(labels))


def test_stream_coreset_covers_all_points(columns, tables):
    ids, x, y, weights = columns(streams.stream_coreset)
    vectors = tables.pickups.vectors
    coreset = tables.pickups.vectors_of(ids)
    radius = brute_force.objective(
        vectors, vectors[brute_force.farthest_first(vectors, 500)], 0
    )
    assert np.array_equal(coreset, np.column_stack([x, y]))
    assert len(np.unique(coreset, axis=0)) == len(coreset) <= 500
    assert weights.min() > 0 and weights.sum() == len(vectors)
    assert brute_force.can_assign(vectors, coreset, weights, 8 * radius)


def test_stream_objective_is_within_4x_of_batch_solver(columns, tables):
    ranks, ids, x, y, n_points = columns(streams.stream_kcenter_outliers)
    vectors = tables.pickups.vectors
    centers = tables.pickups.vectors_of(ids)
    assert_distinct_centers(ranks, centers)
    assert np.array_equal(centers, np.column_stack([x, y]))
    assert set(n_points) == {len(vectors)}
    batch_objective = brute_force.objective(vectors, tables.pickup_centers, 100)
    assert brute_force.objective(vectors, centers, 100) <= 4 * batch_objective


def test_sampled_objective_is_within_4x_of_batch_solver(columns, tables):
    ranks, ids, budgets, objectives = columns(clustering.sampled_kcenter_outliers)
    vectors = tables.pickups.vectors
    centers = tables.pickups.vectors_of(ids)
    z = len(vectors) // 100
    assert_distinct_centers(ranks, centers)
    assert set(budgets) == {z}
    assert set(objectives) == {brute_force.objective(vectors, centers, 2 * z)}
    assert objectives[0] <= 4 * brute_force.objective(vectors, tables.pickup_centers, z)


def test_local_search_reduces_objective(columns, tables):
    ranks, ids, x, y, objective_before, objective_after = columns(
        clustering.center_local_search
    )
    vectors = tables.pickups.vectors
    centers = tables.pickups.vectors_of(ids)
    assert_distinct_centers(ranks, centers)
    assert np.array_equal(centers, np.column_stack([x, y]))
    assert set(objective_before) == {
        brute_force.objective(vectors, tables.pickup_centers, 100)
    }
    assert set(objective_after) == {brute_force.objective(vectors, centers, 100)}
    assert objective_after[0] < objective_before[0]


def test_lower_bound_does_not_exceed_local_search_objective(columns, tables):
    [objective], [lower_bound], [ratio] = columns(clustering.optimality_gap)
    assert objective == brute_force.objective(
        tables.pickups.vectors, tables.pickup_centers, 100
    )
    assert 0 < lower_bound <= columns(clustering.center_local_search)[-1][0]
    assert ratio == objective / lower_bound


def test_kmeans_converges(columns, tables):
    ranks, x, y, sizes, errors, objectives = columns(clustering.kmeans_baseline)
    vectors = tables.pickups.vectors
    centers = np.column_stack([x, y])
    assert list(ranks) == list(range(min(10, len(np.unique(vectors, axis=0)))))
    assert sizes.min() >= 1
    assert set(objectives) == {brute_force.objective(vectors, centers, 100)}
    assert_converged_means(tables, centers, 0, sizes, errors)


def test_trimmed_kmeans_converges(columns, tables):
    ranks, x, y, sizes, n_outliers, errors = columns(clustering.trimmed_kmeans)
    centers = np.column_stack([x, y])
    labels = brute_force.find_nearest_centers(tables.pickups.vectors, centers)[0]
    assert list(ranks) == list(range(len(tables.pickup_centers)))
    assert list(sizes + n_outliers) == list(np.bincount(labels, minlength=len(centers)))
    assert_converged_means(tables, centers, 100, sizes, errors)


def assert_distinct_centers(ranks, centers):
    assert list(ranks) == list(range(len(centers)))
    assert 1 <= len(np.unique(centers, axis=0)) == len(centers) <= 10


def assert_converged_means(tables, centers, z, sizes, errors):
    vectors = tables.pickups.vectors
    labels, distances = brute_force.find_nearest_centers(vectors, centers)
    is_inlier = ~brute_force.outlier_mask(distances, z)
    centroid_cost = 0.0
    for rank in range(len(centers)):
        in_cluster = is_inlier & (labels == rank)
        assert (sizes[rank], errors[rank]) == (
            in_cluster.sum(),
            pytest.approx((distances[in_cluster] ** 2).sum()),
        )
        centroid_cost += (
            in_cluster.sum() * vectors[in_cluster].var(axis=0).sum()
            if in_cluster.any()
            else 0
        )
    initial_distances = np.sort(
        brute_force.find_nearest_centers(vectors, tables.pickup_centers)[1]
    )
    assert errors.sum() <= (initial_distances[: len(vectors) - z] ** 2).sum()
    assert centroid_cost >= 0.99 * errors.sum()
