"""Check that the iterative queries match their brute-force reference implementations."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from reachpoint.queries import clustering, popularity, proximity
from reachpoint.queries.inputs_sql import PURCHASES
from reachpoint.queries.loading_sql import READ_POINTS
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.fixture
def run(result):
    return lambda query: collect_sorted_rows(result(query))


def test_kcenter_outliers(run, tables):
    points = tables.pickups
    solution = tables.pickup_solution
    assert run(clustering.kcenter_outliers) == [
        (rank, points.ids[row], *points.vectors[row], *solution.statistics)
        for rank, row in enumerate(solution.rows)
    ]


def test_clustering_report(run, tables):
    vectors = tables.pickups.vectors
    centers = tables.pickup_centers
    objective = brute_force.objective(vectors, centers, 100)
    assert run(clustering.clustering_report) == [
        (
            len(vectors),
            10,
            100,
            16,
            len(centers),
            *tables.pickup_solution.statistics,
            objective,
        )
    ]


def test_coreset_clustering_report(run, tables):
    points = tables.points_of(f"SELECT point_id, [x, y], 1 FROM ({READ_POINTS})")
    [(n_lines,)] = tables.sql("SELECT count(*) FROM pickup_text").fetchall()
    counts = len(points.ids), n_lines - len(points.ids)
    assert run(clustering.coreset_clustering_report) == [
        (*counts, 10, 100, 16, *expected_coreset_result(points, 10, 100, 16))
    ]


def test_direct_clustering_report(run, tables):
    points = tables.points_of(
        f"SELECT point_id, [x, y], file_name FROM ({READ_POINTS})"
    )
    expected = []
    for file_name in sorted(set(points.extra)):
        vectors = points.vectors[points.extra == file_name]
        solution = brute_force.radius_search(vectors, 5, 10)
        objective = brute_force.objective(vectors, vectors[solution.rows], 10)
        metrics = len(solution.rows), *solution.statistics, objective
        expected.append((file_name, len(vectors), 5, 10, *metrics))
    assert run(clustering.direct_clustering_report) == expected


def test_clustering_request_batch(run, tables):
    expected = []
    for request_id, *params in tables.sql(
        "FROM clustering_requests ORDER BY 1"
    ).fetchall():
        if None in params or min(params[0], params[1] + 1, params[2]) < 1:
            expected.append((request_id, "invalid", *[None] * 6))
        else:
            expected.append(
                (request_id, "ok", *expected_coreset_result(tables.pickups, *params))
            )
    assert run(clustering.clustering_request_batch) == expected


def test_farthest_first(run, tables):
    points = tables.points("signal_points")
    expected = []
    for shard in np.unique(points.ids % 16):
        shard_points = points[points.ids % 16 == shard]
        centers = shard_points[brute_force.farthest_first(shard_points.vectors, 61)]
        distances = brute_force.distances(centers.vectors, centers.vectors)
        expected += [
            (shard, rank, point_id, min(distances[rank, :rank], default=None))
            for rank, point_id in enumerate(centers.ids)
        ]
    assert run(clustering.farthest_first) == expected


def test_global_farthest_first(run, tables):
    points = tables.points("signal_points")
    centers = points[brute_force.farthest_first(points.vectors, 20)]
    assert run(clustering.global_farthest_first) == [
        (
            rank,
            point_id,
            brute_force.objective(points.vectors, centers.vectors[: rank + 1], 0),
        )
        for rank, point_id in enumerate(centers.ids)
    ]


def test_weighted_coreset(run, tables):
    points = tables.pickups
    assert run(clustering.weighted_coreset) == [
        (shard, rank, points.ids[row], *points.vectors[row], weight)
        for shard, rank, row, weight in brute_force.build_coreset(
            points.ids, points.vectors, 111, 16
        )
    ]


def test_coreset_error(run, tables):
    points, expected = tables.pickups, []
    shards = [
        points.vectors[points.ids % 16 == shard] for shard in np.unique(points.ids % 16)
    ]
    for m in (16, 32, 64, 128):
        coresets = [shard[brute_force.farthest_first(shard, m)] for shard in shards]
        errors = np.concatenate(
            [
                brute_force.find_nearest_centers(*pair)[1]
                for pair in zip(shards, coresets)
            ]
        )
        expected.append(
            (m, sum(map(len, coresets)), errors.max(), pytest.approx(errors.mean()))
        )
    assert run(clustering.coreset_error) == expected


def test_greedy_cover(run, tables):
    sites = tables.points("site_points", "weight", "weight >= 0")
    cover = brute_force.greedy_cover(sites.vectors, sites.extra, 6, 60_000)
    assert run(clustering.greedy_cover) == [
        (rank, sites.ids[row], *weights) for rank, (row, *weights) in enumerate(cover)
    ]


def test_weighted_kcenter_outliers(run, tables):
    sites = tables.points("site_points", "weight", "weight >= 0")
    solution = brute_force.radius_search(
        sites.vectors, 6, sites.extra.sum() // 50, 2, sites.extra
    )
    assert run(clustering.weighted_kcenter_outliers) == solution.table(sites.ids)


def test_demand_centers(run, tables):
    demand = tables.points("demand_points", "weight", "weight >= 0")
    coreset = brute_force.build_coreset(
        demand.ids, demand.vectors, 111, 16, demand.extra
    )
    centers = demand[brute_force.solve_coreset(coreset, demand.vectors, 10, 100).rows]
    expanded_vectors = demand.vectors.repeat(demand.extra, axis=0)
    objective = brute_force.objective(expanded_vectors, centers.vectors, 100)
    assert run(clustering.demand_centers) == [
        (rank, point_id, *centers.vectors[rank], objective)
        for rank, point_id in enumerate(centers.ids)
    ]


def test_kcenter_outliers_direct(run, tables):
    sites = tables.points("site_points")
    solution = brute_force.radius_search(sites.vectors, 6, 10)
    assert run(clustering.kcenter_outliers_direct) == solution.table(sites.ids)


def test_kcenter_outliers_by_group(run, tables):
    points = tables.points(
        "grouped_points", "[set_id, weight]", "weight >= 0 AND set_id NOT NULL"
    )
    expected = []
    for set_id in np.unique(points.extra[:, 0]):
        group = points[points.extra[:, 0] == set_id]
        solution = brute_force.radius_search(
            group.vectors, 3, 2, weights=group.extra[:, 1]
        )
        expected += [(set_id, *row) for row in solution.table(group.ids)]
    assert run(clustering.kcenter_outliers_by_group) == expected


def test_resumable_radius_search(run, tables):
    solution = brute_force.radius_search(tables.points("site_points").vectors, 7, 20)
    assert run(clustering.resumable_radius_search) == solution.history


def test_solver_comparison(run, tables):
    sites = tables.points("site_points")
    vectors = sites.vectors
    center_rows_by_solver = {
        "coreset": brute_force.kcenter_outliers(sites.ids, vectors, 6, 10, 4).rows,
        "direct": brute_force.radius_search(vectors, 6, 10).rows,
        "farthest_first": brute_force.farthest_first(vectors, 6),
    }
    assert run(clustering.solver_comparison) == [
        (
            name,
            len(rows),
            *(brute_force.objective(vectors, vectors[rows], z) for z in (0, 10)),
        )
        for name, rows in center_rows_by_solver.items()
    ]


def test_stored_coreset_k_sweep(run, tables):
    vectors, expected = tables.pickups.vectors, []
    coreset = brute_force.build_coreset(tables.pickups.ids, vectors, 111, 16)
    for k in range(1, 11):
        solution = brute_force.solve_coreset(coreset, vectors, k, 100)
        objective = brute_force.objective(vectors, vectors[solution.rows], 100)
        expected.append((k, len(solution.rows), *solution.statistics[1:], objective))
    assert run(clustering.stored_coreset_k_sweep) == expected


def test_cluster_labels(run, tables):
    labels, distances = brute_force.find_nearest_centers(
        tables.pickups.vectors, tables.pickup_centers
    )
    expected = zip(
        tables.pickups.ids, labels, distances, brute_force.outlier_mask(distances, 100)
    )
    assert run(clustering.cluster_labels) == list(expected)


def test_cluster_profiles(run, tables):
    points = tables.points("signal_points")
    expected = []
    centers = points[
        brute_force.kcenter_outliers(points.ids, points.vectors, 10, 50, 16).rows
    ]
    labels, distances = brute_force.find_nearest_centers(
        points.vectors, centers.vectors
    )
    is_outlier = brute_force.outlier_mask(distances, 50)
    for rank, point_id in enumerate(centers.ids):
        inliers = distances[(labels == rank) & ~is_outlier]
        stats = (
            (inliers.max(), pytest.approx(inliers.mean()))
            if len(inliers)
            else (None, None)
        )
        expected.append(
            (rank, point_id, len(inliers), is_outlier[labels == rank].sum(), *stats)
        )
    assert run(clustering.cluster_profiles) == expected


def test_monthly_center_drift(run, tables):
    month_start = "date_trunc('month', logged_at)::DATE"
    points = tables.points("pickup_points", month_start, "logged_at IS NOT NULL")
    centers_by_month, expected = {}, []
    for month in sorted(set(points.extra)):
        month_points = points[points.extra == month]
        centers = month_points[
            brute_force.kcenter_outliers(
                month_points.ids, month_points.vectors, 10, 20, 16
            ).rows
        ]
        centers_by_month[month] = centers.vectors
        labels = brute_force.find_nearest_centers(
            month_points.vectors, centers.vectors
        )[0]
        prev_centers = centers_by_month.get((month - timedelta(days=1)).replace(day=1))
        drift = (
            [None] * 10
            if prev_centers is None
            else brute_force.find_nearest_centers(centers.vectors, prev_centers)[1]
        )
        expected += [
            (month, rank, point_id, (labels == rank).sum(), drift[rank])
            for rank, point_id in enumerate(centers.ids)
        ]
    assert run(clustering.monthly_center_drift) == expected


def test_customer_segments(run, tables):
    customers = tables.points_of(f"""WITH {PURCHASES}
        SELECT customer_id, [count(DISTINCT product_id), count(DISTINCT transaction_id)], 1
        FROM purchases GROUP BY customer_id""")
    ids, vectors = customers.ids, customers.vectors
    centers = vectors[brute_force.kcenter_outliers(ids, vectors, 5, 20, 16).rows]
    labels, distances = brute_force.find_nearest_centers(vectors, centers)
    expected = zip(
        ids, *vectors.T, labels, distances, brute_force.outlier_mask(distances, 20)
    )
    assert run(clustering.customer_segments) == list(expected)


def test_merged_daily_coresets(run, tables):
    points = tables.points("pickup_points", "logged_at::DATE", "logged_at IS NOT NULL")
    representatives_by_month = defaultdict(list)
    expected = []
    for day in sorted(set(points.extra)):
        indices = np.flatnonzero(points.extra == day)
        selected, weights = brute_force.select_representatives(
            points.vectors[indices], 31
        )
        representatives_by_month[day.replace(day=1)] += zip(indices[selected], weights)
    for month, representatives in representatives_by_month.items():
        indices, weights = np.array(sorted(representatives)).T
        selected, weights = brute_force.select_representatives(
            points.vectors[indices], 31, weights
        )
        expected += zip([month] * 31, range(31), points.ids[indices[selected]], weights)
    assert run(clustering.merged_daily_coresets) == expected


def test_kcenter_holdout_scoring(run, tables):
    points = tables.points(
        "pickup_points", "logged_at < '2024-03-01'", "logged_at IS NOT NULL"
    )
    train = points[points.extra]
    holdout = points[~points.extra]
    centers = train.vectors[
        brute_force.kcenter_outliers(train.ids, train.vectors, 12, 100, 16).rows
    ]
    threshold = brute_force.objective(train.vectors, centers, 100)
    assert run(clustering.kcenter_holdout_scoring) == [
        (point_id, rank, distance, threshold, distance > threshold)
        for point_id, rank, distance in zip(
            holdout.ids, *brute_force.find_nearest_centers(holdout.vectors, centers)
        )
    ]


def test_radius_components(run, tables):
    points = tables.points("demand_points")
    labels = brute_force.connected_components(points.vectors, 25)
    expected = zip(points.ids, points.ids[labels], np.bincount(labels)[labels])
    assert run(proximity.radius_components) == list(expected)


def test_greedy_product_reach(run, tables):
    buyers_sql = f"WITH {PURCHASES} SELECT product_id, list(customer_id) FROM purchases GROUP BY ALL"
    buyers = {
        product: set(customers)
        for product, customers in tables.sql(buyers_sql).fetchall()
    }
    reached, expected = set(), []
    while len(expected) < 10 and any(
        customers - reached for customers in buyers.values()
    ):
        best_product = min(
            buyers, key=lambda product: (-len(buyers[product] - reached), product)
        )
        gain = len(buyers[best_product] - reached)
        reached |= buyers[best_product]
        expected.append(
            (
                len(expected) + 1,
                best_product,
                gain,
                len(reached),
                len(buyers[best_product]),
            )
        )
    assert run(popularity.greedy_product_reach) == expected


def expected_coreset_result(points, k, z, num_shards):
    coreset = brute_force.build_coreset(
        points.ids, points.vectors, k + z + 1, num_shards
    )
    solution = brute_force.solve_coreset(coreset, points.vectors, k, z)
    objective = brute_force.objective(points.vectors, points.vectors[solution.rows], z)
    return len(coreset), len(solution.rows), *solution.statistics, objective
