import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reachpoint.kernels.arrays import load_sorted_points, to_vectors
from reachpoint.operators.coreset import (
    _find_block_candidates,
    _compute_block_stats,
    _traverse_group,
    coreset_error,
    farthest_first,
    global_farthest_first,
    nested_coresets,
    objective_lower_bound,
    weighted_coreset,
)
from reachpoint.scale.limits import TASK_VALUES
from tests import brute_force
from tests.support import clumps, make_point_table, collect_sorted_rows


@pytest.mark.parametrize(
    "task_values", [TASK_VALUES.default, 600], ids=["in tasks", "in blocks"]
)
def test_traversal_is_exact_for_groups_of_any_size(spark, configure, task_values):
    configure(TASK_VALUES.setting, task_values)
    rng = np.random.default_rng(3)
    vectors = clumps(3, 2500)
    weights = rng.integers(0, 5, 2500)
    keys = rng.choice(
        np.array(["hot", None, "flat", "tiny"]), 2500, p=[0.5, 0.3, 0.197, 0.003]
    )
    vectors[keys == "flat"] = vectors[keys == "flat"].clip(0, 1)
    points_df = make_point_table(spark, vectors, key=list(keys), weight=weights)

    coresets_df = nested_coresets(points_df, [5, 12], by=["key"])

    expected = set()
    for key in set(keys):
        members = np.flatnonzero(np.equal(keys, key))
        for size in (5, 12):
            rows, center_weights = brute_force.select_representatives(
                vectors[members], size, weights[members]
            )
            labels, distances = brute_force.find_nearest_centers(
                vectors[members], vectors[members[rows]]
            )
            expected |= {
                (
                    key,
                    size,
                    rank,
                    members[row],
                    center_weights[rank],
                    distances[labels == rank].max(),
                )
                for rank, row in enumerate(rows)
            }
    columns = "key", "size", "center_rank", "point_id", "weight", "max_error"
    actual = collect_sorted_rows(coresets_df.select(*columns))
    assert len(actual) == len(expected) and set(actual) == expected


def test_task_peak_memory_is_below_twice_the_shard_size():
    n_points, arrow_bytes = 400_000, []

    def generate_batches():
        rng = np.random.default_rng(5)
        for start in range(100):
            ids = np.arange(start, n_points, 100)
            features = pa.concat_arrays([to_vectors(rng.random((len(ids), 2)))])
            yield pa.record_batch(
                {"point_id": ids, "features": features, "weight": ids % 2}
            )
            arrow_bytes.append(pa.total_allocated_bytes())

    _traverse_group([next(generate_batches())], [5], 2)
    tracemalloc.start()
    try:
        centers = _traverse_group(generate_batches(), [5], 2)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert centers["weight"].sum() == n_points // 2
    # An id, two coordinates and a weight take 32 bytes.
    assert peak_bytes + max(arrow_bytes) - arrow_bytes[0] < 2 * 32 * n_points


def random_batches(n_points: int):
    rng = np.random.default_rng(5)
    for start in range(0, n_points, 10_000):
        ids = np.arange(start, start + 10_000)
        features = to_vectors(rng.random((len(ids), 2)))
        yield pa.record_batch(
            {"point_id": ids, "features": features, "weight": ids % 2}
        )


def measure_peak_memory(func, *args) -> int:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_task_memory_does_not_grow_with_shard_size():
    _traverse_group(random_batches(10_000), [5], 2)
    small_peak, large_peak = (
        measure_peak_memory(_traverse_group, random_batches(n_points), [5], 2)
        for n_points in (250_000, 1_000_000)
    )
    assert large_peak < 1.1 * small_peak


@pytest.mark.parametrize(("dimension", "extent"), [(2, 500), (2, 1), (7, 500)])
def test_chunked_shard_traversal_matches_brute_force(dimension, extent):
    n_points, rng = 200_001, np.random.default_rng(8)
    vectors = clumps(8, n_points, dimension).clip(-extent, extent)
    weights = rng.integers(0, 5, n_points)
    null_mask = rng.random(n_points) < 0.1
    ids = pa.array(2**62 + rng.integers(0, 1000, n_points), mask=null_mask)
    table = pa.table(
        {"point_id": ids, "features": to_vectors(vectors), "weight": weights}
    )

    centers = pa.table(_traverse_group(table.to_batches(9_999), [3, 14], dimension))

    order = np.lexsort((ids.fill_null(0), null_mask))
    ids = ids.take(order)
    vectors = vectors[order]
    weights = weights[order]
    for size in (3, 14):
        actual = centers.filter(centers["size"].to_numpy() == size).to_pydict()
        rows, center_weights = brute_force.select_representatives(
            vectors, size, weights
        )
        labels, distances = brute_force.find_nearest_centers(vectors, vectors[rows])
        assert actual["point_id"] == ids.take(rows).to_pylist()
        assert actual["features"] == vectors[rows].tolist()
        assert actual["weight"] == list(center_weights)
        assert actual["max_error"] == [
            distances[labels == rank].max() for rank in range(len(rows))
        ]
        assert actual["total_error"] == pytest.approx(
            np.bincount(labels, distances * weights), rel=1e-9
        )


def make_draft_table(vectors: np.ndarray, quota: int) -> pa.Table:
    ranks = range(len(vectors))
    blocks = [{"quota": quota}] * len(vectors)
    return pa.table(
        {"block": blocks, "center_rank": ranks, "features": to_vectors(vectors)}
    )


@pytest.mark.parametrize(
    ("visit", "size"), [(_find_block_candidates, 5), (_compute_block_stats, [5])]
)
def test_block_scan_does_not_copy_the_block(visit, size):
    draft = make_draft_table(np.random.default_rng(6).random((5, 2)), quota=20)
    visit(pa.Table.from_batches(random_batches(10_000)), draft, size, 2)
    blocks = (
        pa.Table.from_batches(random_batches(n_points))
        for n_points in (250_000, 1_000_000)
    )
    small_peak, large_peak = (
        measure_peak_memory(visit, block.combine_chunks(), draft, size, 2)
        for block in blocks
    )
    assert large_peak < 1.1 * small_peak


def test_chunked_block_candidates_and_stats_match_brute_force():
    n_points = 200_001
    quota = 20
    rng = np.random.default_rng(9)
    vectors = clumps(9, n_points).clip(-150, 150)
    weights = rng.integers(0, 5, n_points)
    columns = {
        "point_id": range(n_points),
        "features": to_vectors(vectors),
        "weight": weights,
    }
    block = pa.table(columns).take(rng.permutation(n_points))
    centers = vectors[:6]

    candidates = _find_block_candidates(block, make_draft_table(centers, quota), 7, 2)
    stats = _compute_block_stats(block, make_draft_table(centers, quota), [2, 6], 2)

    assert 0 in candidates["point_id"].to_numpy()[candidates["step"] == 0]
    for step in range(1, 7):
        distances = brute_force.find_nearest_centers(vectors, centers[:step])[1]
        ids = candidates["point_id"].to_numpy()[candidates["step"] == step]
        assert distances.argmax() in ids and len(ids) <= quota + 1
        assert np.array_equal(
            candidates["distance"][candidates["step"] == step], distances[ids]
        )
        assert np.array_equal(
            np.sort(distances[ids])[-quota:], np.sort(distances)[-quota:]
        )
    for size in (2, 6):
        labels, distances = brute_force.find_nearest_centers(vectors, centers[:size])
        actual = {
            name: values[stats["size"] == size].tolist()
            for name, values in stats.items()
        }
        assert actual["weight"] == np.bincount(labels, weights, size).tolist()
        assert actual["max_error"] == [
            distances[labels == rank].max(initial=0) for rank in range(size)
        ]
        expected_errors = np.bincount(labels, distances * weights, size)
        assert actual["total_error"] == pytest.approx(expected_errors, rel=1e-9)


def test_points_are_ordered_by_id_across_batches():
    ids = [2**63 - 1, None, 3, -1, 3, None, 0]
    vectors = np.arange(14.0).reshape(7, 2)
    table = pa.table(
        {"point_id": ids, "features": to_vectors(vectors), "weight": range(7)}
    )
    sorted_ids, sorted_vectors, weights = load_sorted_points(table.to_batches(2), 2)
    order = [3, 6, 2, 4, 0, 1, 5]
    assert (
        sorted_ids.to_pylist() == [ids[row] for row in order]
        and weights.tolist() == order
    )
    assert np.array_equal(sorted_vectors, vectors[order])


def test_small_shards_keep_every_distinct_point(spark):
    points_df = make_point_table(spark, [0, 1, 2, 3, 0, 1], ids=[0, 1, 2, 3, 4, -7])
    coreset_df = weighted_coreset(points_df, k=3, z=2, num_shards=4)
    assert collect_sorted_rows(coreset_df.select("shard", "point_id", "weight")) == [
        (0, 0, 2),
        (1, -7, 2),
        (2, 2, 1),
        (3, 3, 1),
    ]


def test_breaks_ties_by_smaller_id_and_earlier_center(spark):
    centers_df = farthest_first(make_point_table(spark, [0, 4, -4, 2]), m=2)
    columns = "center_rank", "point_id", "pick_distance", "weight"
    assert collect_sorted_rows(centers_df.select(*columns)) == [
        (0, 0, None, 3),
        (1, 1, 4.0, 1),
    ]


def test_cover_radius_is_zero_once_all_distinct_points_are_selected(spark):
    centers_df = global_farthest_first(make_point_table(spark, [0, 10, 4, 4]), k=5)
    assert collect_sorted_rows(centers_df.drop("features")) == [
        (0, 0, 10.0),
        (1, 1, 4.0),
        (2, 2, 0.0),
    ]


def test_lower_bound_is_close_to_optimal_objective(spark):
    # One of the two centers must cover the clusters at 0 and 100, requiring a radius of nearly 51.
    clusters = np.add.outer([0, 100, 300], np.linspace(-1, 1, 400)).ravel()
    coreset_df = weighted_coreset(
        make_point_table(spark, [*clusters, 5000]), k=2, z=5, num_shards=2
    )
    assert 49 <= objective_lower_bound(coreset_df, k=2, z=5).first()[0] <= 51


def test_lower_bound_of_low_weight_points_is_half_their_separation(spark):
    coreset_df = weighted_coreset(
        make_point_table(spark, [0, 10, 30, 70]), k=2, z=2, num_shards=1
    )
    assert [objective_lower_bound(coreset_df, 2, z).first()[0] for z in (1, 2)] == [
        5,
        0,
    ]


def test_coreset_error_is_null_for_empty_input(spark):
    errors_df = coreset_error(make_point_table(spark, []), [2, 4], num_shards=3)
    assert collect_sorted_rows(errors_df) == [(2, 0, None, None), (4, 0, None, None)]
