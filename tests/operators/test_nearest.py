from datetime import datetime

import numpy as np
import pytest

from reachpoint.operators import neighbours
from reachpoint.operators.assignment import (
    assign_nearest,
    assign_to_layouts,
    assign_within_groups,
)
from reachpoint.operators.neighbours import isolated_points, nearest_neighbours
from reachpoint.scale.limits import BROADCAST_VALUES, TASK_VALUES
from tests import brute_force
from tests.support import (
    create_centers_df,
    clumps,
    make_point_table,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("n_centers", "broadcast_values"),
    [(1, 2**18), (12, 2**18), (100, 2**18), (900, 2**18), (900, 200)],
    ids=["single", "inlined", "scanned", "indexed", "tiled"],
)
def test_every_strategy_finds_the_nearest_center(
    spark, configure, n_centers, broadcast_values
):
    configure(BROADCAST_VALUES.setting, broadcast_values)
    vectors = clumps(1, 1500)
    centers = clumps(1, n_centers, spread=9)
    assigned_df = assign_nearest(
        make_point_table(spark, vectors), create_centers_df(spark, centers)
    )
    expected = zip(
        range(len(vectors)), *brute_force.find_nearest_centers(vectors, centers)
    )
    assert assigned_df.dtypes[-2:] == [("center_rank", "int"), ("distance", "double")]
    assert collect_sorted_rows(assigned_df.drop("features")) == list(expected)


def test_tiled_search_preserves_duplicate_rows_and_extra_columns(spark, configure):
    configure(BROADCAST_VALUES.setting, 8)
    extra_columns = {
        "seen at": [datetime(2024, 3, 9, 2, 30), None],
        "tags": [["a", None], None],
    }
    points_df = make_point_table(spark, [3.2, 70], **extra_columns)
    assigned_df = assign_nearest(
        points_df.union(points_df), create_centers_df(spark, range(20))
    )
    assert collect_sorted_rows(assigned_df.drop("distance")) == [
        (*row, rank)
        for row, rank in zip(collect_sorted_rows(points_df), (3, 19))
        for _ in range(2)
    ]


@pytest.fixture
def sent_to_tiles(monkeypatch) -> list:
    """Record the points DataFrame and grouping keys of each tiled search during a test."""
    calls = []
    original_map_cogroups = neighbours.map_cogroups

    def record_call(points, targets, keys, *args, **kwargs):
        calls.append((points, keys))
        return original_map_cogroups(points, targets, keys, *args, **kwargs)

    monkeypatch.setattr(neighbours, "map_cogroups", record_call)
    return calls


def test_only_boundary_points_are_replicated_to_other_tiles(
    spark, configure, sent_to_tiles
):
    configure(BROADCAST_VALUES.setting, 400)
    vectors, centers = np.split(
        np.random.default_rng(3).uniform(0, 1000, (21_000, 2)), [1000]
    )
    assigned_df = assign_nearest(
        make_point_table(spark, vectors), create_centers_df(spark, centers)
    )
    expected = zip(range(1000), *brute_force.find_nearest_centers(vectors, centers))
    assert collect_sorted_rows(assigned_df.drop("features")) == list(expected)
    assert sum(df.count() for df, _ in sent_to_tiles if "serial" in df.columns) < 300
    assert sum(df.count() for df, _ in sent_to_tiles) < 1300


def test_duplicate_rows_in_skewed_tile_are_split_across_tasks(
    spark, configure, sent_to_tiles
):
    configure(BROADCAST_VALUES.setting, 100)
    configure(TASK_VALUES.setting, 100)
    points_df = make_point_table(spark, [7.25] * 1000, ids=[5] * 1000)
    assigned_df = assign_nearest(points_df, create_centers_df(spark, range(200)))
    assert collect_sorted_rows(assigned_df.drop("features")) == [(5, 7, 0.25)] * 1000
    for points_df, keys in sent_to_tiles:
        assert points_df.groupBy(*keys).count().where("count > 200").isEmpty()


@pytest.mark.parametrize("dimension", [2, 20])
def test_points_in_empty_and_oversized_tiles_are_returned_once(
    spark, configure, dimension
):
    configure(BROADCAST_VALUES.setting, 16 * dimension)
    configure(TASK_VALUES.setting, 10 * dimension)
    # Most targets share the lowest first coordinate, so tiles that end at that value stay empty.
    targets = [(0, y) for y in range(150)] + [(1000, y) for y in range(40)]
    vectors = [(x, y / 2) for x in (-3, 0, 500, 2000) for y in range(-9, 320, 7)]
    vectors, targets = (
        np.pad(coords, [(0, 0), (0, dimension - 2)]) for coords in (vectors, targets)
    )
    distances = brute_force.distances(vectors.astype(float), targets.astype(float))
    result_df = nearest_neighbours(
        make_point_table(spark, vectors), make_point_table(spark, targets), k=2
    )
    expected = zip(
        range(len(vectors)),
        distances.argmin(axis=1),
        np.sort(distances)[:, :2].tolist(),
    )
    assert collect_sorted_rows(result_df.drop("features")) == list(expected)


@pytest.mark.parametrize("n_rows", [0, 4])
def test_tiled_search_matches_untiled_search_on_edge_case_rows(
    spark, configure, n_rows
):
    edge_case_columns = {
        "point_id": [None, None, 7, 7],
        "tile": [np.nan, None, 1, 1],
        "serial": ["", None] * 2,
    }
    points_df = make_point_table(
        spark, [-1e300, 9.5, 4.5, 12], **edge_case_columns
    ).limit(n_rows)
    centers_df = create_centers_df(spark, [*range(20), 4, 9])
    expected_df = assign_nearest(points_df, centers_df)
    configure(BROADCAST_VALUES.setting, 8)
    assigned_df = assign_nearest(points_df, centers_df)
    assert assigned_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(expected_df)


def test_rejects_empty_centers(spark):
    with pytest.raises(ValueError, match="no centers"):
        assign_nearest(make_point_table(spark, [1]), create_centers_df(spark, []))


def test_rejects_dimension_mismatch_between_centers_and_points(spark):
    with pytest.raises(ValueError, match="coordinates"):
        assign_nearest(make_point_table(spark, [1]), create_centers_df(spark, [(1, 2)]))


@pytest.mark.parametrize(
    "broadcast_values", [2**18, 1300], ids=["one scan", "one by one"]
)
def test_assigns_each_point_once_per_layout(spark, configure, broadcast_values):
    configure(BROADCAST_VALUES.setting, broadcast_values)
    vectors = clumps(2, 300)
    centers = clumps(2, 700, spread=9)
    names = np.array(["one"] + ["few"] * 99 + ["many"] * 600)
    centers_df = make_point_table(spark, centers, name=names).withColumnRenamed(
        "point_id", "center_rank"
    )

    assigned_df = assign_to_layouts(
        make_point_table(spark, vectors), centers_df, by="name"
    )

    expected = []
    for name in set(names):
        ranks = np.flatnonzero(names == name)
        labels, distances = brute_force.find_nearest_centers(vectors, centers[ranks])
        expected += zip(range(300), [name] * 300, ranks[labels], distances)
    assert collect_sorted_rows(assigned_df.drop("features")) == sorted(expected)


def test_groups_use_only_their_own_centers(spark):
    points_df = make_point_table(spark, [1, 1, 1, 5], key=["a", None, "alone", "a"])
    centers_df = make_point_table(spark, [0, 10, 4], key=["a", "a", None])
    assigned_df = assign_within_groups(
        points_df, centers_df.withColumnRenamed("point_id", "center_rank"), ["key"]
    )
    assert collect_sorted_rows(assigned_df.drop("features", "key")) == [
        (0, 0, 1.0),
        (1, 2, 3.0),
        (3, 0, 5.0),
    ]


@pytest.mark.parametrize(
    ("dimension", "tiled"), [(2, False), (1, True), (2, True), (6, True)]
)
def test_neighbours_are_exact_for_duplicates_and_outliers(
    spark, configure, dimension, tiled
):
    if tiled:
        configure(BROADCAST_VALUES.setting, 60 * dimension)
        configure(TASK_VALUES.setting, 40 * dimension)
    vectors = np.vstack(
        [clumps(5, 900, dimension), clumps(6, 100, dimension, extent=5000)]
    )
    targets = clumps(5, 1500, dimension)
    distances = brute_force.distances(vectors, targets)
    result_df = nearest_neighbours(
        make_point_table(spark, vectors), make_point_table(spark, targets), k=4
    )
    expected = zip(
        range(1000), distances.argmin(axis=1), np.sort(distances)[:, :4].tolist()
    )
    assert collect_sorted_rows(result_df.drop("features")) == list(expected)


@pytest.mark.parametrize("broadcast_values", [2**18, 400], ids=["indexed", "tiled"])
def test_most_isolated_points(spark, configure, broadcast_values):
    configure(BROADCAST_VALUES.setting, broadcast_values)
    vectors = clumps(8, 2000)
    knn_distances = np.sort(brute_force.distances(vectors, vectors))[:, 3]
    order = np.argsort(-knn_distances, kind="stable")[:150]
    result_df = isolated_points(make_point_table(spark, vectors), neighbour=3, n=150)
    assert collect_sorted_rows(result_df) == list(
        zip(range(1, 151), order, knn_distances[order])
    )


def test_isolation_requires_enough_points_and_counts_duplicates(spark):
    assert isolated_points(make_point_table(spark, []), neighbour=2, n=5).isEmpty()
    assert isolated_points(make_point_table(spark, [1, 2]), neighbour=2, n=5).isEmpty()
    result_df = isolated_points(make_point_table(spark, [1, 1, 1, 4]), neighbour=2, n=2)
    assert collect_sorted_rows(result_df) == [(1, 3, 3.0), (2, 0, 0.0)]
