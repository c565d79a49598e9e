"""Exact nearest neighbour search between two tables of any size, with no distance limit.

A target table within the broadcast limit is indexed once and broadcast, which avoids a shuffle.
A larger one is partitioned into tiles with similar row counts, split at the medians of a sample.
Each point is shuffled once, to its own tile, and the neighbours found there bound its search
radius. Only points with another tile within that radius, such as boundary points and outliers,
are shuffled again to all candidate tiles and have their partial results merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    flatten,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from reachpoint.arguments import require_integer
from reachpoint.functions.evaluation import evaluate_once
from reachpoint.functions.grid import bounding_box
from reachpoint.functions.vectors import coordinates, location_keys, vector_from_keys
from reachpoint.kernels.arrays import to_matrix, to_vectors
from reachpoint.kernels.boxes import BoxTree
from reachpoint.kernels.nearest import NeighbourIndex
from reachpoint.operators.points import (
    validate_point_tables,
    validate_points,
    aggregate_by_location,
    with_dimension,
)
from reachpoint.scale.bounded import BroadcastObject, collect_if_small
from reachpoint.scale.groups import map_cogroups, get_shuffle_partitions
from reachpoint.scale.limits import BROADCAST_VALUES, TASK_VALUES
from reachpoint.scale.lineage import materialize
from reachpoint.scale.ranking import top_rows
from reachpoint.scale.sampling import hash_sample
from reachpoint.scale.skew import salt_hot_keys

_NEIGHBOUR_SCHEMA = "nearest_id bigint, distances array<double>"
# More samples per tile give more balanced tiles and a tighter search radius for outliers.
_SAMPLE_PER_TILE = 512
# Tile sizes vary, so aim for the task row limit or the partition size divided by this factor.
_TILES_PER_TASK = 4


def nearest_neighbours(points: DataFrame, targets: DataFrame, k: int = 1) -> DataFrame:
    """Add `nearest_id` and the `distances` to the `k` nearest targets, in ascending order.

    `nearest_id` is the `point_id` of the nearest target, with ties broken by the smaller id.
    `distances` is shorter if there are fewer than `k` targets. Empty `targets` raise an error.
    """
    require_integer(1, k=k)
    points, targets, dimension = validate_point_tables(points, targets)
    targets = targets.select(col("point_id").cast("bigint"), "features")
    collected_targets = collect_if_small(targets, dimension)
    if collected_targets is None:
        return search_in_tiles(points, targets, k, dimension)
    if collected_targets.num_rows == 0:
        raise ValueError("there are no targets to measure distances to")
    broadcast_index = BroadcastObject(
        points.sparkSession, _TargetIndex(collected_targets, k, dimension)
    )

    @arrow_udf(_NEIGHBOUR_SCHEMA)
    def search(features: pa.Array) -> pa.Array:
        return pa.record_batch(broadcast_index.value.search(features)).to_struct_array()

    neighbours = points.withColumn("_found", evaluate_once(search("features")))
    return neighbours.select(*points.columns, "_found.*")


def isolated_points(points: DataFrame, neighbour: int, n: int) -> DataFrame:
    """Return the top `n` outliers, ranked by distance to the `neighbour`-th nearest other point."""
    require_integer(1, neighbour=neighbour, n=n)
    points = validate_points(points)[0].select("point_id", "features")
    if points.isEmpty():
        isolation = points.select("point_id", lit(0.0).alias("isolation"))
    else:
        # Request one extra neighbour because each point matches itself at distance 0.
        neighbours = nearest_neighbours(points, points, neighbour + 1)
        isolation = neighbours.select(
            "point_id", get("distances", neighbour).alias("isolation")
        )
    ranked = top_rows(isolation, [desc("isolation"), "point_id"], n, "outlier_rank")
    return ranked.dropna().select("outlier_rank", "point_id", "isolation")


def search_in_tiles(
    points: DataFrame, targets: DataFrame, k: int, dimension: int
) -> DataFrame:
    """Compute `nearest_neighbours` for validated tables, keeping the targets distributed."""
    # At most k duplicates of a vector can be among any point's k nearest targets.
    repeated_ids = explode(
        array_repeat("point_id", least("weight", lit(k)).cast("int"))
    )
    targets = materialize(
        aggregate_by_location(targets).select(
            repeated_ids.alias("point_id"), "features"
        )
    )
    max_task_rows = TASK_VALUES.rows(points, dimension)
    tiles, sample = _plan_tiles(targets, k, dimension, max_task_rows)
    tiled_targets, sizes = _assign_targets_to_tiles(targets, tiles, dimension)

    # Temporary names prevent collisions between the input columns and those the search adds.
    temp_columns = [
        name if name == "features" else f"_{i}" for i, name in enumerate(points.columns)
    ]
    own_tile_results = _search_own_tile(
        points.toDF(*temp_columns),
        tiled_targets,
        tiles,
        sizes,
        k,
        dimension,
        max_task_rows,
    )
    resolved = own_tile_results.where("settled").select(
        *temp_columns, "nearest_id", "distances"
    )
    unresolved = own_tile_results.where("NOT settled").select(
        struct(*temp_columns).alias("point"), get("distances", k - 1).alias("reach")
    )
    queries = _explode_candidate_tiles(
        unresolved, tiles, NeighbourIndex(sample, k), dimension
    )
    queries, tiled_targets, keys = salt_hot_keys(
        queries, _flatten_features(tiled_targets, dimension), ["tile"], max_task_rows
    )

    def search(query_group: pa.Table, target_group: pa.Table) -> dict:
        passthrough = {
            name: query_group[name].combine_chunks() for name in ("serial", "point")
        }
        return passthrough | _TargetIndex(target_group, k, dimension).search(
            passthrough["point"].field("features")
        )

    schema = f"{queries.select('serial', 'point').schema.toDDL()}, {_NEIGHBOUR_SCHEMA}"
    sort_key = struct(col("distances")[0], "nearest_id")
    merged = (
        map_cogroups(
            queries, _axes_to_vectors(tiled_targets, dimension), keys, search, schema
        )
        .groupBy("serial")
        .agg(
            first("point").alias("point"),
            min_by("nearest_id", sort_key).alias("nearest_id"),
            F.slice(sort_array(flatten(collect_list("distances"))), 1, k).alias(
                "distances"
            ),
        )
    )
    neighbours = resolved.union(merged.select("point.*", "nearest_id", "distances"))
    return with_dimension(
        neighbours.toDF(*points.columns, "nearest_id", "distances"), dimension
    )


class _TargetIndex:
    """An in-memory nearest neighbour index over a table of targets."""

    def __init__(self, table: pa.Table, k: int, dimension: int):
        table = table.sort_by("point_id")
        self._ids = table["point_id"].to_numpy().astype(np.int64)
        self._index = NeighbourIndex(to_matrix(table["features"], dimension), k)
        self._dimension = dimension

    def search(self, features: pa.Array) -> dict:
        indices, distances = self._index.search(to_matrix(features, self._dimension))
        return {"nearest_id": self._ids[indices], "distances": to_vectors(distances)}


def _plan_tiles(
    targets: DataFrame, k: int, dimension: int, max_task_rows: int
) -> tuple[BoxTree, np.ndarray]:
    """Return the tile boundaries and the bounded sample of targets used to compute them."""
    n_targets = targets.count()
    n_tiles = _TILES_PER_TASK * max(
        get_shuffle_partitions(targets), math.ceil(n_targets / max_task_rows)
    )
    sample_size = max(
        k, min(n_tiles * _SAMPLE_PER_TILE, BROADCAST_VALUES.rows(targets, dimension))
    )
    sample = to_matrix(
        hash_sample(targets, sample_size, n_targets).toArrow()["features"], dimension
    )
    return BoxTree(sample, leaf_size=max(2, math.ceil(len(sample) / n_tiles))), sample


def _with_own_tile(points: DataFrame, tiles: BoxTree, dimension: int) -> DataFrame:
    """Add the `tile` that contains each point."""
    broadcast_tiles = BroadcastObject(points.sparkSession, tiles)

    @arrow_udf("bigint")
    def find_tile(features: pa.Array) -> pa.Array:
        return pa.array(broadcast_tiles.value.home(to_matrix(features, dimension)))

    return points.withColumn("tile", find_tile("features"))


def _assign_targets_to_tiles(
    targets: DataFrame, tiles: BoxTree, dimension: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the targets with a `tile` column, and the number of targets per tile.

    Also resizes the bounding boxes of `tiles` in place to fit their targets.
    """
    tiled_targets = materialize(_with_own_tile(targets, tiles, dimension))
    bounds = bounding_box(coordinates("features", dimension))
    tile_stats = (
        tiled_targets.groupBy("tile").agg(*bounds, count("*").alias("size")).toArrow()
    )
    low = tiles.low.copy()
    high = tiles.high.copy()
    sizes = np.zeros(len(tiles.low), int)
    low[tile_stats["tile"].to_numpy()] = to_matrix(tile_stats["low"], dimension)
    high[tile_stats["tile"].to_numpy()] = to_matrix(tile_stats["high"], dimension)
    sizes[tile_stats["tile"].to_numpy()] = tile_stats["size"].to_numpy()
    tiles.set_boxes(low, high)
    return tiled_targets, sizes


def _search_own_tile(
    points: DataFrame,
    tiled_targets: DataFrame,
    tiles: BoxTree,
    sizes: np.ndarray,
    k: int,
    dimension: int,
    max_task_rows: int,
) -> DataFrame:
    """Add each point's neighbours in its own tile, flagged `settled` if no other tile is as near.

    The neighbours are null if the tile has fewer than `k` targets or exceeds the task row limit.
    """
    broadcast_state = BroadcastObject(points.sparkSession, (tiles, sizes))
    input_columns = points.columns

    def search(query_group: pa.Table, target_group: pa.Table) -> dict:
        tiles, sizes = broadcast_state.value
        own_tile = query_group["tile"][0].as_py()
        passthrough = {
            name: query_group[name].combine_chunks() for name in input_columns
        }
        if target_group.num_rows < max(k, sizes[own_tile]):
            nulls = pa.nulls(len(query_group))
            is_resolved = np.zeros(len(query_group), bool)
            return passthrough | {
                "nearest_id": nulls,
                "distances": nulls,
                "settled": is_resolved,
            }
        neighbours = _TargetIndex(target_group, k, dimension).search(
            passthrough["features"]
        )
        search_radii = to_matrix(neighbours["distances"], k)[:, -1]
        is_resolved = np.ones(len(query_group), bool)
        for query_indices, tile_ids in tiles.within(
            to_matrix(passthrough["features"], dimension), search_radii
        ):
            is_resolved[query_indices[tile_ids != own_tile]] = False
        return passthrough | neighbours | {"settled": is_resolved}

    # `serial` lets identical rows in a hot tile get different salts. It is dropped after salting.
    tiled_points = _flatten_features(
        _with_own_tile(points, tiles, dimension), dimension
    )
    tiled_points = materialize(
        tiled_points.withColumn("serial", monotonically_increasing_id())
    )
    *sides, keys = salt_hot_keys(
        tiled_points,
        _flatten_features(tiled_targets, dimension),
        ["tile"],
        max_task_rows,
    )
    if "right_part" in keys:
        # Emit each point exactly once, even when salting splits the targets of its tile.
        sides = [side.where("right_part = 0") for side in sides]
    queries, targets = (
        _axes_to_vectors(side.drop("serial"), dimension) for side in sides
    )
    schema = f"{points.schema.toDDL()}, {_NEIGHBOUR_SCHEMA}, settled boolean"
    results = map_cogroups(
        queries, targets, keys, search, schema, left_outer=True
    ).drop(*keys)
    return _axes_to_vectors(
        materialize(_flatten_features(results, dimension)), dimension
    )


def _explode_candidate_tiles(
    points: DataFrame, tiles: BoxTree, sample_index: NeighbourIndex, dimension: int
) -> DataFrame:
    """Return one row per `point` and `tile` within its search radius.

    The radius is the smaller of `reach` and the distance to the k-th nearest sampled target.
    All rows for a point share a `serial`, which the checkpoint keeps stable.
    """
    broadcast_state = BroadcastObject(points.sparkSession, (tiles, sample_index))

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, sample_index = broadcast_state.value
        for batch in batches:
            queries = to_matrix(batch["point"].field("features"), dimension)
            search_radii = np.minimum(
                batch["reach"].fill_null(math.inf),
                sample_index.search(queries)[1][:, -1],
            )
            for query_indices, tile_ids in tiles.within(queries, search_radii):
                yield batch.take(query_indices).append_column(
                    "tile", pa.array(tile_ids)
                )

    numbered_points = points.select(
        monotonically_increasing_id().alias("serial"), "point", "reach"
    )
    schema = numbered_points.withColumn("tile", lit(0).cast("bigint")).schema
    return materialize(numbered_points.mapInArrow(route_to_tiles, schema).drop("reach"))


def _flatten_features(points: DataFrame, dimension: int) -> DataFrame:
    """Flatten the `features` array into scalar columns to reduce shuffle and checkpoint size."""
    return points.withColumns(location_keys("features", dimension)).drop("features")


def _axes_to_vectors(points: DataFrame, dimension: int) -> DataFrame:
    """Rebuild the `features` array from the columns produced by `_flatten_features`."""
    axes = location_keys("features", dimension)
    return points.withColumn("features", vector_from_keys(axes)).drop(*axes)
