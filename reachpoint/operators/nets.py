"""Radius nets: cover every point with well-separated centers, given a radius instead of k.

Centers are selected in parallel within square tiles. When centers from adjacent tiles are too
close, the one with the larger id is dropped. The process repeats with shifted tiles for the few
points still uncovered. Tiles shrink as the dimension grows, so this suits low-dimensional data.
"""

import itertools
import math
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, min_by, struct

from reachpoint.arguments import require_positive
from reachpoint.functions.grid import snap_to_grid
from reachpoint.functions.vectors import coordinates
from reachpoint.kernels.arrays import to_matrix
from reachpoint.kernels.traversal import greedy_net
from reachpoint.operators.assignment import assign_nearest
from reachpoint.operators.points import as_centers, validate_points, with_dimension
from reachpoint.operators.proximity import radius_join, uncovered_points
from reachpoint.scale.groups import map_groups
from reachpoint.scale.lineage import materialize

_CELLS_PER_TILE = 2**18
# Shift by an irrational fraction of a tile so that no two iterations share a tile boundary.
_TILE_SHIFT = (math.sqrt(5) - 1) / 2


def radius_net(points: DataFrame, radius: float) -> DataFrame:
    """Select centers at least `radius` apart, with every point strictly within `radius` of one.

    Each center has `point_id`, `features` and `weight`, the number of points nearest to it.
    """
    require_positive(radius=radius)
    points, dimension = validate_points(points)
    points = uncovered = points.select("point_id", "features")
    if points.isEmpty():
        return points.withColumn("weight", lit(0).cast("bigint"))
    center_batches = []
    for iteration in itertools.count():
        deduplicated = _deduplicate_by_cell(uncovered, radius, dimension, iteration)
        candidates = materialize(_build_tile_nets(deduplicated, radius, dimension))
        conflicts = radius_join(candidates, candidates, radius).where(
            "left_id > right_id"
        )
        rejected_ids = conflicts.select(col("left_id").alias("point_id"))
        center_batches.append(
            materialize(candidates.join(rejected_ids, "point_id", "left_anti"))
        )
        uncovered = materialize(
            uncovered_points(uncovered, as_centers(center_batches[-1]), radius)
        )
        if uncovered.isEmpty():
            break
    net = materialize(reduce(DataFrame.unionByName, center_batches))
    weights = assign_nearest(points, as_centers(net)).groupBy("center_rank").count()
    return net.join(weights.toDF("point_id", "weight"), "point_id")


def _deduplicate_by_cell(
    points: DataFrame, radius: float, dimension: int, iteration: int
) -> DataFrame:
    """Keep the point with the smallest id per fine grid cell and assign it a fixed-size `tile`."""
    cells_per_axis = max(2, int(_CELLS_PER_TILE ** (1 / dimension)))
    position = coordinates("features", dimension)
    cell_keys = snap_to_grid(position, radius / math.sqrt(cells_per_axis))
    deduplicated = (
        points.withColumns(cell_keys)
        .groupBy(*cell_keys)
        .agg(
            F.min("point_id").alias("point_id"),
            array(*(min_by(x, "point_id") for x in position)).alias("features"),
        )
    )
    shift = iteration * _TILE_SHIFT * cells_per_axis
    tile_keys = snap_to_grid([col(axis) + shift for axis in cell_keys], cells_per_axis)
    return deduplicated.select(
        struct(*tile_keys.values()).alias("tile"), "point_id", "features"
    )


def _build_tile_nets(points: DataFrame, radius: float, dimension: int) -> DataFrame:
    select_centers = partial(_select_tile_centers, radius=radius, dimension=dimension)
    net = map_groups(
        points, ["tile"], select_centers, "point_id bigint, features array<double>"
    )
    return with_dimension(net.drop("tile"), dimension)


def _select_tile_centers(table: pa.Table, radius: float, dimension: int) -> dict:
    table = table.sort_by("point_id")
    centers = table.take(
        list(greedy_net(to_matrix(table["features"], dimension), radius))
    )
    return {name: centers[name].combine_chunks() for name in ("point_id", "features")}
