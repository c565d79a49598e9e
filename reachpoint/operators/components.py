"""Connected components of the fixed-radius neighbour graph (single-linkage clustering).

All points in a grid cell whose diagonal is below the radius are connected, so cells serve as graph
nodes and each has few edges regardless of density. Bounding boxes usually determine whether two
cells are connected. Otherwise, a single pair of points within the radius confirms the edge.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, struct, xxhash64

from reachpoint.arguments import require_positive
from reachpoint.functions.grid import (
    bounding_box,
    min_box_distance,
    max_box_distance,
    cell_join_key,
    snap_to_grid,
    explode_nearby_cells,
)
from reachpoint.functions.vectors import coordinates, unchecked_distance
from reachpoint.operators.points import validate_points, aggregate_by_location
from reachpoint.scale.graph import connected_component_labels
from reachpoint.scale.lineage import materialize
from reachpoint.scale.ranking import top_rows
from reachpoint.scale.skew import skew_join, lookup_join

# Edges are first merged within square areas this many radii wide.
_AREA_RADII = 32
# Check edges on a sample of this many points per cell before falling back to all points.
_SAMPLE_POINTS = 128
_EDGE_COLUMNS = ["a", "b", "area"]


def radius_components(points: DataFrame, radius: float) -> DataFrame:
    """Return each point's `component_id` (the smallest id in its component) and `component_size`.

    Two points are connected if their distance is strictly less than `radius`.
    """
    require_positive(radius=radius)
    points, dimension = validate_points(points)
    position = coordinates("features", dimension)
    cell_columns = snap_to_grid(position, 0.99 * radius / math.sqrt(dimension))
    points = points.select("point_id", "features").withColumns(cell_columns)
    node = F.min("point_id").cast("bigint").alias("node")
    size = count("*").alias("size")
    cells = materialize(
        points.groupBy(*cell_columns).agg(node, size, *bounding_box(position))
    )
    points = materialize(
        lookup_join(points, cells.select(*cell_columns, "node"), cell_columns).drop(
            *cell_columns
        )
    )

    candidate_edges = materialize(_candidate_cell_pairs(cells, radius, dimension))
    verified_edges = _verify_edges(
        candidate_edges.where("NOT certain"), points, radius, dimension
    )
    labels = connected_component_labels(
        candidate_edges.where("certain").select(*_EDGE_COLUMNS).union(verified_edges),
        "area",
    )

    label = coalesce("label", "node").alias("label")
    labelled_cells = materialize(
        cells.join(labels, "node", "left").select("node", "size", label)
    )
    components = labelled_cells.groupBy("label").agg(
        F.min("node").alias("component_id"), F.sum("size").alias("component_size")
    )
    cell_components = lookup_join(
        labelled_cells.drop("size"), materialize(components), ["label"]
    ).drop("label")
    return lookup_join(
        points.drop("features"), materialize(cell_components), ["node"]
    ).drop("node")


def _candidate_cell_pairs(cells: DataFrame, radius: float, dimension: int) -> DataFrame:
    """Return candidate edges (`a`, `b`) with bounding boxes; `certain` marks guaranteed edges."""
    box = struct("low", "high", "size")
    left, right = (
        cells.select(col("node").alias(side), box.alias(f"{side}_box")) for side in "ab"
    )
    a = _box_corners("a", dimension)
    b = _box_corners("b", dimension)
    # A cell is keyed by its low corner, which may be up to one cell width beyond the radius.
    search_radius = radius * (1 + 1 / math.sqrt(dimension))
    probes = explode_nearby_cells(left, "key", *a, search_radius, 2 * search_radius)
    return (
        skew_join(
            probes,
            right.withColumn("key", cell_join_key(b[0], 2 * search_radius)),
            ["key"],
        )
        .where((col("a") < col("b")) & (min_box_distance(*a, *b) < radius))
        .withColumn("area", cell_join_key(a[0], _AREA_RADII * radius))
        .withColumn("certain", max_box_distance(*a, *b) < radius)
        .drop("key")
    )


def _verify_edges(
    candidate_edges: DataFrame, points: DataFrame, radius: float, dimension: int
) -> DataFrame:
    """Return the candidate edges whose cells contain a pair of points within the radius."""

    def get_boundary_points(
        cell_points: DataFrame, edges: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        """For each edge, return one cell's points within the radius of the other cell's box."""
        cell_points = cell_points.select("node", "features").toDF(
            side, f"{side}_features"
        )
        position = coordinates(f"{side}_features", dimension)
        return (
            lookup_join(cell_points, edges, [side], values_per_row=4 * dimension)
            .where(
                min_box_distance(
                    position, position, *_box_corners(other_side, dimension)
                )
                < radius
            )
            .select(*_EDGE_COLUMNS, f"{side}_features")
        )

    def confirm_edges(cell_points: DataFrame) -> DataFrame:
        b_points = cell_points.select("node", col("features").alias("b_features"))
        join_condition = (col("b") == col("node")) & is_within_radius
        matches = get_boundary_points(cell_points, candidate_edges, "a", "b").join(
            b_points, join_condition, "left_semi"
        )
        return matches.select(*_EDGE_COLUMNS).distinct()

    is_within_radius = (
        unchecked_distance("a_features", "b_features", dimension) < radius
    )
    dense_cell_edges = candidate_edges.where(
        greatest("a_box.size", "b_box.size") > _SAMPLE_POINTS
    )
    if dense_cell_edges.count() == 0:
        return confirm_edges(points)
    locations = materialize(aggregate_by_location(points, ["node"]))
    sample = top_rows(
        locations, [xxhash64("point_id")], _SAMPLE_POINTS, "place", by=["node"]
    )
    confirmed = materialize(confirm_edges(materialize(sample)))
    unresolved = materialize(
        dense_cell_edges.join(confirmed, _EDGE_COLUMNS, "left_anti")
    )
    sides = get_boundary_points(locations, unresolved, "a", "b"), get_boundary_points(
        locations, unresolved, "b", "a"
    )
    return confirmed.union(
        skew_join(*sides, _EDGE_COLUMNS)
        .where(is_within_radius)
        .select(*_EDGE_COLUMNS)
        .distinct()
    )


def _box_corners(side: str, dimension: int) -> list[list[Column]]:
    return [
        coordinates(f"{side}_box.{corner}", dimension) for corner in ("low", "high")
    ]
