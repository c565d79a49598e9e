"""Pairwise distances, radius joins, and coverage of points by a set of centers.

"Within a radius" always means a distance strictly less than the radius.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reachpoint.arguments import require_non_negative, require_non_empty
from reachpoint.functions.grid import Length, cell_join_key, explode_nearby_cells
from reachpoint.functions.vectors import coordinates, unchecked_distance
from reachpoint.operators.assignment import assign_nearest
from reachpoint.operators.points import (
    validate_point_tables,
    validate_points,
    validated_weight_column,
)
from reachpoint.scale.groups import (
    GROUP_COLUMN,
    pack_group,
    repartition_by_keys,
    unpack_group,
)
from reachpoint.scale.limits import JOIN_KEY_ROWS
from reachpoint.scale.skew import skew_join, lookup_join


def pairwise_distances(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `distance` of each unordered pair within a group, with `left_id` < `right_id`.

    The output is quadratic in the group size, so large groups are split into blocks across tasks.
    No other operator depends on this one. To find close pairs, use `radius_join`.
    """
    points, dimension = validate_points(points)
    keyed_points = points.select(pack_group(by), "point_id", "features")
    last_block_id = floor((count("*") - 1) / JOIN_KEY_ROWS.rows(keyed_points)).alias(
        "last"
    )
    large_groups = (
        keyed_points.groupBy(GROUP_COLUMN).agg(last_block_id).where("last > 0")
    )
    keyed_points = lookup_join(
        keyed_points, large_groups, [GROUP_COLUMN], "left"
    ).fillna({"last": 0})
    block_id = pmod(xxhash64("point_id"), col("last") + 1)
    left = keyed_points.withColumn("low", block_id).withColumn(
        "high", explode(sequence(block_id, "last"))
    )
    right = keyed_points.withColumn("high", block_id).withColumn(
        "low", explode(sequence(lit(0), block_id))
    )
    join_keys = [GROUP_COLUMN, "low", "high"]
    left = repartition_by_keys(rename_for_join_side(left, "left"), join_keys)
    right = repartition_by_keys(rename_for_join_side(right, "right"), join_keys)
    return (
        left.join(right.hint("merge"), join_keys)
        .where("low < high OR left_id < right_id")
        .select(
            *unpack_group(by),
            least("left_id", "right_id").alias("left_id"),
            greatest("left_id", "right_id").alias("right_id"),
            unchecked_distance("left_features", "right_features", dimension).alias(
                "distance"
            ),
        )
    )


def radius_join(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """Return `left_id, right_id, distance` for pairs within `radius`, via a grid cell equi-join."""
    require_non_negative(radius=radius)
    left, right, dimension = validate_point_tables(left, right)
    left, right = (side.select("point_id", "features") for side in (left, right))
    pairs = find_grid_candidate_pairs(left, right, dimension, float(radius) or 1.0)
    return pairs.where(col("distance") < radius).select(
        "left_id", "right_id", "distance"
    )


def find_grid_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    dimension: int,
    reach: Length,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return candidate pairs with matching `keys`, along with their `distance`.

    The result includes every pair within the search radius `reach`, plus some slightly beyond it.
    Cells are `2 * reach` wide, so each left point probes two cells per axis.
    """
    position = coordinates("features", dimension)
    left = explode_nearby_cells(left, "cell", position, position, reach, 2 * reach)
    right = right.withColumn("cell", cell_join_key(position, 2 * reach))
    pairs = skew_join(
        rename_for_join_side(left, "left"),
        rename_for_join_side(right, "right"),
        [*keys, "cell"],
    )
    distance = unchecked_distance("left_features", "right_features", dimension)
    return pairs.withColumn("distance", distance)


def uncovered_points(points: DataFrame, centers: DataFrame, radius: float) -> DataFrame:
    """Return the points that have no center within `radius`."""
    require_non_negative(radius=radius)
    assigned = assign_nearest(points, centers)
    return assigned.where(col("distance") >= radius).drop("center_rank", "distance")


def uncovered_weight(
    points: DataFrame, centers: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Compute `total_weight` and `uncovered_weight` (points with no center in range) per `radius`.

    A single nearest-center search serves all radii, without enumerating the centers covering a point.
    """
    require_non_empty(radii=radii)
    for radius in radii:
        require_non_negative(radius=radius)
    points = points.select("point_id", "features", validated_weight_column(points))
    if centers.isEmpty():
        assigned = points.withColumn("distance", lit(float("inf")))
    else:
        assigned = assign_nearest(points, centers)

    def sum_uncovered_weight(radius: float) -> Column:
        return coalesce(F.sum(when(col("distance") >= radius, col("weight"))), lit(0))

    per_radius = [
        struct(
            lit(radius).alias("radius"),
            sum_uncovered_weight(radius).alias("uncovered_weight"),
        )
        for radius in radii
    ]
    totals = assigned.agg(
        sum_uncovered_weight(0).alias("total_weight"), array(*per_radius).alias("radii")
    )
    return totals.select("total_weight", inline("radii"))


def rename_for_join_side(points: DataFrame, side: str) -> DataFrame:
    """Rename a point table's columns for the `left` or `right` side of a join."""
    return points.withColumnsRenamed(
        {"point_id": f"{side}_id", "features": f"{side}_features"}
    )
