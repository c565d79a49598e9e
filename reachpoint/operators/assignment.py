"""Assign each point to its nearest center. Centers have `center_rank` and `features` columns.

Ties go to the smaller `center_rank`. The plan depends on the number of centers: small sets are
inlined as literals and run in generated code, larger ones are searched in Arrow batches, and tables
over the broadcast limit use the tiled search in `neighbours`. Only tiled search shuffles points.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
)

from reachpoint.functions.evaluation import evaluate_once
from reachpoint.functions.vectors import coordinates, distances_to
from reachpoint.kernels.arrays import to_lists, to_matrix
from reachpoint.kernels.nearest import NearestCenter, rowwise_distances
from reachpoint.operators.neighbours import search_in_tiles
from reachpoint.operators.points import validate_point_tables
from reachpoint.scale.bounded import BroadcastObject, collect_if_small
from reachpoint.scale.groups import GROUP_COLUMN, pack_group
from reachpoint.scale.lineage import materialize
from reachpoint.scale.skew import lookup_join

# Above this many center coordinates, generated code is slower than Arrow batches.
_MAX_INLINE_VALUES = 48
_ASSIGNMENT_COLUMNS = ("center_rank", "distance")


def assign_nearest(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add each point's nearest `center_rank` and its `distance`. Raise if `centers` is empty."""
    points, centers, dimension = validate_point_tables(
        points.drop(*_ASSIGNMENT_COLUMNS), centers
    )
    centers = centers.select("center_rank", "features")
    local_centers = collect_if_small(centers, dimension)
    if local_centers is None:
        matches = search_in_tiles(
            points, centers.toDF("point_id", "features"), 1, dimension
        )
        nearest = col("nearest_id").alias("center_rank"), col("distances")[0].alias(
            "distance"
        )
        assigned = matches.select(*points.columns, *nearest)
    elif local_centers.num_rows > 0:
        local_centers = local_centers.sort_by("center_rank")
        vectors = to_matrix(local_centers["features"], dimension)
        ranks = local_centers["center_rank"].to_numpy()
        assigned = assign_to_vectors(points, vectors, ranks)
    else:
        raise ValueError("there are no centers to assign the points to")
    return _with_rank_type(assigned, centers)


def assign_to_vectors(
    points: DataFrame, vectors: np.ndarray, ranks: np.ndarray | None = None
) -> DataFrame:
    """Like `assign_nearest`, for validated points and a matrix of centers sorted by `ranks`."""
    ranks = np.arange(len(vectors)) if ranks is None else ranks
    dimension = vectors.shape[1]
    if vectors.size > _MAX_INLINE_VALUES:
        nearest = _nearest_per_layout(
            points, [NearestCenter(vectors, ranks)], dimension
        )
        return points.select("*", inline(nearest)).drop("_layout")
    # Non-nullable coordinates avoid a null check per center and axis in the generated code.
    position = coordinates("features", dimension)
    axes = {f"_axis{axis}": coalesce(x, lit(0.0)) for axis, x in enumerate(position)}
    distances = evaluate_once(distances_to(list(axes), vectors))
    with_distances = points.withColumns(axes).withColumn("_distances", distances)
    return with_distances.select(
        *points.columns, *_nearest_center_columns(lit(ranks), col("_distances"))
    )


def assign_to_layouts(
    points: DataFrame, centers: DataFrame, by: str, farthest: int | None = None
) -> DataFrame:
    """Assign nearest centers under each of a few alternative layouts, keyed by the column `by`.

    Returns one row per point and layout. Layouts that together fit the broadcast limit share one
    scan of the points; otherwise each is searched separately. Set `farthest` when only that many
    of each layout's farthest points are needed, to filter out most other rows early.
    """
    points, centers, dimension = validate_point_tables(
        points.drop(*_ASSIGNMENT_COLUMNS), centers
    )
    centers = centers.select(by, "center_rank", "features").where(isnotnull(by))
    local_centers = collect_if_small(centers, dimension)
    if local_centers is None:
        return _assign_layout_by_layout(points, centers, by)
    local_centers = local_centers.sort_by(
        [(by, "ascending"), ("center_rank", "ascending")]
    )
    layout_sizes = local_centers.group_by(by).aggregate([([], "count_all")]).sort_by(by)
    end_offsets = layout_sizes["count_all"].to_numpy().cumsum()
    vectors = np.split(to_matrix(local_centers["features"], dimension), end_offsets)[
        :-1
    ]
    layouts = list(
        map(
            NearestCenter,
            vectors,
            np.split(local_centers["center_rank"].to_numpy(), end_offsets),
        )
    )
    assigned = points.select(
        "*", inline(_nearest_per_layout(points, layouts, dimension, farthest))
    )
    layout_key = lit(layout_sizes[by].to_pylist())[col("_layout")].cast(
        centers.schema[by].dataType
    )
    return _with_rank_type(
        assigned.select(*points.columns, layout_key.alias(by), *_ASSIGNMENT_COLUMNS),
        centers,
    )


def assign_within_groups(
    points: DataFrame, centers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Assign nearest centers within each group, for any number of groups with few centers each."""
    points = points.drop(*_ASSIGNMENT_COLUMNS)
    with_distances = distances_within_groups(points, centers, by)
    return with_distances.select(
        *points.columns, *_nearest_center_columns(col("center_ranks"), col("distances"))
    )


def distances_within_groups(
    points: DataFrame, centers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the ascending `center_ranks` of each point's group, and the `distances` to those centers.

    Each group's centers are packed into one row, so the join is many-to-one and skewed groups can
    be split. Points in groups without centers are dropped.
    """
    points, centers, dimension = validate_point_tables(points, centers)
    sorted_centers = sort_array(collect_list(struct("center_rank", "features")))
    packed_centers = materialize(
        centers.groupBy(pack_group(by)).agg(
            sorted_centers["center_rank"].alias("center_ranks"),
            flatten(sorted_centers["features"]).alias("_centers"),
        )
    )

    @arrow_udf("array<double>")
    def compute_distances(features: pa.Array, group_centers: pa.Array) -> pa.Array:
        return rowwise_distances(features, group_centers, dimension)

    max_width = packed_centers.agg(F.max(size("_centers"))).first()[0]
    joined = lookup_join(
        points.select("*", pack_group(by)),
        packed_centers,
        [GROUP_COLUMN],
        values_per_row=max_width,
    )
    distances = evaluate_once(compute_distances("features", "_centers")).alias(
        "distances"
    )
    return joined.select(*points.columns, "center_ranks", distances)


def _nearest_center_columns(ranks: Column, distances: Column) -> tuple[Column, Column]:
    distance = array_min(distances)
    rank = ranks[array_position(distances, distance) - 1]
    return rank.alias("center_rank"), distance.alias("distance")


def _with_rank_type(assigned: DataFrame, centers: DataFrame) -> DataFrame:
    rank_type = centers.schema["center_rank"].dataType
    return assigned.withColumn("center_rank", col("center_rank").cast(rank_type))


def _assign_layout_by_layout(
    points: DataFrame, centers: DataFrame, by: str
) -> DataFrame:
    layout_keys = collect_if_small(centers.select(by).distinct())
    if layout_keys is None:
        raise ValueError(
            f"too many values of {by} to score every point under each of them"
        )
    assignments = [
        assign_nearest(
            points.withColumn(by, lit(layout_key).cast(centers.schema[by].dataType)),
            centers.where(col(by) == layout_key),
        )
        for layout_key in layout_keys[by].to_pylist()
    ]
    return reduce(DataFrame.union, assignments)


def _nearest_per_layout(
    points: DataFrame,
    layouts: list[NearestCenter],
    dimension: int,
    farthest: int | None = None,
) -> Column:
    """Return an array column of the nearest `center_rank` and its `distance` per `_layout`."""
    broadcast_layouts = BroadcastObject(points.sparkSession, layouts)

    @arrow_udf("array<struct<_layout bigint, center_rank bigint, distance double>>")
    def find_nearest(features: pa.Array) -> pa.Array:
        queries = to_matrix(features, dimension)
        shape = len(queries), len(broadcast_layouts.value)
        ranks = np.empty(shape, np.int64)
        distances = np.empty(shape, order="F")
        for layout_idx, layout in enumerate(broadcast_layouts.value):
            ranks[:, layout_idx], distances[:, layout_idx] = layout.search(queries)
        mask = np.ones(shape, bool)
        if farthest is not None and farthest < len(queries):
            mask = distances >= np.partition(distances, -farthest, axis=0)[-farthest]
        entries = pa.record_batch(
            {
                "_layout": mask.nonzero()[1],
                "center_rank": ranks[mask],
                "distance": distances[mask],
            }
        )
        return to_lists(entries.to_struct_array(), mask.sum(axis=1))

    return find_nearest("features")
