"""Compare alternative layouts of centers on the same points.

A layouts DataFrame has `center_rank`, `features` and a layout identifier column, passed as `by`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from reachpoint.arguments import require_integer
from reachpoint.operators.assignment import assign_nearest, assign_to_layouts
from reachpoint.operators.neighbours import nearest_neighbours
from reachpoint.operators.scoring import (
    center_weights,
    compute_objectives,
    rank_farthest,
)
from reachpoint.scale.bounded import create_local_dataframe
from reachpoint.scale.groups import combine_summaries
from reachpoint.scale.lineage import materialize
from reachpoint.scale.selection import DescendingValues

# The rank error of an approximate quantile is at most the number of points divided by this value.
QUANTILE_ACCURACY = 20_000


def layout_weights(points: DataFrame, layouts: DataFrame, by: str) -> DataFrame:
    """Count the points nearest to each center in every layout as its `weight` (0 if none)."""
    center_keys = [by, "center_rank"]
    counts = (
        assign_to_layouts(points, layouts, by)
        .groupBy(*center_keys)
        .agg(count("*").alias("weight"))
    )
    return (
        layouts.select(*center_keys)
        .join(counts, center_keys, "left")
        .fillna({"weight": 0})
    )


def layout_objectives(
    points: DataFrame, layouts: DataFrame, z: int, by: str
) -> DataFrame:
    """Compute each layout's `n_centers`, `objective` with `z` outliers and `max_distance`."""
    center_counts = layouts.groupBy(by).agg(count("*").cast("int").alias("n_centers"))
    scores = compute_objectives(
        assign_to_layouts(points, layouts, by, farthest=z + 1), z, [by]
    )
    return combine_summaries([by], center_counts, scores).fillna({"objective": 0.0})


def approx_objective_quantiles(
    points: DataFrame, layouts: DataFrame, per_mille: Sequence[int], by: str
) -> DataFrame:
    """Return an `estimate` of each layout's objective with `per_mille` outliers per 1,000 points."""
    if not per_mille or not all(0 <= rate < 1000 for rate in per_mille):
        raise ValueError(
            f"per_mille must hold numbers from 0 to 999, got {per_mille!r}"
        )
    distances = DescendingValues(
        assign_to_layouts(points, layouts, by), "distance", by=by
    )
    target_ranks = {
        (layout, rate, n_points): (layout, n_points * rate // 1000 + 1)
        for layout, n_points in distances.sizes().items()
        for rate in per_mille
    }
    quantiles = distances.near(target_ranks.values(), error=1 / QUANTILE_ACCURACY)
    layout_ddl = layouts.select(by).schema.toDDL()
    schema = f"{layout_ddl}, per_mille int, n_points bigint, estimate double"
    estimates = [(*row, quantiles[rank_key]) for row, rank_key in target_ranks.items()]
    return create_local_dataframe(points.sparkSession, estimates, schema)


def layout_reassignment(
    points: DataFrame, current: DataFrame, proposed: DataFrame
) -> DataFrame:
    """Count points per (current, proposed) center pair, and how many end up closer or farther."""
    current_assignments = assign_nearest(points, current).withColumnsRenamed(
        {"center_rank": "current_rank", "distance": "current_distance"}
    )
    return (
        assign_nearest(current_assignments, proposed)
        .groupBy("current_rank", col("center_rank").alias("proposed_rank"))
        .agg(
            count("*").alias("n_points"),
            count_if(col("distance") < col("current_distance")).alias("n_closer"),
            count_if(col("distance") > col("current_distance")).alias("n_farther"),
        )
    )


def center_removal_impact(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Compute each center's `n_points`, the `objective`, and the `objective_without` that center.

    Removing a center only reassigns its own points, each to its second-nearest center. A single
    2-nearest-neighbour search therefore suffices, keeping the z+1 largest nearest and
    second-nearest distances per center.
    """
    require_integer(0, z=z)
    targets = centers.select(col("center_rank").alias("point_id"), "features")
    neighbours = nearest_neighbours(points.select("point_id", "features"), targets, 2)
    nearest_center = col("nearest_id").cast(centers.schema["center_rank"].dataType)
    exploded_distances = posexplode("distances").alias("choice", "distance")
    distances_df = neighbours.select(
        nearest_center.alias("center_rank"), "point_id", exploded_distances
    )
    top_distances = materialize(
        rank_farthest(distances_df, z + 1, ["center_rank", "choice"])
    )
    fallback_distances = (
        top_distances.where("choice = 1")
        .groupBy("center_rank")
        .agg(collect_list("distance"))
    )
    # Each center contributes at most z+1 of these, so z+1 remain whichever center is removed.
    current_distances = rank_farthest(
        top_distances.where("choice = 0"), 2 * (z + 1)
    ).agg(collect_list(struct("center_rank", "distance")))
    center_stats = (
        center_weights(points, centers)
        .join(fallback_distances.toDF("center_rank", "moved"), "center_rank", "left")
        .withColumn("staying", current_distances.scalar())
    )
    unaffected_points = F.filter(
        "staying", lambda entry: entry["center_rank"] != col("center_rank")
    )
    distances_after_removal = concat(
        unaffected_points["distance"], coalesce("moved", array())
    )
    has_other_centers = centers.agg(count("*") > 1).scalar()
    return center_stats.select(
        "center_rank",
        col("weight").alias("n_points"),
        _objective_from_distances(col("staying.distance"), z).alias("objective"),
        when(
            has_other_centers, _objective_from_distances(distances_after_removal, z)
        ).alias("objective_without"),
    )


def _objective_from_distances(distances: Column, z: int) -> Column:
    return coalesce(get(sort_array(distances, asc=False), z), lit(0.0))
