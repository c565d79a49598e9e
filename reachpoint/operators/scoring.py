"""Evaluate a set of centers against all points.

The objective is the (z+1)-th largest distance from a point to its nearest center. Tied distances
count separately, and the objective is 0 if there are at most z points.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, lit, when

from reachpoint.arguments import require_budgets, require_integer
from reachpoint.operators.assignment import assign_nearest, assign_within_groups
from reachpoint.operators.points import validated_weight_column
from reachpoint.operators.radius_search import SEARCH_STATISTICS
from reachpoint.scale.bounded import create_local_dataframe
from reachpoint.scale.groups import combine_summaries
from reachpoint.scale.limits import TOP_ROWS
from reachpoint.scale.ranking import top_rows
from reachpoint.scale.selection import DescendingValues


def farthest_points(points: DataFrame, centers: DataFrame, n: int) -> DataFrame:
    """Return the `n` points farthest from their nearest center, with a one-based `outlier_rank`."""
    require_integer(0, n=n)
    return rank_farthest(assign_nearest(points, centers), n)


def compute_objectives(
    assignments: DataFrame, z: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `objective` and `max_distance` per group from an existing `distance` column."""
    require_integer(0, z=z)
    if not by and z >= TOP_ROWS.rows(assignments):
        distances = DescendingValues(assignments, "distance")
        distance_by_rank = distances.at(
            rank for rank in (1, z + 1) if rank <= len(distances)
        )
        metrics = [(distance_by_rank.get(z + 1, 0.0), distance_by_rank.get(1))]
        return create_local_dataframe(
            assignments.sparkSession, metrics, "objective double, max_distance double"
        )
    inlier_distance = when(col("outlier_rank") > z, col("distance"))
    return (
        rank_farthest(assignments.select(*by, "point_id", "distance"), z + 1, by)
        .groupBy(*by)
        .agg(
            coalesce(F.max(inlier_distance), lit(0.0)).alias("objective"),
            F.max("distance").alias("max_distance"),
        )
    )


def kcenter_objective(points: DataFrame, centers: DataFrame, z: int) -> float:
    """Compute the objective of `centers` without a full sort, even if `z` scales with the data."""
    return compute_objectives(assign_nearest(points, centers), z).first().objective


def compute_weighted_objective(points: DataFrame, centers: DataFrame, z: int) -> float:
    """Compute the objective counting each point `weight` times; `z` is the total outlier weight."""
    require_integer(0, z=z)
    assignments = assign_nearest(points, centers)
    distances = DescendingValues(
        assignments, "distance", validated_weight_column(points)
    )
    return distances.at([z + 1])[z + 1] if z < len(distances) else 0.0


def outlier_budget_curve(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute the exact `objective` for `z` = 0 and each power of ten below the point count."""
    distances = DescendingValues(assign_nearest(points, centers), "distance")
    budgets = [
        z for z in (0, *(10**power for power in range(19))) if z < len(distances)
    ]
    distance_by_rank = distances.at(z + 1 for z in budgets)
    curve = [(z, distance_by_rank[z + 1]) for z in budgets]
    return create_local_dataframe(
        points.sparkSession, curve, "z bigint, objective double"
    )


def center_weights(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Count the points assigned to each center as its `weight`; unused centers get 0."""
    counts = (
        assign_nearest(points, centers)
        .groupBy("center_rank")
        .agg(count("*").alias("weight"))
    )
    return (
        centers.select("center_rank")
        .join(counts, "center_rank", "left")
        .fillna({"weight": 0})
    )


def mark_outliers(assignments: DataFrame, z: int) -> DataFrame:
    """Add `is_outlier`, true for the `z` largest distances, breaking ties by ascending `point_id`.

    Only the cutoff row is collected. Each point is labeled by comparing with it, without a shuffle.
    """
    require_integer(0, z=z)
    cutoff = (
        _find_outlier_cutoff(assignments.select("point_id", "distance"), z)
        if z
        else None
    )
    if cutoff is None:
        return assignments.withColumn("is_outlier", lit(False))
    is_tied_outlier = (col("distance") == cutoff.distance) & (
        col("point_id") <= cutoff.point_id
    )
    return assignments.withColumn(
        "is_outlier", (col("distance") > cutoff.distance) | is_tied_outlier
    )


def label_points(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Add each point's `center_rank`, `distance` and `is_outlier`."""
    return mark_outliers(_assign_nearest_or_empty(points, centers), z)


def cluster_profiles(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Compute member and outlier counts and the maximum and mean member distance per cluster."""
    member_distance = when(~col("is_outlier"), col("distance"))
    profiles = (
        label_points(points, centers, z)
        .groupBy("center_rank")
        .agg(
            count(member_distance).alias("n_members"),
            count_if("is_outlier").alias("n_outliers"),
            F.max(member_distance).alias("max_distance"),
            avg(member_distance).alias("mean_distance"),
        )
    )
    center_profiles = centers.select("center_rank", "point_id").join(
        profiles, "center_rank", "left"
    )
    return center_profiles.fillna({"n_members": 0, "n_outliers": 0})


def summarize_solutions(solution: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per solution with `n_centers` and its radius search statistics."""
    statistics = (F.max(name).alias(name) for name in SEARCH_STATISTICS)
    return solution.groupBy(*by).agg(
        count("*").cast("int").alias("n_centers"), *statistics
    )


def clustering_report(
    points: DataFrame,
    solution: DataFrame,
    k: int,
    z: int,
    num_shards: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Report `n_points`, the parameters, the solution summary and the `objective` per group."""
    require_budgets(k, z)
    if by:
        assignments = assign_within_groups(points, solution, by)
    else:
        assignments = _assign_nearest_or_empty(points, solution)
    metrics = combine_summaries(
        by,
        points.groupBy(*by).agg(count("*").alias("n_points")),
        summarize_solutions(solution, by),
        compute_objectives(assignments, z, by),
    )
    params = {"k": k, "z": z, "num_shards": num_shards}
    param_columns = [
        lit(value).alias(name) for name, value in params.items() if value is not None
    ]
    return metrics.select(
        *by, "n_points", *param_columns, "n_centers", *SEARCH_STATISTICS, "objective"
    )


def rank_farthest(assignments: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the `n` farthest points per group with `outlier_rank`; ties go to the smaller `point_id`."""
    return top_rows(assignments, [desc("distance"), "point_id"], n, "outlier_rank", by)


def _find_outlier_cutoff(assignments: DataFrame, z: int) -> Row | None:
    """Return the last-ranked outlier, or None if there are no points.

    For a large `z`, histograms locate the cutoff distance and only points tied at it are ranked.
    """
    if z > TOP_ROWS.rows(assignments) and len(
        distances := DescendingValues(assignments, "distance")
    ):
        (cutoff_distance,) = distances.at([min(z, len(distances))]).values()
        z = (
            min(z, len(distances))
            - assignments.where(col("distance") > cutoff_distance).count()
        )
        assignments = assignments.where(col("distance") == cutoff_distance)
    return rank_farthest(assignments, z).orderBy(desc("outlier_rank")).first()


def _assign_nearest_or_empty(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Wrap `assign_nearest` to handle empty input, for which a solver returns no centers."""
    if points.isEmpty():
        return points.withColumns({"center_rank": lit(0), "distance": lit(0.0)})
    return assign_nearest(points, centers)
