"""k-center with z outliers: select up to k input points to cover all but z within a small radius.

Every solver returns the columns of `weighted_kcenter_outliers`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft

from reachpoint.arguments import require_budgets
from reachpoint.operators.assignment import assign_within_groups
from reachpoint.operators.coreset import weighted_coreset
from reachpoint.operators.cover import PointSets
from reachpoint.operators.radius_search import (
    search_large_sets,
    search_small_sets,
    weighted_kcenter_outliers,
)
from reachpoint.operators.scoring import compute_objectives
from reachpoint.scale.groups import GROUP_COLUMN, pack_group
from reachpoint.scale.lineage import materialize

# A representative can be up to twice the optimal radius from the points it represents.
CORESET_ALPHA = 2


def kcenter_outliers(
    points: DataFrame, k: int, z: int, num_shards: int, by: Sequence[str] = ()
) -> DataFrame:
    """Solve k-center with outliers for large inputs (Ceccarello, Pietracaprina and Pucci, 2019).

    Each shard is reduced to k+z+1 weighted representatives, and the radius search runs on those.
    Processing the points takes linear time. Shards of about sqrt(n (k+z+1)) points balance the two
    phases. If the points have a `weight`, it is summed per representative and `z` is a total weight.
    """
    return solve_coreset(
        materialize(weighted_coreset(points, k, z, num_shards, by)), k, z, by
    )


def solve_coreset(
    coreset: DataFrame, k: int | Column, z: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run the radius search on a coreset, prioritized by `shard` and then `center_rank`."""
    priority = shiftleft(col("shard").cast("bigint"), 32) + col("center_rank")
    return weighted_kcenter_outliers(
        coreset, k, z, CORESET_ALPHA, by, priority, is_summary=True
    )


def kcenter_outliers_direct(
    points: DataFrame, k: int, z: int, by: Sequence[str] = ()
) -> DataFrame:
    """Run the radius search on all points with unit weights: a tighter bound at superlinear cost."""
    return weighted_kcenter_outliers(points.drop("weight"), k, z, by=by)


def scored_direct_solutions(
    points: DataFrame, k: int, z: int, by: Sequence[str]
) -> DataFrame:
    """Solve each group as in `kcenter_outliers_direct`, adding its `n_points` and `objective`.

    Small groups are solved and scored in one task. Only groups too large for a task are read again.
    """
    require_budgets(k, z)
    points = points.select(*by, "point_id", "features")
    point_sets = PointSets.of(points, by, k=lit(k), z=lit(z).cast("bigint"))

    def add_scores(centers: DataFrame) -> DataFrame:
        keyed_df = points.select(pack_group(by).alias("set"), "point_id", "features")
        assigned_df = assign_within_groups(
            keyed_df, centers.withColumnRenamed(GROUP_COLUMN, "set"), ["set"]
        )
        scores = compute_objectives(assigned_df, z, ["set"]).select(
            col("set").alias(GROUP_COLUMN), "objective"
        )
        group_sizes = point_sets.large.rows.groupBy(GROUP_COLUMN).agg(
            F.sum("weight").alias("total_weight")
        )
        return centers.join(group_sizes, GROUP_COLUMN).join(scores, GROUP_COLUMN)

    large_results = map(add_scores, search_large_sets(point_sets, alpha=0))
    solutions = point_sets.result(search_small_sets(point_sets, alpha=0), large_results)
    return solutions.withColumnRenamed("total_weight", "n_points")


def kcenter_outliers_by_group(
    points: DataFrame, by: Sequence[str], k: int, z: int, alpha: float = 0
) -> DataFrame:
    """Solve weighted k-center with outliers per group. Group sizes may be heavily skewed."""
    return weighted_kcenter_outliers(points, k, z, alpha, by)
