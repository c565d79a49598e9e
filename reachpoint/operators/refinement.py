"""Improve on radius doubling by optimizing centers on small summaries and scoring on all points."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from reachpoint.arguments import require_budgets, require_integer, require_fraction
from reachpoint.kernels.arrays import to_matrix
from reachpoint.kernels.exchange import iter_improving_swaps, find_centers_by_bisection
from reachpoint.operators.assignment import assign_nearest
from reachpoint.operators.cover import CENTER_SCHEMA
from reachpoint.operators.layouts import layout_objectives
from reachpoint.operators.points import (
    validate_points,
    aggregate_by_location,
    with_dimension,
)
from reachpoint.operators.scoring import kcenter_objective, rank_farthest
from reachpoint.scale.groups import map_groups, map_small_table
from reachpoint.scale.lineage import materialize
from reachpoint.scale.sampling import hash_sample

# Independent local searches per pass; each visits the centers in its own order.
_MAX_DESCENT_STEPS = 8
# Farthest inliers added to the summary per pass, along with the outliers; they determine the objective.
_WITNESSES = 200


def solve_summary(summary: DataFrame, k: int, z: int) -> DataFrame:
    """Find 1 to `k` distinct, near-optimal centers for a sample or weighted summary.

    The summary is solved in a single task, so the caller must bound its size.
    """
    require_budgets(k, z)
    summary, dimension = validate_points(summary)
    locations = aggregate_by_location(summary)

    def solve(table: pa.Table) -> dict:
        table = table.sort_by("point_id")
        vectors = to_matrix(table["features"], dimension)
        weights = table["weight"].to_numpy()
        return _build_layout_columns(
            table, [find_centers_by_bisection(vectors, weights, k, z)]
        )

    centers = map_small_table(locations.where("weight > 0"), solve, CENTER_SCHEMA)
    return with_dimension(centers, dimension)


def sampled_kcenter_outliers(
    points: DataFrame, k: int, z: int, sample_size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Find centers from a deterministic sample when `z` is too large for a practical coreset.

    A sample only estimates which points are outliers, so the guarantee applies to twice the outlier
    budget. The sample is solved for 1.5 * z outliers, scaled by the sampling fraction, and
    `objective` is computed exactly over all points for 2 * z outliers.
    """
    require_budgets(k, z)
    require_integer(1, sample_size=sample_size)
    points = validate_points(points)[0].select("point_id", "features")
    n_points = points.count()
    outlier_budget = 3 * z * min(sample_size, n_points) // max(2 * n_points, 1)
    sample = hash_sample(points, sample_size, n_points, seed)
    centers = materialize(solve_summary(sample, k, outlier_budget))
    objective = kcenter_objective(points, centers, 2 * z) if n_points else 0.0
    return centers.withColumns(
        {"z": lit(z).cast("bigint"), "objective": lit(objective)}
    )


def center_local_search(
    points: DataFrame,
    centers: DataFrame,
    coreset: DataFrame,
    k: int,
    z: int,
    tolerance: float = 0.005,
) -> DataFrame:
    """Swap centers for other points, and add centers up to `k`, while the objective improves.

    Swaps are evaluated cheaply on the coreset and accepted only if a full scan confirms a lower
    objective. The points that determine the objective are added to the coreset to correct its
    estimate. The search stops after a pass whose relative improvement is at most `tolerance`.
    Returns the centers with `initial_objective` and `objective`.
    """
    require_budgets(k, z)
    require_fraction(tolerance=tolerance)
    points, dimension = validate_points(points.select("point_id", "features"))
    centers = materialize(centers.select("center_rank", "point_id", "features"))
    summary = coreset.select("point_id", "features", "weight")
    objective = initial_objective = (
        0.0 if centers.isEmpty() else kcenter_objective(points, centers, z)
    )
    while objective > 0:
        farthest_points = rank_farthest(assign_nearest(points, centers), z + _WITNESSES)
        summary = materialize(_add_missing_points(summary, farthest_points))
        trials = materialize(_propose_layouts(summary, centers, k, z, dimension))
        best = (
            layout_objectives(points, trials, z, "trial")
            .orderBy("objective", "trial")
            .first()
        )
        if best is None or best.objective >= objective:
            break
        centers = trials.where(col("trial") == best.trial).drop("trial")
        previous_objective = objective
        objective = best.objective
        if previous_objective - objective <= tolerance * previous_objective:
            break
    return centers.withColumns(
        {"initial_objective": lit(initial_objective), "objective": lit(objective)}
    )


def _propose_layouts(
    summary: DataFrame, centers: DataFrame, k: int, z: int, dimension: int
) -> DataFrame:
    replicated_points = (
        _add_missing_points(summary, centers)
        .join(centers.select("point_id", "center_rank"), "point_id", "left")
        .withColumn("descent", explode(lit(list(range(_MAX_DESCENT_STEPS)))))
    )
    search_fn = partial(_run_local_search, k=k, z=z, dimension=dimension)
    layouts = map_groups(
        replicated_points, ["descent"], search_fn, f"layout int, {CENTER_SCHEMA}"
    )
    trial_id = (col("layout") * _MAX_DESCENT_STEPS + col("descent")).alias("trial")
    return with_dimension(
        layouts.select(trial_id, "center_rank", "point_id", "features"), dimension
    )


def _run_local_search(table: pa.Table, k: int, z: int, dimension: int) -> dict | None:
    """Return the layouts after the first and last improving swaps, or None if there are none.

    The first layout is a fallback in case later swaps overfit the summary.
    """
    table = table.sort_by([("center_rank", "ascending"), ("point_id", "ascending")])
    center_indices = np.arange(table.num_rows - table["center_rank"].null_count)
    vectors = to_matrix(table["features"], dimension)
    weights = table["weight"].to_numpy()
    layouts = list(
        iter_improving_swaps(
            vectors, weights, center_indices, k, z, table["descent"][0].as_py()
        )
    )
    return _build_layout_columns(table, [layouts[0], layouts[-1]]) if layouts else None


def _build_layout_columns(table: pa.Table, layouts: list[np.ndarray]) -> dict:
    centers = table.take(np.concatenate(layouts))
    return {
        "layout": np.repeat(
            np.arange(len(layouts)), [len(indices) for indices in layouts]
        ),
        "center_rank": np.concatenate([np.arange(len(indices)) for indices in layouts]),
        "point_id": centers["point_id"].combine_chunks(),
        "features": centers["features"].combine_chunks(),
    }


def _add_missing_points(summary: DataFrame, points: DataFrame) -> DataFrame:
    """Add any `points` missing from the summary, each with weight 1."""
    key_columns = ["point_id", "features"]
    combined = summary.select(*key_columns, "weight").union(
        points.select(*key_columns, lit(1))
    )
    return combined.groupBy(*key_columns).agg(F.max("weight").alias("weight"))
