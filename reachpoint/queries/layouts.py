"""Queries that evaluate manually defined center layouts against the pickups."""

from pyspark.sql import DataFrame, SparkSession

from reachpoint.operators import assignment, layouts, proximity, scoring
from reachpoint.operators.popularity import row_count
from reachpoint.queries import inputs
from reachpoint.queries.inputs import Z, read_layout, pickups, xy_columns


def assign_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each pickup to its nearest center in the `dense` layout."""
    assigned_df = assignment.assign_nearest(
        pickups(spark, folder), read_layout(spark, folder, "dense")
    )
    return assigned_df.select("point_id", "center_rank", "distance")


def uncovered_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickups with no current center within 0.25 degrees."""
    uncovered_df = proximity.uncovered_points(
        pickups(spark, folder), read_layout(spark, folder), radius=0.25
    )
    return uncovered_df.select("point_id", *xy_columns())


def farthest_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current layout's outliers: the `Z` pickups farthest from their nearest center."""
    outliers_df = scoring.farthest_points(
        pickups(spark, folder), read_layout(spark, folder), Z
    )
    return outliers_df.select("outlier_rank", "point_id", "center_rank", "distance")


def center_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pickups nearest to each center in every layout."""
    layouts_df = inputs.read_layouts(spark, folder)
    return layouts.layout_weights(pickups(spark, folder), layouts_df, by="layout_name")


def kcenter_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each layout's maximum pickup-to-nearest-center distance, excluding outliers."""
    points_df = pickups(spark, folder)
    objectives_df = layouts.layout_objectives(
        points_df, inputs.read_layouts(spark, folder), Z, by="layout_name"
    )
    n_points = row_count(points_df).scalar().alias("n_points")
    return objectives_df.select("layout_name", "n_centers", n_points, "objective")


def approx_objective_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each layout's objective with 0.1%, 1%, 10% and 50% of pickups as outliers."""
    return layouts.approx_objective_quantiles(
        pickups(spark, folder),
        inputs.read_layouts(spark, folder),
        [1, 10, 100, 500],
        by="layout_name",
    )


def outlier_budget_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current layout's objective for increasing outlier budgets."""
    return scoring.outlier_budget_curve(
        pickups(spark, folder), read_layout(spark, folder)
    )


def layout_reassignment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how pickups are reassigned from the current layout to the proposed one."""
    current_df, proposed_df = (
        read_layout(spark, folder, name) for name in ("current", "proposed")
    )
    return layouts.layout_reassignment(pickups(spark, folder), current_df, proposed_df)


def center_removal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current layout's objective with each center removed in turn."""
    return layouts.center_removal_impact(
        pickups(spark, folder), read_layout(spark, folder), Z
    )
