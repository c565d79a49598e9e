"""Distance, radius and nearest-neighbour queries on points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by

from reachpoint.functions import vectors
from reachpoint.operators import (
    balls,
    components,
    density,
    neighbours,
    nets,
    proximity,
    similarity,
)
from reachpoint.operators.assignment import assign_nearest
from reachpoint.operators.points import as_centers, valid_weights
from reachpoint.queries.inputs import (
    DIMENSIONS,
    pickups,
    read_point_sets,
    points,
    xy_columns,
)


def euclidean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Euclidean distance from each instrument reading to the first one."""
    readings_df = points(spark, folder, "signal_points")
    first_features = readings_df.agg(min_by("features", "point_id")).scalar()
    distance = vectors.euclidean("features", "first", DIMENSIONS["signal_points"])
    return readings_df.withColumn("first", first_features).select(
        "point_id", distance.alias("distance")
    )


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise distances within each point set."""
    return proximity.pairwise_distances(read_point_sets(spark, folder), by=["set_id"])


def radius_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ordered pairs of delivery addresses less than 25 metres apart."""
    demand_df = points(spark, folder, "demand_points")
    return proximity.radius_join(demand_df, demand_df, radius=25)


def approx_radius_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of 12-dimensional readings less than 0.5 apart; a few may be missed."""
    return similarity.approx_radius_join(
        points(spark, folder, "signal_points"), radius=0.5
    )


def ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Count the addresses less than 50 metres from each site and sum their demand."""
    ball_weights_df = balls.ball_weights(
        *_read_sites_and_demand(spark, folder), radius=50
    )
    return ball_weights_df.select(
        col("point_id").alias("site_id"), "n_points", "ball_weight"
    )


def heaviest_ball(spark: SparkSession, folder: str) -> DataFrame:
    """Return the site with the highest total demand less than a kilometre away."""
    top_site_df = balls.heaviest_ball(
        *_read_sites_and_demand(spark, folder), radius=1000
    )
    return top_site_df.select(
        col("point_id").alias("site_id"), *xy_columns(), "ball_weight"
    )


def approx_ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of pickups within 0.01 degrees of each pickup."""
    pickups_df = pickups(spark, folder).select("point_id", "features")
    return density.approx_ball_weights(pickups_df, radius=0.01, tolerance=0.1).drop(
        "features"
    )


def uncovered_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Check the demand no site covers at several radii against a budget of 1/3 of the total."""
    sites_df, demand_df = _read_sites_and_demand(spark, folder)
    uncovered_df = proximity.uncovered_weight(
        demand_df, as_centers(sites_df), radii=[25, 50, 100, 200, 400]
    )
    is_feasible = (col("uncovered_weight") <= col("z")).alias("feasible")
    return uncovered_df.withColumn("z", expr("total_weight div 3")).select(
        "radius", "total_weight", "z", "uncovered_weight", is_feasible
    )


def nearest_site(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each delivery address to its nearest site, with no distance limit."""
    sites_df = as_centers(points(spark, folder, "site_points"))
    assigned_df = assign_nearest(points(spark, folder, "demand_points"), sites_df)
    return assigned_df.select(
        "point_id", col("center_rank").alias("site_id"), "distance"
    )


def isolated_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 addresses farthest from their fifth nearest neighbour."""
    return neighbours.isolated_points(
        points(spark, folder, "demand_points"), neighbour=5, n=100
    )


def radius_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components formed by linking addresses less than 25 metres apart."""
    return components.radius_components(
        points(spark, folder, "demand_points"), radius=25
    )


def radius_net(spark: SparkSession, folder: str) -> DataFrame:
    """Select pickups at least 0.05 degrees apart that cover all others within that radius."""
    net_df = nets.radius_net(pickups(spark, folder), radius=0.05)
    return net_df.select("point_id", *xy_columns(), "weight")


def _read_sites_and_demand(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    demand_df = valid_weights(points(spark, folder, "demand_points"))
    return points(spark, folder, "site_points"), demand_df
