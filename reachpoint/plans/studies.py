"""Clustering analyses: monthly center drift and customer segmentation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, array, col, count, count_distinct

from reachpoint.functions.periods import period_start
from reachpoint.operators.assignment import assign_within_groups
from reachpoint.operators.kcenter import kcenter_outliers
from reachpoint.operators.points import with_dimension
from reachpoint.operators.popularity import filter_purchases
from reachpoint.operators.scoring import label_points
from reachpoint.scale.groups import combine_summaries
from reachpoint.scale.lineage import materialize


def monthly_center_drift(
    points: DataFrame, k: int, z: int, num_shards: int
) -> DataFrame:
    """Cluster each month of `logged_at` independently and measure month-over-month center drift.

    `drift` is a center's distance to the nearest center of the previous month, if it has points.
    """
    month_keys = ["month_start"]
    center_keys = ["month_start", "center_rank"]
    monthly_points = points.where(col("logged_at").isNotNull()).select(
        period_start("logged_at", "month").alias("month_start"), "point_id", "features"
    )
    centers = materialize(
        kcenter_outliers(monthly_points, k, z, num_shards, by=month_keys)
    )
    points_by_center = assign_within_groups(
        monthly_points, centers, month_keys
    ).groupBy(*center_keys)
    previous_centers = centers.withColumn("month_start", add_months("month_start", 1))
    current_centers = centers.withColumnRenamed("center_rank", "own_rank")
    drifts = assign_within_groups(current_centers, previous_centers, month_keys)
    return combine_summaries(
        center_keys,
        centers.select(*center_keys, "point_id"),
        points_by_center.agg(count("*").alias("n_points")),
        drifts.select(*month_keys, "own_rank", "distance").toDF(*center_keys, "drift"),
    )


def customer_segments(
    transactions: DataFrame, k: int, z: int, num_shards: int
) -> DataFrame:
    """Cluster customers by distinct product and invoice counts, flagging `z` as outliers."""
    customer_features = (
        filter_purchases(transactions)
        .groupBy(col("customer_id").alias("point_id"))
        .agg(
            count_distinct("product_id").alias("n_products"),
            count_distinct("transaction_id").alias("n_invoices"),
        )
        .withColumn("features", array("n_products", "n_invoices").cast("array<double>"))
    )
    customers = materialize(with_dimension(customer_features, 2))
    labelled_df = label_points(
        customers, kcenter_outliers(customers, k, z, num_shards), z
    )
    return labelled_df.withColumnRenamed("point_id", "customer_id").drop("features")
