"""Queries that stream a table, process all available data and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from reachpoint.queries.inputs import K, Z, read_layout, stream_pickups, xy_columns
from reachpoint.scale.lineage import new_result_path
from reachpoint.sources.tables import stream_table
from reachpoint.streaming.clustering import StreamCoreset, StreamKCenter
from reachpoint.streaming.monitoring import CenterLoad, OutlierAlerts, WeeklyObjective
from reachpoint.streaming.transactions import (
    CountryTopProducts,
    DailyPopularity,
    LivePopularity,
    TransactionIngest,
)


def stream_ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted lines, rejected lines and purchases per transaction file."""
    job = TransactionIngest(spark, new_result_path(spark, "ingest"))
    return job.catch_up(stream_table(spark, folder, "invoice_text"))


def stream_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's all-time popularity and latest purchase timestamp."""
    job = LivePopularity(spark, new_result_path(spark, "live-popularity"))
    return job.catch_up(stream_table(spark, folder, "invoice_rows"))


def stream_daily_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily popularity from purchases that arrived at most seven days late."""
    job = DailyPopularity(
        spark, new_result_path(spark, "daily-popularity"), max_delay=7
    )
    return job.catch_up(stream_table(spark, folder, "invoice_rows"))


def stream_country_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 products for each country."""
    job = CountryTopProducts(spark, new_result_path(spark, "leaders"), h=5)
    return job.catch_up(stream_table(spark, folder, "invoice_rows"))


def stream_center_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly pickup count and maximum distance for each current center."""
    job = CenterLoad(
        spark, new_result_path(spark, "center-load"), read_layout(spark, folder)
    )
    return job.catch_up(stream_pickups(spark, folder))


def stream_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw pickups with no current center within 0.5 degrees."""
    job = OutlierAlerts(
        spark, new_result_path(spark, "alerts"), read_layout(spark, folder), radius=0.5
    )
    return job.catch_up(stream_table(spark, folder, "pickup_text"))


def stream_kcenter_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current layout's weekly objective, excluding 10 outliers."""
    job = WeeklyObjective(
        spark, new_result_path(spark, "objective"), read_layout(spark, folder), z=10
    )
    return job.catch_up(stream_pickups(spark, folder))


def stream_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stream as a coreset of at most 500 weighted pickups."""
    job = StreamCoreset(spark, new_result_path(spark, "summary"), size=500)
    return job.catch_up(stream_pickups(spark, folder)).select(
        "point_id", *xy_columns(), "weight"
    )


def stream_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 10 centers for the pickup stream without retaining the full input."""
    job = StreamKCenter(spark, new_result_path(spark, "stream-centers"), K, Z)
    centers_df = job.catch_up(stream_pickups(spark, folder))
    return centers_df.select("center_rank", "point_id", *xy_columns(), "n_points")
