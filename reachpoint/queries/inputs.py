"""Input table readers and default parameters shared by the queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from reachpoint.operators.points import valid_points
from reachpoint.sources.tables import read_table, stream_table

# The vector dimension of each point table.
DIMENSIONS = {
    "pickup_points": 2,
    "demand_points": 2,
    "site_points": 2,
    "grouped_points": 3,
    "signal_points": 12,
}
# The default center budget, outlier budget and shard count.
K, Z, SHARDS = 10, 100, 16


def read_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_rows")


def points(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a point table, keeping only rows with valid feature vectors."""
    return valid_points(read_table(spark, folder, table_name), DIMENSIONS[table_name])


def pickups(spark: SparkSession, folder: str) -> DataFrame:
    return points(spark, folder, "pickup_points")


def read_point_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid grouped points that have a non-null `set_id`."""
    return points(spark, folder, "grouped_points").where(isnotnull("set_id"))


def stream_pickups(spark: SparkSession, folder: str) -> DataFrame:
    return valid_points(
        stream_table(spark, folder, "pickup_points"), DIMENSIONS["pickup_points"]
    )


def read_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid centers of all manually defined pickup layouts."""
    return valid_points(
        read_table(spark, folder, "center_layouts"), DIMENSIONS["pickup_points"]
    )


def read_layout(
    spark: SparkSession, folder: str, layout_name: str = "current"
) -> DataFrame:
    return read_layouts(spark, folder).where(col("layout_name") == layout_name)


def xy_columns() -> list[Column]:
    """Return the components of a 2D `features` vector as `x` and `y` columns."""
    return [col("features")[0].alias("x"), col("features")[1].alias("y")]
