"""Queries that ingest, validate and shard raw input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from reachpoint.functions import parsing
from reachpoint.operators.points import build_validation_report
from reachpoint.plans import ingest
from reachpoint.queries.inputs import DIMENSIONS, SHARDS, xy_columns
from reachpoint.scale.lineage import new_result_path
from reachpoint.sources.tables import read_table
from reachpoint.sources.text import parse_point_lines, parse_transaction_lines


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid lines of the raw transaction files to a typed table and return it."""
    lines_df = read_table(spark, folder, "invoice_text")
    return ingest.load_transactions(lines_df, new_result_path(spark, "transactions"))


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid lines of the raw point files, assigning IDs in file and line order."""
    lines_df = read_table(spark, folder, "pickup_text")
    points_df = ingest.load_points(
        lines_df, new_result_path(spark, "points"), dimension=2
    )
    return points_df.select("point_id", "file_name", "line_no", *xy_columns())


def parse_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per coordinate for raw point lines that parse as vectors of any dimension."""
    lines_df = read_table(spark, folder, "pickup_text")
    coordinate = posexplode(parsing.parse_vector("line")).alias("axis", "value")
    return lines_df.select("file_name", "line_no", coordinate)


def rejected_input_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw lines that would fail a strict job, with their location and the reason."""
    parsed_by_table = {
        "invoice_text": parse_transaction_lines(
            read_table(spark, folder, "invoice_text")
        ),
        "pickup_text": parse_point_lines(
            read_table(spark, folder, "pickup_text"), dimension=2
        ),
    }
    return ingest.quarantine_lines(
        parsed_by_table, new_result_path(spark, "quarantine")
    )


def point_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of each point table by validation status."""
    return build_validation_report(
        {
            name: (read_table(spark, folder, name), dimension)
            for name, dimension in DIMENSIONS.items()
        }
    )


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pickups to shards and return each pickup's shard assignment."""
    points_df = read_table(spark, folder, "pickup_points")
    sharded_df = ingest.write_shards(
        points_df, SHARDS, new_result_path(spark, "shards")
    )
    return sharded_df.select("point_id", "shard")
