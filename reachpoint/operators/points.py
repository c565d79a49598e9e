"""Point tables: `point_id bigint` (unique), `features array<double>` and optionally `weight`.

Where order matters, the smaller `point_id` comes first. A validated table stores its dimension in
the `features` column metadata. Operators validate any other table on read and fail on an invalid
vector; use `valid_points` to filter out invalid vectors instead.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    pmod,
    raise_error,
    size,
    when,
    xxhash64,
)

from reachpoint.arguments import require_integer
from reachpoint.functions.vectors import (
    is_valid_vector,
    location_keys,
    vector_validation_error,
    vector_from_keys,
)
from reachpoint.scale.lineage import materialize
from reachpoint.scale.skew import lookup_join


class InvalidPointError(ValueError):
    """Raised when strict validation finds a point that cannot be clustered."""


def with_dimension(points: DataFrame, dimension: int) -> DataFrame:
    """Record in the column metadata that every vector consists of `dimension` finite numbers."""
    return points.withMetadata("features", {"dimension": dimension})


def valid_points(points: DataFrame, dimension: int) -> DataFrame:
    """Keep the rows whose `features` are exactly `dimension` finite numbers."""
    require_integer(1, dimension=dimension)
    points = points.withColumn("features", col("features").cast("array<double>"))
    return with_dimension(
        points.where(is_valid_vector("features", dimension)), dimension
    )


def valid_weights(points: DataFrame) -> DataFrame:
    """Keep the rows with a non-null, non-negative weight."""
    return points.where(col("weight") >= 0)


def validate_points(
    points: DataFrame, dimension: int | None = None
) -> tuple[DataFrame, int]:
    """Return `points` with a lazy check that fails on invalid vectors, and their dimension.

    The dimension comes from the column metadata, falling back to the argument and then to the
    first non-empty vector.
    """
    metadata_dimension = points.schema["features"].metadata.get("dimension")
    if metadata_dimension is not None:
        if dimension not in (None, metadata_dimension):
            raise ValueError(
                f"expected {dimension} coordinates, got a table with {metadata_dimension}"
            )
        return points, metadata_dimension
    if dimension is None:
        dimension = _infer_dimension(points) or 1
    vector = col("features").cast("array<double>")
    error_message = format_string(
        f"expected {dimension} finite coordinates, got %s", vector.cast("string")
    )
    validated_vector = when(is_valid_vector(vector, dimension), vector).otherwise(
        raise_error(error_message)
    )
    return (
        with_dimension(points.withColumn("features", validated_vector), dimension),
        dimension,
    )


def validate_point_tables(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Validate two point tables and return them with the dimension they must share."""
    metadata_dimensions = (
        table.schema["features"].metadata.get("dimension") for table in (left, right)
    )
    expected_dimension = next(
        filter(None, metadata_dimensions), None
    ) or _infer_dimension(right)
    left, dimension = validate_points(left, expected_dimension)
    return left, validate_points(right, dimension)[0], dimension


def validated_weight_column(points: DataFrame) -> Column:
    """Return `weight` with a check that fails on null or negative values, or 1 if it is absent."""
    if "weight" not in points.columns:
        return lit(1).cast("bigint").alias("weight")
    weight = col("weight").cast("bigint")
    error = raise_error(format_string("weights must be at least 0, got %s", weight))
    return when(weight >= 0, weight).otherwise(error).alias("weight")


def aggregate_by_location(
    points: DataFrame, by: Sequence[str] = (), **aggregations: Column
) -> DataFrame:
    """Deduplicate vectors within each group, keeping the smallest `point_id` and total `weight`.

    `aggregations` adds further aggregates over the duplicates, or overrides those two.
    """
    points, dimension = validate_points(points)
    aggregations = {
        "point_id": F.min("point_id"),
        "weight": F.sum(validated_weight_column(points)),
    } | aggregations
    keys = location_keys("features", dimension)
    aggregated = (
        points.withColumns(keys)
        .groupBy(*by, *keys)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(*by, vector_from_keys(keys).alias("features"), *aggregations)
    )
    return with_dimension(aggregated, dimension)


def join_on_location(
    points: DataFrame, per_location: DataFrame, dimension: int
) -> DataFrame:
    """Join `points` on `features` to `per_location`, which must have one row per vector."""
    keys = location_keys("features", dimension)
    lookup = materialize(per_location.withColumns(keys).drop("features"))
    row_width = dimension + len(per_location.columns)
    return lookup_join(
        points.withColumns(keys), lookup, keys, values_per_row=row_width
    ).drop(*keys)


def as_centers(points: DataFrame) -> DataFrame:
    """Convert points to the centers schema, using `point_id` as `center_rank`."""
    return points.select(col("point_id").alias("center_rank"), "features")


def assign_shards(
    points: DataFrame, num_shards: int, scatter: bool = False
) -> DataFrame:
    """Add a deterministic, zero-based `shard`: `point_id` modulo `num_shards`.

    This distributes consecutive ids evenly. For patterned ids, set `scatter` to hash them first.
    """
    require_integer(1, num_shards=num_shards)
    key = xxhash64("point_id") if scatter else col("point_id")
    return points.withColumn("shard", pmod(key, num_shards).cast("int"))


def build_validation_report(
    tables: Mapping[str, tuple[DataFrame, int]], strict: bool = False
) -> DataFrame:
    """Count the rows of each point table by status: their first validation error, or `ok`.

    `tables` maps a name to a table and its expected dimension. With `strict`, any invalid row
    raises `InvalidPointError`, naming the table and an offending point.
    """
    statuses = [
        points.select(
            lit(name).alias("source_table"),
            _validation_status(points, dimension),
            "point_id",
        )
        for name, (points, dimension) in tables.items()
    ]
    report = (
        reduce(DataFrame.union, statuses)
        .groupBy("source_table", "status")
        .agg(count("*").alias("n_rows"), F.min("point_id").alias("first_point_id"))
    )
    if strict:
        report = materialize(report)
        failure = (
            report.where("status != 'ok'")
            .orderBy("source_table", "first_point_id")
            .first()
        )
        if failure is not None:
            raise InvalidPointError(
                f"{failure.source_table}: point {failure.first_point_id}: {failure.status}"
            )
    return report


def _validation_status(points: DataFrame, dimension: int) -> Column:
    is_valid_weight = col("weight") >= 0 if "weight" in points.columns else lit(True)
    weight_status = when(is_valid_weight, "ok").otherwise("bad_weight")
    return coalesce(
        vector_validation_error("features", dimension), weight_status
    ).alias("status")


def _infer_dimension(points: DataFrame) -> int | None:
    first_row = points.select(size("features").alias("size")).where("size > 0").first()
    return None if first_row is None else first_row.size
