"""Column expressions for `array<double>` vectors.

Squared differences are always summed in coordinate order, matching the NumPy kernels. Distances
are therefore bit-identical in both implementations, so strict comparisons and ties agree.
"""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    col,
    expr,
    format_string,
    get,
    lit,
    raise_error,
    size,
    sort_array,
    sqrt,
    when,
    zip_with,
)

ColumnOrName = Column | str

# Longer vectors use array operations because the JVM won't JIT-compile huge generated methods.
_MAX_UNROLLED_AXES = 16


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def coordinates(vector: ColumnOrName, dimension: int) -> list[Column]:
    """Extract the first `dimension` coordinates, padding with nulls if the vector is too short."""
    return [get(vector, axis) for axis in range(dimension)]


def norm(components: Iterable[Column]) -> Column:
    """Compute the Euclidean norm from a vector's component columns."""
    return sqrt(
        reduce(operator.add, (F.pow(component, 2.0) for component in components))
    )


def euclidean(a: ColumnOrName, b: ColumnOrName, dimension: int | None = None) -> Column:
    """Compute the Euclidean distance between two numeric vectors in double precision.

    Evaluation fails unless both contain only finite values and have the same length, which must
    equal `dimension` if given.
    """
    a, b = (as_column(vector).cast("array<double>") for vector in (a, b))
    length = size(a) if dimension is None else dimension
    error_message = format_string(
        f"expected two vectors of {dimension or 'equally many'} finite coordinates, got %s and %s",
        a.cast("string"),
        b.cast("string"),
    )
    both_valid = is_valid_vector(a, length) & is_valid_vector(b, length)
    distance = unchecked_distance(a, b, dimension)
    return when(both_valid, distance).otherwise(raise_error(error_message))


def unchecked_distance(
    a: ColumnOrName, b: ColumnOrName, dimension: int | None
) -> Column:
    """Compute `euclidean` on pre-validated input. Small dimensions are unrolled for codegen."""
    if dimension is not None and dimension <= _MAX_UNROLLED_AXES:
        return norm(
            map(operator.sub, coordinates(a, dimension), coordinates(b, dimension))
        )
    squared_diffs = zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def distances_to(axes: Sequence[str], targets: Iterable[Sequence[float]]) -> Column:
    """Return an array of distances from the coordinate columns `axes` to a few literal vectors."""

    def build_distance_sql(target: Sequence[float]) -> str:
        diffs = [
            f"(`{axis}` - {float(x)!r}D)" for axis, x in zip(axes, target, strict=True)
        ]
        return "sqrt({})".format(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return expr("array({})".format(", ".join(map(build_distance_sql, targets))))


def location_keys(vector: ColumnOrName, dimension: int) -> dict[str, Column]:
    """Return named key columns for a vector, splitting short vectors into faster scalar keys."""
    if dimension > _MAX_UNROLLED_AXES:
        return {"_location": as_column(vector)}
    return {
        f"_location{axis}": x for axis, x in enumerate(coordinates(vector, dimension))
    }


def vector_from_keys(keys: Iterable[str]) -> Column:
    """Reconstruct a vector from its `location_keys` columns."""
    return col("_location") if "_location" in keys else array(*keys)


def is_finite(number: Column) -> Column:
    """Return false for NaN and +/-infinity. Relies on Spark ordering NaN above every number."""
    return F.abs(number) < math.inf


def is_valid_vector(vector: ColumnOrName, dimension: int | Column) -> Column:
    """Return true if the vector has exactly `dimension` values, all finite; else false or null."""
    max_value = array_max(vector)
    min_value = array_min(vector)
    # `array_contains` returns null rather than false for a missing value if the array has a null.
    has_no_nulls = ~array_contains(vector, math.inf)
    return (
        (size(vector) == dimension)
        & has_no_nulls
        & is_finite(max_value)
        & is_finite(min_value)
    )


def vector_validation_error(vector: ColumnOrName, dimension: int) -> Column:
    """Return the vector's first validation error, or null if it is valid."""
    vector = as_column(vector)
    return (
        when(is_valid_vector(vector, dimension), lit(None))
        .when(vector.isNull(), "null_vector")
        .when(size(vector) != dimension, "wrong_dimension")
        .when(sort_array(vector)[0].isNull(), "null_coordinate")
        .otherwise("not_finite")
    )
