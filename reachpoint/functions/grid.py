"""Uniform grid helpers that turn a radius join into an equi-join on a cell key.

Join keys use at most three axes. Points that are close in the full space are also close on those
axes, and the exact distance filter after the join accounts for the remaining ones.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lit,
    rint,
    sequence,
    shiftleft,
)

from reachpoint.functions.vectors import norm

JOIN_AXES = 3
# Widen the search radius by this factor so floating-point rounding cannot drop a boundary pair.
_ROUNDING_MARGIN = 1 + 1e-9
_CORNER_AGGREGATES = {"low": F.min, "high": F.max}

Length = Column | float
Corner = Sequence[Column]


def cell_indices(point: Corner, cell_size: Length) -> list[Column]:
    """Return the per-axis indices of the grid cell containing `point`."""
    return [floor(coordinate / cell_size) for coordinate in point]


def snap_to_grid(point: Corner, cell_size: float) -> dict[str, Column]:
    """Return the nearest grid point's indices as named columns, using doubles to avoid overflow."""
    # Adding zero normalizes -0.0 to 0.0.
    return {f"_cell{axis}": rint(x / cell_size) + 0.0 for axis, x in enumerate(point)}


def bounding_box(point: Corner) -> list[Column]:
    """Return aggregate expressions for the `low` and `high` corners of a group's bounding box."""
    return [
        array(*map(agg, point)).alias(name) for name, agg in _CORNER_AGGREGATES.items()
    ]


def cell_join_key(point: Corner, cell_size: Length) -> Column:
    """Return the join key of the grid cell containing `point`."""
    return _pack_indices(cell_indices(point[:JOIN_AXES], cell_size))


def explode_nearby_cells(
    df: DataFrame,
    key_col: str,
    low: Corner,
    high: Corner,
    reach: Length,
    cell_size: Length,
) -> DataFrame:
    """Explode each row into one row per `cell_join_key` within `reach` of its `low`/`high` box."""
    reach = reach * _ROUNDING_MARGIN
    start_indices = cell_indices([x - reach for x in low[:JOIN_AXES]], cell_size)
    end_indices = cell_indices([x + reach for x in high[:JOIN_AXES]], cell_size)
    axes = [f"_axis{axis}" for axis in range(len(start_indices))]
    for axis, start, end in zip(axes, start_indices, end_indices):
        df = df.withColumn(axis, explode(sequence(start, end)))
    return df.withColumn(key_col, _pack_indices([col(axis) for axis in axes])).drop(
        *axes
    )


def min_box_distance(
    low: Corner, high: Corner, other_low: Corner, other_high: Corner
) -> Column:
    """Return the minimum possible distance between points in two bounding boxes."""
    axis_bounds = zip(low, high, other_low, other_high)
    return norm(greatest(a - d, c - b, lit(0.0)) for a, b, c, d in axis_bounds)


def max_box_distance(
    low: Corner, high: Corner, other_low: Corner, other_high: Corner
) -> Column:
    """Return the maximum possible distance between points in two bounding boxes."""
    axis_bounds = zip(low, high, other_low, other_high)
    return norm(greatest(b - c, d - a) for a, b, c, d in axis_bounds)


def _pack_indices(indices: Sequence[Column]) -> Column:
    """Pack the low bits of each index into a bigint. Keys collide only millions of cells apart."""
    bits_per_axis = 63 // len(indices)
    low_bits = (index.bitwiseAND(2**bits_per_axis - 1) for index in indices)
    return reduce(
        lambda key, field: shiftleft(key, bits_per_axis).bitwiseOR(field), low_bits
    )
