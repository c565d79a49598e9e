"""Approximate ball counts for every point, at a cost that does not grow with density.

Points are binned into grid cells small enough that snapping points to cell centers changes no
distance by more than the tolerance. A ball then decomposes into contiguous runs of cells, and each
run's count is the difference of two prefix sums. Tiles of cells are processed independently, each
with a halo of neighbouring cells, so a task's input is bounded by the area of a tile.
"""

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, lit

from reachpoint.arguments import require_positive, require_fraction
from reachpoint.functions.grid import snap_to_grid
from reachpoint.functions.vectors import coordinates
from reachpoint.operators.points import validate_points
from reachpoint.scale.groups import map_groups
from reachpoint.scale.limits import TASK_VALUES
from reachpoint.scale.lineage import materialize
from reachpoint.scale.skew import lookup_join

# The number of cell runs per ball grows exponentially with the dimension.
MAX_DIMENSION = 3


def approx_ball_weights(
    points: DataFrame, radius: float, tolerance: float = 0.1
) -> DataFrame:
    """Add an `estimate` of the number of points within `radius` of each point, including itself.

    It lies between the exact counts for `radius * (1 - tolerance)` and `radius * (1 + tolerance)`.
    """
    require_positive(radius=radius)
    require_fraction(tolerance=tolerance)
    points, dimension = validate_points(points)
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"a grid serves up to {MAX_DIMENSION} dimensions; use ball_weights"
        )
    cell_size = 0.999 * tolerance * radius / math.sqrt(dimension)
    reach = radius / cell_size
    cell_columns = snap_to_grid(coordinates("features", dimension), cell_size)
    snapped_df = points.withColumns(cell_columns)
    axes = list(cell_columns)
    tile_width = max(
        4 * reach, TASK_VALUES.rows(points, 4 * dimension) ** (1 / dimension)
    )
    estimates = map_groups(
        _replicate_to_tiles(snapped_df.groupBy(*axes).count(), axes, tile_width, reach),
        [f"tile{axis}" for axis in axes],
        partial(_count_balls, axes=axes, reach=reach),
        ", ".join([*(f"{axis} double" for axis in axes), "estimate bigint"]),
    )
    return lookup_join(
        snapped_df, materialize(estimates.select(*axes, "estimate")), axes
    ).drop(*axes)


def _replicate_to_tiles(
    cells: DataFrame, axes: list[str], tile_width: float, reach: float
) -> DataFrame:
    """Replicate each cell to every tile within `reach`, flagging its own tile with `at_home`."""
    is_own_tile = lit(True)
    for axis in axes:
        index = col(axis)
        lower_tile, own_tile, upper_tile = snap_to_grid(
            [index - reach, index, index + reach], tile_width
        ).values()
        cells = cells.withColumn(
            f"tile{axis}", explode(array_distinct(array(lower_tile, upper_tile)))
        )
        is_own_tile &= col(f"tile{axis}") == own_tile
    return cells.withColumn("at_home", is_own_tile)


def _count_balls(tile: pa.Table, axes: list[str], reach: float) -> dict:
    """For each non-halo cell in a tile, sum the counts of the cells less than `reach` away."""
    cells = np.column_stack([tile[axis].to_numpy() for axis in axes])
    margin = math.ceil(reach)
    local_coords = (cells - cells.min(axis=0)).astype(np.int64) + margin
    strides = (local_coords.max() + margin + 1) ** np.arange(len(axes))
    order = np.argsort(local_coords @ strides)
    keys = (local_coords @ strides)[order]
    prefix_sums = np.concatenate([[0], np.cumsum(tile["count"].to_numpy()[order])])
    is_own_tile = tile["at_home"].to_numpy()[order]
    center_keys = keys[is_own_tile]
    estimate = np.zeros(is_own_tile.sum(), np.int64)
    for offset in itertools.product(range(-margin, margin + 1), repeat=len(axes) - 1):
        half_width_sq = reach**2 - sum(delta * delta for delta in offset)
        if half_width_sq > 0:
            run_centers = center_keys + int(np.dot(offset, strides[1:]))
            half_width = math.floor(math.sqrt(half_width_sq))
            estimate += prefix_sums[
                keys.searchsorted(run_centers + half_width, "right")
            ]
            estimate -= prefix_sums[keys.searchsorted(run_centers - half_width, "left")]
    return dict(zip(axes, cells[order][is_own_tile].T)) | {"estimate": estimate}
