"""Greedy cover for a fixed radius (Charikar, Khuller, Mount and Narasimhan, 2001).

Repeat up to k times, while any weight is uncovered: select the point, covered or not, with the most
uncovered weight within (1 + 2 alpha) r, breaking ties by priority, and cover everything within
(3 + 4 alpha) r of it. A positive alpha accounts for points that represent other nearby points.

Ungrouped tables are handled by `large_cover`, which uses joins and aggregations. Groups that fit in
one task are solved locally and in parallel. Both paths select the same centers.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from reachpoint.arguments import require_integer, require_non_negative
from reachpoint.kernels.arrays import to_matrix, to_vectors
from reachpoint.kernels.cover import CoverProblem, Pick
from reachpoint.operators.large_cover import LargeSets, Trial
from reachpoint.operators.points import (
    validate_points,
    validated_weight_column,
    aggregate_by_location,
    with_dimension,
)
from reachpoint.scale.groups import GROUP_COLUMN, map_groups, pack_group, unpack_group
from reachpoint.scale.limits import max_cover_rows
from reachpoint.scale.lineage import materialize
from reachpoint.scale.skew import split_by_group_size

CENTER_SCHEMA = "center_rank int, point_id bigint, features array<double>"
_WEIGHT_COLUMNS = ("ball_weight", "covered_weight", "uncovered_weight")


@dataclass(frozen=True)
class PointSets:
    """Weighted point sets, split by whether they fit in one task.

    Rows have `group`, `priority` (lower comes first), `point_id`, `features`, `weight` and any
    settings. In large sets, duplicate vectors are merged into the row with the lowest `priority`.
    """

    small: DataFrame
    large: LargeSets | None
    by: Sequence[str]
    dimension: int

    @classmethod
    def of(
        cls,
        points: DataFrame,
        by: Sequence[str],
        priority: Column | None = None,
        is_summary: bool = False,
        **settings: Column,
    ) -> "PointSets":
        """Split `points` into small and large sets. All `settings` must be constant within a group.

        Without `by`, the table is treated as a large set regardless of size, unless `is_summary`.
        """
        points, dimension = validate_points(points)
        keyed_df = points.select(
            pack_group(by),
            *(value.alias(name) for name, value in settings.items()),
            "features",
            (col("point_id") if priority is None else priority)
            .cast("bigint")
            .alias("priority"),
            col("point_id").cast("bigint"),
            validated_weight_column(points),
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            agg_exprs = {
                "priority": F.min("priority"),
                "point_id": min_by("point_id", "priority"),
            }
            return materialize(
                aggregate_by_location(df, [GROUP_COLUMN, *settings], **agg_exprs)
            )

        if by or is_summary:
            max_rows = max_cover_rows(points, dimension)
            small_df, large_df = split_by_group_size(keyed_df, max_rows)
            if large_df is not None:
                deduped_small_df, large_df = split_by_group_size(
                    deduplicate(large_df), max_rows
                )
                small_df = small_df.unionByName(deduped_small_df)
        else:
            small_df = keyed_df.limit(0)
            large_df = deduplicate(keyed_df)
        return cls(
            small_df,
            None if large_df is None else LargeSets(large_df, dimension),
            by,
            dimension,
        )

    def result(
        self, small_result: DataFrame, large_results: Iterable[DataFrame]
    ) -> DataFrame:
        """Union the results for small and large sets and restore the caller's grouping columns."""
        columns = small_result.drop(GROUP_COLUMN).columns
        combined_df = reduce(DataFrame.unionByName, large_results, small_result)
        return with_dimension(
            combined_df.select(*unpack_group(self.by), *columns), self.dimension
        )


def greedy_cover(
    points: DataFrame,
    k: int,
    radius: float | Column,
    alpha: float = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select up to `k` centers per group for a fixed radius.

    Each center has a zero-based `center_rank` in selection order, its `ball_weight` when selected,
    the `covered_weight` it newly covers and the `uncovered_weight` remaining after it. Weights
    default to 1 without a `weight` column. `radius` may be a column that is constant within a group.
    """
    require_integer(1, k=k)
    require_non_negative(alpha=alpha)
    if not isinstance(radius, Column):
        require_non_negative(radius=radius)
    point_sets = PointSets.of(points, by, k=lit(k), radius=lit(radius).cast("double"))
    small_df = point_sets.small
    large_sets = point_sets.large
    large_results = []
    schema = ", ".join([CENTER_SCHEMA, *(f"{name} bigint" for name in _WEIGHT_COLUMNS)])
    if large_sets is not None:
        small_df = small_df.unionByName(
            _collapse_to_first_point(large_sets.rows.where("radius = 0"))
        )
        radii = (
            large_sets.rows.where("radius > 0")
            .select(GROUP_COLUMN, "radius")
            .distinct()
        )
        for batch in large_sets.in_batches(radii):
            trials = [Trial(row[GROUP_COLUMN], k, row["radius"]) for row in batch]
            large_sets.cover(trials, alpha)
            center_rows = [row for trial in trials for row in trial.records()]
            large_results.append(large_sets.table(center_rows, schema))
    cover_fn = partial(_cover_group, k=k, alpha=alpha, dimension=point_sets.dimension)
    return point_sets.result(
        map_groups(small_df, [GROUP_COLUMN], cover_fn, schema), large_results
    )


def load_problem(table: pa.Table, dimension: int) -> tuple[CoverProblem, np.ndarray]:
    """Return the `CoverProblem` and point ids for one small point set, sorted by priority."""
    order = table["priority"].to_numpy().argsort()
    points = np.asfortranarray(to_matrix(table["features"], dimension)[order])
    problem = CoverProblem(points, table["weight"].to_numpy()[order])
    return problem, table["point_id"].to_numpy()[order]


def center_columns(problem: CoverProblem, ids: np.ndarray, picks: list[Pick]) -> dict:
    indices = [pick.row for pick in picks]
    features = to_vectors(problem.points[indices])
    return {
        "center_rank": np.arange(len(indices)),
        "point_id": ids[indices],
        "features": features,
    }


def _collapse_to_first_point(df: DataFrame) -> DataFrame:
    """Reduce each set to its first point and total weight, as every ball is empty at radius 0."""
    first_point_aggs = (
        min_by(name, "priority").alias(name) for name in ("point_id", "features")
    )
    group_aggs = F.min("priority").alias("priority"), F.sum("weight").alias("weight")
    return df.groupBy(GROUP_COLUMN, "k", "radius").agg(*first_point_aggs, *group_aggs)


def _cover_group(table: pa.Table, k: int, alpha: float, dimension: int) -> dict:
    problem, ids = load_problem(table, dimension)
    picks = problem.cover(k, table["radius"][0].as_py(), alpha)
    weights = {
        name: [getattr(pick, name) for pick in picks] for name in _WEIGHT_COLUMNS
    }
    return center_columns(problem, ids, picks) | weights
