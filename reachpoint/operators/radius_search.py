"""Weighted k-center with outliers: double the radius until the uncovered weight is at most z.

The search starts at half the minimum pairwise distance among the first k+z+1 distinct vectors. Two
of those must share a cluster, so this is a lower bound on the radius for unit weights. Provably
infeasible guesses are counted but not evaluated.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    sequence,
)

from reachpoint.arguments import require_budgets, require_non_negative
from reachpoint.functions.grid import JOIN_AXES, cell_indices
from reachpoint.functions.vectors import coordinates
from reachpoint.kernels.arrays import to_matrix
from reachpoint.kernels.cover import (
    covering_factor,
    should_double_radius,
    smallest_distance,
)
from reachpoint.kernels.traversal import Assignment, weighted_objective
from reachpoint.operators.cover import (
    CENTER_SCHEMA,
    PointSets,
    center_columns,
    load_problem,
)
from reachpoint.operators.large_cover import LargeSets, Trial
from reachpoint.operators.points import validate_points, aggregate_by_location
from reachpoint.operators.proximity import find_grid_candidate_pairs
from reachpoint.scale.groups import (
    GROUP_COLUMN,
    map_groups,
    pack_group,
    combine_summaries,
    unpack_group,
)
from reachpoint.scale.limits import JOIN_KEY_ROWS, TASK_VALUES
from reachpoint.scale.lineage import materialize
from reachpoint.scale.ranking import top_rows
from reachpoint.scale.skew import lookup_join

SEARCH_STATISTICS = ("initial_radius", "final_radius", "guesses")
_SOLUTION_COLUMNS = (
    f"{CENTER_SCHEMA}, initial_radius double, final_radius double, guesses int"
)
# Radius guesses evaluated in the same passes over a large set; one of the first few usually succeeds.
_GUESSES_PER_BATCH = 4
# Radius guesses that a single cheap aggregation can prune before a batch is evaluated.
_GUESSES_PER_PRUNING_PASS = 24


def weighted_kcenter_outliers(
    points: DataFrame,
    k: int | Column,
    z: int | Column,
    alpha: float = 0,
    by: Sequence[str] = (),
    priority: Column | None = None,
    is_summary: bool = False,
) -> DataFrame:
    """Select up to `k` centers per group, leaving a total weight of at most `z` uncovered.

    Returns one row per center: zero-based `center_rank`, `point_id`, `features`, and the search
    statistics `initial_radius`, `final_radius` and `guesses`. Zero-weight groups produce no rows.
    A group with one distinct vector returns its first point, radii of 0 and one guess. If distance
    underflow or overflow makes every guess fail, only the affected group falls back to a cover with
    an infinite `final_radius` and null `guesses`.

    `k` and `z` may be columns that are constant within a group. `priority` is a bigint that is
    unique within a group and replaces `point_id` as the sort key. Ungrouped input uses a distributed
    search, unless `is_summary` is set and the input is small, in which case a single task is faster.
    """
    require_budgets(*(1 if isinstance(budget, Column) else budget for budget in (k, z)))
    require_non_negative(alpha=alpha)
    point_sets = PointSets.of(
        points, by, priority, is_summary, k=lit(k), z=lit(z).cast("bigint")
    )
    small_solutions = search_small_sets(point_sets, alpha).drop(
        "total_weight", "objective"
    )
    return point_sets.result(small_solutions, search_large_sets(point_sets, alpha))


def initial_radius(
    points: DataFrame, k: int, z: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_points` and the search's starting `initial_radius` for each group.

    `had_duplicates` is true if the first k+z+1 points contained duplicate vectors, in which case
    later points were used in their place.
    """
    require_budgets(k, z)
    points, dimension = validate_points(points)
    keyed_points = points.select(pack_group(by), "point_id", "features")
    duplicate_flags = (
        top_rows(keyed_points, ["point_id"], k + z + 1, "place", by=[GROUP_COLUMN])
        .groupBy(GROUP_COLUMN)
        .agg((count_distinct("features") < F.count("*")).alias("had_duplicates"))
    )
    distinct_points = aggregate_by_location(keyed_points, [GROUP_COLUMN])
    prefix_points = top_rows(
        distinct_points, ["point_id"], k + z + 1, "place", by=[GROUP_COLUMN]
    )
    radii = _half_smallest_distance(prefix_points, k + z + 1, dimension)
    sizes = keyed_points.groupBy(GROUP_COLUMN).agg(F.count("*").alias("n_points"))
    return (
        combine_summaries([GROUP_COLUMN], sizes, radii, duplicate_flags)
        .select(*unpack_group(by), "*")
        .drop(GROUP_COLUMN)
    )


def search_small_sets(point_sets: PointSets, alpha: float) -> DataFrame:
    """Solve each small set and return its centers with its `total_weight` and `objective`."""
    search_fn = partial(_search_group, alpha=alpha, dimension=point_sets.dimension)
    schema = f"{_SOLUTION_COLUMNS}, total_weight bigint, objective double"
    return map_groups(point_sets.small, [GROUP_COLUMN], search_fn, schema)


def search_large_sets(point_sets: PointSets, alpha: float) -> Iterator[DataFrame]:
    """Solve the large sets in bounded batches, yielding one DataFrame of solutions per batch."""
    if (large_sets := point_sets.large) is None:
        return
    aggregations = F.sum("weight").alias("weight"), F.count("*").alias("n_vectors")
    group_totals = (
        large_sets.rows.groupBy(GROUP_COLUMN, "k", "z")
        .agg(*aggregations)
        .where("weight > 0")
    )
    for batch in large_sets.in_batches(group_totals):
        pending, solutions = [_SearchState(**record) for record in batch], []
        _set_initial_radii(large_sets, pending)
        while pending:
            _skip_infeasible_radii(
                large_sets,
                [search for search in pending if should_double_radius(search.radius)],
                alpha,
            )
            trials_per_search = [search.next_trials() for search in pending]
            large_sets.cover(
                [trial for trials in trials_per_search for trial in trials], alpha
            )
            results = [
                search.conclude(trials)
                for search, trials in zip(pending, trials_per_search)
            ]
            solutions += [row for result in results for row in result]
            pending = [search for search, result in zip(pending, results) if not result]
        yield large_sets.table(solutions, _SOLUTION_COLUMNS)


def _search_group(table: pa.Table, alpha: float, dimension: int) -> dict:
    (problem, ids), z = load_problem(table, dimension), table["z"][0].as_py()
    centers, *statistics = problem.search(table["k"][0].as_py(), z, alpha)
    assignment = Assignment(problem.points).add(
        *(problem.points[center.row] for center in centers)
    )
    metrics = dict(zip(SEARCH_STATISTICS, statistics)) | {
        "total_weight": problem.weights.sum(),
        "objective": weighted_objective(assignment.distance, problem.weights, z),
    }
    metric_columns = {name: [value] * len(centers) for name, value in metrics.items()}
    return center_columns(problem, ids, centers) | metric_columns


@dataclass
class _SearchState:
    """Search state for one large set. The next attempt is number `guesses` and uses `radius`."""

    group: dict
    k: int
    z: int
    weight: int
    n_vectors: int
    initial_radius: float = 0.0
    radius: float = 0.0
    guesses: int = 1

    def skip(self, count: int) -> None:
        while count and should_double_radius(self.radius):
            self.radius, self.guesses, count = (
                2 * self.radius,
                self.guesses + 1,
                count - 1,
            )

    def next_trials(self) -> list[Trial]:
        if not should_double_radius(self.radius):
            return [Trial(self.group, self.k, math.inf)]
        return [
            Trial(self.group, self.k, self.radius * 2**n)
            for n in range(_GUESSES_PER_BATCH)
        ]

    def conclude(self, trials: list[Trial]) -> list[dict]:
        """Return the solution rows, or an empty list if the search must continue past `trials`."""
        for trial in trials:
            is_feasible = trial.picks[-1].uncovered_weight <= self.z and self.radius > 0
            if is_feasible or self.n_vectors == 1:
                statistics = self.initial_radius, self.radius, self.guesses
            elif should_double_radius(self.radius):
                self.skip(1)
                continue
            else:
                statistics = self.initial_radius, math.inf, None
            return trial.records(**dict(zip(SEARCH_STATISTICS, statistics)))
        return []


def _get_search_rows(large_sets: LargeSets, searches: list[_SearchState]) -> DataFrame:
    """Join each set's rows to its search index (`number`) and next `radius`."""
    state_records = [
        vars(search) | {"number": index} for index, search in enumerate(searches)
    ]
    return large_sets.rows.join(
        broadcast(large_sets.table(state_records, "number int, radius double")),
        GROUP_COLUMN,
    )


def _set_initial_radii(large_sets: LargeSets, searches: list[_SearchState]) -> None:
    prefix_size = max(
        min(search.k + search.z + 1, search.n_vectors) for search in searches
    )
    points = _get_search_rows(large_sets, searches).withColumn(
        GROUP_COLUMN, col("number")
    )
    prefix_points = top_rows(
        points, ["priority"], prefix_size, "place", by=[GROUP_COLUMN]
    ).where("place <= k + z + 1")
    for index, radius in _half_smallest_distance(
        prefix_points, prefix_size, large_sets.dimension
    ).collect():
        searches[index].initial_radius = searches[index].radius = radius


def _skip_infeasible_radii(
    large_sets: LargeSets, searches: list[_SearchState], alpha: float
) -> None:
    """Advance each search past radii that are provably infeasible.

    A ball intersects at most two cells per axis when the cells are slightly wider than the ball. A
    radius is infeasible if even the heaviest cells that k balls could intersect hold too little
    weight. Weights are aggregated on the finest grid, then rolled up to the coarser grids.
    """
    coords = coordinates("features", large_sets.dimension)[:JOIN_AXES]
    fine_indices = cell_indices(coords, 2.01 * covering_factor(alpha) * col("radius"))
    axes = [f"axis{axis}" for axis in range(len(fine_indices))]
    guess_keys = ["number", "doublings"]
    coarse_indices = [
        call_function("shiftright", col(axis), col("doublings")) for axis in axes
    ]
    while searches:
        cell_weights = (
            _get_search_rows(large_sets, searches)
            .groupBy("number", *map(Column.alias, fine_indices, axes))
            .agg(F.sum("weight").alias("weight"))
            .withColumn(
                "doublings",
                explode(sequence(lit(0), lit(_GUESSES_PER_PRUNING_PASS - 1))),
            )
            .groupBy(*guess_keys, *coarse_indices)
            .agg(F.sum("weight").alias("weight"))
        )
        max_cells = max(search.k for search in searches) * 2 ** len(axes)
        top_cells = top_rows(
            cell_weights, [desc("weight")], max_cells, "place", by=guess_keys
        )
        infeasible_counts = [0] * len(searches)
        for index, _, coverable_weight in (
            top_cells.groupBy(*guess_keys).sum("weight").collect()
        ):
            infeasible_counts[index] += (
                coverable_weight < searches[index].weight - searches[index].z
            )
        for search, count in zip(searches, infeasible_counts):
            search.skip(count)
        pending = (
            search
            for search, count in zip(searches, infeasible_counts)
            if count == _GUESSES_PER_PRUNING_PASS
        )
        searches = [search for search in pending if should_double_radius(search.radius)]


def _half_smallest_distance(
    points: DataFrame, max_vectors: int, dimension: int
) -> DataFrame:
    """Compute `initial_radius` per group from up to `max_vectors` distinct vectors ranked by `place`."""

    def compute_min_distance(table: pa.Table) -> dict:
        min_distance = smallest_distance(to_matrix(table["features"], dimension))
        return {"gap": [min_distance if table.num_rows > 1 else None]}

    block_size = max(
        2, min(JOIN_KEY_ROWS.rows(points), TASK_VALUES.rows(points, 4 * dimension))
    )
    blocks = points.withColumn("block", floor((col("place") - 1) / block_size))
    min_distances = map_groups(
        blocks, [GROUP_COLUMN, "block"], compute_min_distance, "gap double"
    )
    if max_vectors > block_size:
        # Only a cross-block pair can lower the minimum. Points within a block are at least the current
        # minimum distance apart, so a grid with that cell size has few points per cell.
        min_distances = materialize(
            min_distances.groupBy(GROUP_COLUMN).agg(F.min("gap").alias("gap"))
        )
        grid_points = lookup_join(
            points, min_distances.where("gap > 0"), [GROUP_COLUMN]
        )
        grid_points = grid_points.select(GROUP_COLUMN, "gap", "point_id", "features")
        pairs = find_grid_candidate_pairs(
            grid_points, grid_points, dimension, col("gap"), [GROUP_COLUMN, "gap"]
        )
        pair_distances = pairs.where("left_id < right_id").select(
            GROUP_COLUMN, "distance"
        )
        min_distances = (
            min_distances.union(pair_distances)
            .groupBy(GROUP_COLUMN)
            .agg(F.min("gap").alias("gap"))
        )
    return min_distances.select(
        GROUP_COLUMN, coalesce(col("gap") / 2, lit(0.0)).alias("initial_radius")
    )
