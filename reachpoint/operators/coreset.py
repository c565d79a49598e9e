"""Farthest-first traversal (Gonzalez, 1985) and the weighted coresets built from it.

A traversal starts at the smallest `point_id` and repeatedly selects the point farthest from its
nearest center, breaking ties by smaller id. It stops early if every point coincides with a center.

A group that fits in one task is traversed locally after a single shuffle. Larger groups and
ungrouped tables use a distributed algorithm that selects the same centers. The points are
hash-partitioned into blocks, and traversing one block gives an initial draft. Each block then emits
its farthest points at every step of the draft, and traversing those candidates gives the next
draft. Once the draft stops changing, it is the exact traversal. Each pass extends the correct
prefix, typically by dozens of centers.
"""

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reachpoint.arguments import require_budgets, require_integer, require_non_empty
from reachpoint.kernels.arrays import load_sorted_points, to_matrix, to_vectors
from reachpoint.kernels.parts import SpillBuffer, Traversal, iter_chunks
from reachpoint.kernels.traversal import Assignment
from reachpoint.operators.points import (
    assign_shards,
    validate_points,
    validated_weight_column,
    with_dimension,
)
from reachpoint.scale.groups import (
    GROUP_COLUMN,
    GroupFunction,
    map_cogroups,
    map_group_batches,
    pack_group,
    repartition_by_keys,
    unpack_group,
)
from reachpoint.scale.limits import TASK_VALUES, TOP_ROWS
from reachpoint.scale.lineage import cached, materialize
from reachpoint.scale.ranking import top_rows
from reachpoint.scale.skew import lookup_join, split_by_group_size

log = logging.getLogger(__name__)

_MIN_BLOCKS = 8
_PICK_SCHEMA = (
    "center_rank int, point_id bigint, features array<double>, pick_distance double"
)
_STATS_SCHEMA = "size bigint, weight bigint, max_error double, total_error double"
_CANDIDATE_SCHEMA = "step int, point_id bigint, features array<double>, distance double"


def farthest_first(points: DataFrame, m: int, by: Sequence[str] = ()) -> DataFrame:
    """Select up to `m` well-separated centers per group, or from the whole table without `by`.

    Each center has a zero-based `center_rank`, its `pick_distance` to the nearest earlier center,
    and the `weight` of the group's points nearest to it (ties go to the earlier center).
    `max_error` and `total_error` are the maximum and the sum of those points' distances.
    """
    return nested_coresets(points, [m], by).drop("size")


def nested_coresets(
    points: DataFrame, sizes: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `farthest_first` result for each `size` in a single traversal."""
    require_non_empty(sizes=sizes)
    for size in sizes:
        require_integer(1, size=size)
    sizes = sorted(set(sizes))
    points, dimension = validate_points(points)
    keyed_df = points.select(
        pack_group(by), "point_id", "features", validated_weight_column(points)
    )
    max_rows = TASK_VALUES.rows(points, dimension)
    if not by:
        max_rows = min(max_rows, max(1, 2 * keyed_df.count() // _MIN_BLOCKS))
    small_df, large_df = split_by_group_size(keyed_df, max_rows)
    centers = _traverse_in_tasks(small_df, sizes, dimension)
    if large_df is not None:
        centers = centers.unionByName(
            _traverse_in_blocks(large_df, sizes, dimension, max_rows)
        )
    centers = centers.select(*unpack_group(by), *centers.drop(GROUP_COLUMN).columns)
    return with_dimension(centers, dimension)


def weighted_coreset(
    points: DataFrame, k: int, z: int, num_shards: int, by: Sequence[str] = ()
) -> DataFrame:
    """Select k+z+1 representatives per shard, each weighted by the shard's points nearest to it.

    Two of any k+z+1 points must share a cluster in the optimal solution, so every point is within
    twice the optimal objective of its representative.
    """
    require_budgets(k, z)
    return farthest_first(assign_shards(points, num_shards), k + z + 1, [*by, "shard"])


def coreset_error(
    points: DataFrame, sizes: Sequence[int], num_shards: int
) -> DataFrame:
    """Compute the maximum and mean distance to a representative for each per-shard size `m`."""
    coresets = nested_coresets(assign_shards(points, num_shards), sizes, ["shard"])
    errors = coresets.groupBy(col("size").alias("m")).agg(
        F.count("*").alias("coreset_size"),
        F.max("max_error").alias("max_error"),
        try_divide(F.sum("total_error"), F.sum("weight")).alias("mean_error"),
    )
    sizes_df = points.sparkSession.range(1).select(
        explode(lit(sorted(set(sizes)))).alias("m")
    )
    return sizes_df.join(errors, "m", "left").fillna({"coreset_size": 0})


def objective_lower_bound(coreset: DataFrame, k: int, z: int) -> DataFrame:
    """Return one row with a `lower_bound` on the objective for `k` centers and `z` outliers.

    The bound applies to the original points. Two of any k+z+1 points must share a center, so half
    their minimum separation is a lower bound. The same holds for k+1 representatives that each
    represent more than z points, after subtracting their `max_error`.
    """

    def compute_bound(
        representatives: DataFrame, count: int, error: Column
    ) -> DataFrame:
        half_separation = when(F.count("*") == count, F.min("pick_distance") / 2)
        keyed_df = representatives.withColumn("wanted", lit(count))
        centers = farthest_first(keyed_df, count, by=["wanted"])
        return centers.agg((half_separation - error).alias("bound"))

    heavy_df = coreset.where(col("weight") > z)
    max_error = heavy_df.agg(F.max("max_error")).scalar()
    bounds = compute_bound(coreset, k + z + 1, lit(0.0)).union(
        compute_bound(heavy_df, k + 1, max_error)
    )
    return bounds.agg(greatest(F.max("bound"), lit(0.0)).alias("lower_bound"))


def global_farthest_first(points: DataFrame, k: int) -> DataFrame:
    """Solve k-center without outliers in one traversal, adding each center's `cover_radius`.

    The first j centers cover every point within twice the optimal radius for j centers.
    """
    require_integer(1, k=k)
    centers = materialize(farthest_first(points, k + 1))
    # The cover radius after each center is the `pick_distance` of the next one.
    radii = centers.select(
        (col("center_rank") - 1).alias("center_rank"),
        col("pick_distance").alias("cover_radius"),
    )
    return (
        centers.where(col("center_rank") < k)
        .select("center_rank", "point_id", "features")
        .join(radii, "center_rank", "left")
        .fillna({"cover_radius": 0.0})
    )


def _traverse_in_tasks(df: DataFrame, sizes: list[int], dimension: int) -> DataFrame:
    traverse_fn = partial(_traverse_group, sizes=sizes, dimension=dimension)
    return map_group_batches(
        df, [GROUP_COLUMN], traverse_fn, f"{_PICK_SCHEMA}, {_STATS_SCHEMA}"
    )


def _traverse_in_blocks(
    df: DataFrame, sizes: list[int], dimension: int, max_rows: int
) -> DataFrame:
    # A block uses half of a task's row limit, leaving the other half for candidate points.
    rows_per_block = max(1, max_rows // 2)
    candidates_per_step = max(1, min(rows_per_block // sizes[-1], TOP_ROWS.rows(df)))
    n_blocks = ceil(col("group_size") / rows_per_block)
    # Salt the hash, since reusing the shard hash would leave most blocks empty.
    block_key = struct(
        GROUP_COLUMN,
        pmod(xxhash64(lit("block"), "point_id"), n_blocks).alias("number"),
        ceil(candidates_per_step / n_blocks).alias("quota"),
    )
    keyed_df = df.select(block_key.alias("block"), "point_id", "features", "weight")
    # Cache the blocks partitioned and sorted so that each pass shuffles only the draft.
    with cached(
        repartition_by_keys(keyed_df, ["block"]).sortWithinPartitions("block")
    ) as points:
        blocks = _Blocks(
            points, materialize(points.select("block.group", "block").distinct())
        )
        centers = _refine_traversal(blocks, sizes[-1], dimension, candidates_per_step)
        stats_fn = partial(_compute_block_stats, sizes=sizes, dimension=dimension)
        cluster_stats = (
            blocks.visit(centers, stats_fn, f"center_rank int, {_STATS_SCHEMA}")
            .groupBy(GROUP_COLUMN, "size", "center_rank")
            .agg(
                F.sum("weight").alias("weight"),
                F.max("max_error").alias("max_error"),
                F.sum("total_error").alias("total_error"),
            )
        )
        return materialize(centers.join(cluster_stats, [GROUP_COLUMN, "center_rank"]))


@dataclass(frozen=True)
class _Blocks:
    """The `points` of large groups, hash-partitioned into blocks, and the distinct block `keys`."""

    points: DataFrame
    keys: DataFrame

    def sample(self) -> DataFrame:
        """Return the points in the first block of each group."""
        first_blocks = self.keys.groupBy(GROUP_COLUMN).agg(
            F.min("block").alias("block")
        )
        return lookup_join(self.points, first_blocks, ["block"]).select(
            GROUP_COLUMN, "point_id", "features"
        )

    def visit(self, picks: DataFrame, func: GroupFunction, schema: str) -> DataFrame:
        """Cogroup each block with its group's selected centers and apply `func`."""
        block_centers = repartition_by_keys(
            picks.join(self.keys, GROUP_COLUMN), ["block"]
        )
        result_df = map_cogroups(self.points, block_centers, ["block"], func, schema)
        return result_df.select("block.group", "*").drop("block")


def _refine_traversal(
    blocks: _Blocks, size: int, dimension: int, candidates_per_step: int
) -> DataFrame:
    sample = materialize(blocks.sample())
    candidates_fn = partial(_find_block_candidates, size=size, dimension=dimension)

    def traverse(*extra_dfs: DataFrame) -> DataFrame:
        combined_df = reduce(
            DataFrame.union, (df.select(*sample.columns) for df in extra_dfs), sample
        )
        centers = _traverse_in_tasks(
            combined_df.withColumn("weight", lit(0)), [size], dimension
        )
        return materialize(centers.drop("size", "weight", "max_error", "total_error"))

    draft = traverse()
    while True:
        candidates = blocks.visit(draft, candidates_fn, _CANDIDATE_SCHEMA)
        order = [desc("distance"), "point_id"]
        revised = traverse(
            draft,
            top_rows(
                candidates,
                order,
                candidates_per_step,
                "place",
                by=[GROUP_COLUMN, "step"],
            ),
        )
        n_changed = revised.join(
            draft, [GROUP_COLUMN, "center_rank", "point_id"], "left_anti"
        ).count()
        log.info("a pass over the blocks changed %d picks of the draft", n_changed)
        if n_changed == 0:
            return revised
        draft = revised


def _traverse_group(
    batches: Iterable[pa.RecordBatch], sizes: list[int], dimension: int
) -> dict:
    stats_per_size = []
    with SpillBuffer() as spill_buffer:
        traversal = Traversal(batches, dimension, spill_buffer)
        for size in sizes:
            traversal.extend(size)
            chunk_stats = (
                _compute_cluster_stats(*chunk, size)
                for chunk in traversal.assignments()
            )
            stats_per_size.append(reduce(_merge_cluster_stats, chunk_stats))
    result = _concat_columns(stats_per_size)
    ids, vectors, distances = zip(
        *(traversal.picks[rank] for rank in result["center_rank"])
    )
    return result | {
        "point_id": pa.array(ids, pa.int64()),
        "features": to_vectors(np.array(vectors)),
        "pick_distance": np.where(result["center_rank"] > 0, distances, math.nan),
    }


def _find_block_candidates(
    block: pa.Table, draft: pa.Table, size: int, dimension: int
) -> dict:
    centers = to_matrix(draft.sort_by("center_rank")["features"], dimension)
    quota = draft["block"][0]["quota"].as_py()
    # Carry over to the next chunk only the points that were among the farthest at some step.
    candidates = []
    for chunk in iter_chunks(block.to_batches(), dimension):
        ids, vectors, weights = load_sorted_points(
            [*candidates, *chunk.to_batches()], dimension
        )
        result = _farthest_by_step(vectors, centers, size, quota)
        points = {"point_id": ids, "features": to_vectors(vectors), "weight": weights}
        candidates = [pa.record_batch(points).take(np.unique(result["row"]))]
    indices = result["row"]
    return result | {
        "point_id": ids.take(indices),
        "features": to_vectors(vectors[indices]),
    }


def _farthest_by_step(
    vectors: np.ndarray, picks: np.ndarray, size: int, quota: int
) -> dict[str, np.ndarray]:
    assignment = Assignment(vectors)
    step_results = []
    for step in range(min(size, len(picks) + 1)):
        indices = assignment.farthest(quota)
        distances = assignment.distance[indices]
        step_results.append(
            {"step": np.full(len(indices), step), "row": indices, "distance": distances}
        )
        assignment.add(*picks[step : step + 1])
    return _concat_columns(step_results)


def _compute_block_stats(
    block: pa.Table, picks: pa.Table, sizes: list[int], dimension: int
) -> dict:
    centers = to_matrix(picks.sort_by("center_rank")["features"], dimension)

    def compute_chunk_stats(chunk: pa.Table) -> dict[str, np.ndarray]:
        assignment = Assignment(to_matrix(chunk["features"], dimension))
        weights = chunk["weight"].to_numpy()
        stats_per_size = [
            _compute_cluster_stats(
                assignment.add(*centers[assignment.size : size]), weights, size
            )
            for size in sizes
        ]
        return _concat_columns(stats_per_size)

    return reduce(
        _merge_cluster_stats,
        map(compute_chunk_stats, iter_chunks(block.to_batches(), dimension)),
    )


def _compute_cluster_stats(
    assignment: Assignment, weights: np.ndarray, size: int
) -> dict[str, np.ndarray]:
    max_error = np.zeros(assignment.size)
    np.maximum.at(max_error, assignment.owner, assignment.distance)
    return {
        "size": np.full(assignment.size, size),
        "center_rank": np.arange(assignment.size),
        "weight": assignment.totals(weights),
        "max_error": max_error,
        "total_error": assignment.errors(weights),
    }


def _merge_cluster_stats(
    a: dict[str, np.ndarray], b: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    return a | {
        "weight": a["weight"] + b["weight"],
        "max_error": np.maximum(a["max_error"], b["max_error"]),
        "total_error": a["total_error"] + b["total_error"],
    }


def _concat_columns(chunks: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
