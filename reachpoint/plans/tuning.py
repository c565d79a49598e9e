"""Jobs for tuning k, z, the shard count and the choice of solver."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    nvl2,
    pmod,
    sequence,
    try_divide,
    when,
)

from reachpoint.arguments import require_budgets
from reachpoint.operators.assignment import assign_to_layouts
from reachpoint.operators.coreset import (
    farthest_first,
    nested_coresets,
    objective_lower_bound,
    weighted_coreset,
)
from reachpoint.operators.kcenter import (
    kcenter_outliers,
    kcenter_outliers_direct,
    solve_coreset,
)
from reachpoint.operators.layouts import layout_objectives
from reachpoint.operators.points import validate_points, validated_weight_column
from reachpoint.operators.radius_search import SEARCH_STATISTICS
from reachpoint.operators.scoring import (
    clustering_report,
    compute_objectives,
    rank_farthest,
    summarize_solutions,
)
from reachpoint.scale.bounded import collect_if_small
from reachpoint.scale.groups import combine_summaries
from reachpoint.scale.lineage import materialize
from reachpoint.sources.stored import SnapshotTable, content_digest, store

_SETTING_COLUMNS = ["k", "z", "num_shards"]


def run_clustering_requests(
    points: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Run the coreset solver for each `request_id, k, z, num_shards` and compare the objectives.

    All requests are batched into a few Spark jobs. Duplicates are solved once, and requests with
    the same shard count share a farthest-first traversal. An invalid request gets the `status`
    "invalid" and null metrics.
    """
    points = validate_points(points)[0].select("point_id", "features")
    if points.isEmpty():
        raise ValueError("there are no points to cluster")
    settings = materialize(
        requests.where("k >= 1 AND z >= 0 AND num_shards >= 1")
        .groupBy(*_SETTING_COLUMNS)
        .agg(F.min("request_id").alias("setting"))
        .withColumn("size", col("k").cast("bigint") + col("z") + 1)
    )
    coresets = materialize(_build_coresets_by_setting(points, settings))
    solutions = materialize(solve_coreset(coresets, col("k"), col("z"), by=["setting"]))
    metrics = combine_summaries(
        ["setting"],
        coresets.groupBy("setting").agg(count("*").alias("coreset_size")),
        summarize_solutions(solutions, ["setting"]),
        _compute_objectives_by_setting(points, solutions, settings),
    )
    requests = requests.join(settings, _SETTING_COLUMNS, "left").select(
        "request_id", "setting"
    )
    store(
        requests.join(solutions, "setting").drop("setting"),
        f"{output}/centers",
        ["request_id"],
    )
    status = nvl2("setting", lit("ok"), lit("invalid")).alias("status")
    report = requests.join(metrics, "setting", "left").select(
        "request_id",
        status,
        "coreset_size",
        "n_centers",
        *SEARCH_STATISTICS,
        "objective",
    )
    return store(report, f"{output}/report")


def run_k_sweep(
    points: DataFrame, max_k: int, z: int, num_shards: int, output: str
) -> DataFrame:
    """Solve for every `k` up to `max_k` from a single coreset, stored in `output/coreset`.

    A rerun reuses a complete coreset, rebuilds a partially written one, and rejects one that was
    built with different parameters or points.
    """
    require_budgets(max_k, z)
    digest = content_digest(
        points.select("point_id", "features", validated_weight_column(points))
    )
    parameters = {"k": max_k, "z": z, "num_shards": num_shards, "points": digest}
    coreset_table = SnapshotTable(points.sparkSession, f"{output}/coreset")
    coreset_table.require_properties(parameters)
    if not coreset_table.exists:
        coreset_table.replace(
            weighted_coreset(points, max_k, z, num_shards), properties=parameters
        )
    coreset_per_k = coreset_table.read().withColumn(
        "k", explode(sequence(lit(1), lit(max_k)))
    )
    solutions = store(
        solve_coreset(coreset_per_k, col("k"), z, by=["k"]), f"{output}/centers"
    )
    scores = compute_objectives(
        assign_to_layouts(points, solutions, "k", farthest=z + 1), z, ["k"]
    )
    return combine_summaries(["k"], summarize_solutions(solutions, ["k"]), scores)


def compare_solvers(points: DataFrame, k: int, z: int, num_shards: int) -> DataFrame:
    """Score the direct solver, the coreset solver and farthest-first without outlier handling."""
    points = validate_points(points)[0].select("point_id", "features")
    solutions = {
        "direct": kcenter_outliers_direct(points, k, z),
        "coreset": kcenter_outliers(points, k, z, num_shards),
        "farthest_first": farthest_first(points, k),
    }
    layouts = [
        centers.select(lit(name).alias("solver"), "center_rank", "features")
        for name, centers in solutions.items()
    ]
    scores = layout_objectives(
        points, materialize(reduce(DataFrame.union, layouts)), z, "solver"
    )
    return scores.select("solver", "n_centers", "max_distance", "objective")


def optimality_gap(points: DataFrame, k: int, z: int, num_shards: int) -> DataFrame:
    """Return the coreset solver's `objective`, a `lower_bound` on the optimum and their `ratio`."""
    points = validate_points(points)[0].select("point_id", "features")
    coreset = materialize(weighted_coreset(points, k, z, num_shards))
    report = clustering_report(points, materialize(solve_coreset(coreset, k, z)), k, z)
    metrics = combine_summaries(
        [], report.select("objective"), objective_lower_bound(coreset, k, z)
    )
    return metrics.withColumn("ratio", try_divide("objective", "lower_bound"))


def _build_coresets_by_setting(points: DataFrame, settings: DataFrame) -> DataFrame:
    coreset_specs = collect_if_small(settings.select("num_shards", "size"), 2)
    if coreset_specs is None:
        raise ValueError(
            "too many different requests for one run; submit them in parts"
        )
    shard_counts = sorted(set(coreset_specs["num_shards"].to_pylist()))
    sharded_df = points.withColumn(
        "num_shards", explode(lit(shard_counts).cast("array<int>"))
    )
    sharded_df = sharded_df.withColumn(
        "shard", pmod("point_id", "num_shards").cast("int")
    )
    coresets = nested_coresets(
        sharded_df, coreset_specs["size"].to_pylist() or [1], ["num_shards", "shard"]
    )
    return coresets.join(settings, ["num_shards", "size"])


def _compute_objectives_by_setting(
    points: DataFrame, solutions: DataFrame, settings: DataFrame
) -> DataFrame:
    max_z = settings.agg(F.max("z")).first()[0] or 0
    assignments = assign_to_layouts(points, solutions, "setting", farthest=max_z + 1)
    inlier_distance = when(col("outlier_rank") > col("z"), col("distance")).otherwise(
        0.0
    )
    return (
        rank_farthest(assignments, max_z + 1, ["setting"])
        .join(settings, "setting")
        .groupBy("setting")
        .agg(F.max(inlier_distance).alias("objective"))
    )
