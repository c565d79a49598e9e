"""Clustering jobs that write their centers and reports to an output directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from reachpoint.arguments import (
    require_budgets,
    require_integer,
    require_non_empty_string,
)
from reachpoint.operators.coreset import weighted_coreset
from reachpoint.operators.kcenter import (
    kcenter_outliers,
    scored_direct_solutions,
    solve_coreset,
)
from reachpoint.operators.radius_search import SEARCH_STATISTICS
from reachpoint.operators.scoring import (
    kcenter_objective,
    label_points,
    summarize_solutions,
)
from reachpoint.plans.ingest import validate_point_lines
from reachpoint.plans.timing import Stopwatch
from reachpoint.scale.lineage import materialize
from reachpoint.sources.stored import store


@dataclass(frozen=True)
class ClusteringResult:
    """A job's stored report and centers, with the elapsed `seconds` per phase."""

    report: DataFrame
    centers: DataFrame
    seconds: dict[str, float]


def run_direct_clustering(
    lines: DataFrame,
    k: int,
    z: int,
    output: str,
    dimension: int | None = None,
    strict: bool = False,
) -> ClusteringResult:
    """Cluster each point file independently with the direct solver and report one row per file."""
    require_budgets(k, z)
    require_non_empty_string(output=output)
    stopwatch = Stopwatch()
    with stopwatch.phase("reading"):
        valid_rows = validate_point_lines(lines, dimension, output, strict).accepted()
        points = valid_rows.withColumnRenamed("line_no", "point_id")
    with stopwatch.phase("solving"):
        centers = store(
            scored_direct_solutions(points, k, z, ["file_name"]), f"{output}/centers"
        )
    report = (
        centers.groupBy("file_name", "n_points", *SEARCH_STATISTICS, "objective")
        .agg(count("*").cast("int").alias("n_centers"))
        .withColumns({"k": lit(k), "z": lit(z)})
        .select(
            "file_name",
            "n_points",
            "k",
            "z",
            "n_centers",
            *SEARCH_STATISTICS,
            "objective",
        )
    )
    return _write_results(report, centers, stopwatch, output)


def run_coreset_clustering(
    lines: DataFrame,
    k: int,
    z: int,
    num_shards: int,
    output: str,
    dimension: int | None = None,
    strict: bool = False,
) -> ClusteringResult:
    """Cluster all point files as one dataset with the coreset solver and report a single row."""
    require_budgets(k, z)
    require_integer(1, num_shards=num_shards)
    require_non_empty_string(output=output)
    stopwatch = Stopwatch()
    with stopwatch.phase("reading"):
        validation_result = validate_point_lines(lines, dimension, output, strict)
        counts = validation_result.counts()
        if counts.n_rejected == counts.n_rows:
            raise ValueError("the input holds no points")
        points = validation_result.points().select("point_id", "features")
    with stopwatch.phase("coreset"):
        coreset = materialize(weighted_coreset(points, k, z, num_shards))
    with stopwatch.phase("solving"):
        centers = store(solve_coreset(coreset, k, z), f"{output}/centers")
    with stopwatch.phase("scoring"):
        # IDs only break ties here, so use line numbers to avoid the join that assigns global IDs.
        scoring_points = validation_result.accepted().withColumnRenamed(
            "line_no", "point_id"
        )
        objective = kcenter_objective(scoring_points, centers, z)
    report = summarize_solutions(centers).select(
        lit(counts.n_rows - counts.n_rejected).cast("bigint").alias("n_points"),
        lit(counts.n_rejected).cast("bigint").alias("n_rejected"),
        lit(k).alias("k"),
        lit(z).alias("z"),
        lit(num_shards).alias("num_shards"),
        lit(coreset.count()).cast("bigint").alias("coreset_size"),
        "n_centers",
        *SEARCH_STATISTICS,
        lit(objective).alias("objective"),
    )
    return _write_results(report, centers, stopwatch, output)


def run_cluster_labels(
    points: DataFrame, k: int, z: int, num_shards: int, output: str
) -> DataFrame:
    """Cluster the points and write them partitioned by `is_outlier` and `center_rank`."""
    centers = store(kcenter_outliers(points, k, z, num_shards), f"{output}/centers")
    labeled_points = label_points(points, centers, z)
    return store(labeled_points, f"{output}/points", ["is_outlier", "center_rank"])


def _write_results(
    report: DataFrame, centers: DataFrame, stopwatch: Stopwatch, output: str
) -> ClusteringResult:
    report = store(
        report, f"{output}/report", properties={"seconds": stopwatch.seconds}
    )
    return ClusteringResult(report, centers, stopwatch.seconds)
