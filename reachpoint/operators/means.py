"""k-means and trimmed k-means, for comparison with a k-center solution.

Each Lloyd iteration is a single aggregation over all points that returns one row per center.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, pmod, sqrt, when, xxhash64

from reachpoint.arguments import require_integer, require_fraction
from reachpoint.functions.vectors import coordinates
from reachpoint.kernels.arrays import to_matrix
from reachpoint.operators.assignment import assign_to_vectors
from reachpoint.operators.points import validate_point_tables, with_dimension
from reachpoint.operators.scoring import mark_outliers
from reachpoint.scale.bounded import collect_if_small, create_local_dataframe

# Center shifts are rounded to this many bits relative to the cluster's RMS distance. Summation
# order across tasks affects only lower bits, so reruns produce the same centers.
_MOVE_BITS = 20
_CLUSTER_SCHEMA = (
    "center_rank int, features array<double>, n_members bigint, n_outliers bigint,"
    " squared_error double"
)


@dataclass(frozen=True)
class _Clusters:
    """Per-cluster statistics for a set of centers, computed in one pass over the points."""

    centers: np.ndarray
    n_members: np.ndarray
    n_outliers: np.ndarray
    squared_error: np.ndarray
    member_sums: np.ndarray

    @classmethod
    def measure(cls, points: DataFrame, centers: np.ndarray, z: int) -> "_Clusters":
        labelled_df = mark_outliers(assign_to_vectors(points, centers), z)
        is_member = ~col("is_outlier")
        sum_columns = [col("distance") ** 2, *coordinates("features", centers.shape[1])]
        cluster_stats = labelled_df.groupBy("center_rank").agg(
            count_if(is_member),
            count_if(~is_member),
            *(F.sum(when(is_member, column).otherwise(0.0)) for column in sum_columns),
        )
        totals = np.zeros((len(centers), 2 + len(sum_columns)))
        for rank, *values in cluster_stats.collect():
            totals[rank] = values
        return cls(
            centers, *totals[:, :2].T.astype(np.int64), totals[:, 2], totals[:, 3:]
        )

    @property
    def cost(self) -> float:
        return self.squared_error.sum()

    def moves(self) -> np.ndarray:
        """Return the rounded shift from each center to the mean of its members."""
        shifts = np.zeros_like(self.centers)
        nonzero_error = self.squared_error > 0
        counts = self.n_members[nonzero_error, None]
        rms_distance = np.sqrt(self.squared_error[nonzero_error, None] / counts)
        resolution = np.ldexp(1.0, np.frexp(rms_distance)[1] - _MOVE_BITS)
        exact_shifts = (
            self.member_sums[nonzero_error] / counts - self.centers[nonzero_error]
        )
        shifts[nonzero_error] = np.rint(exact_shifts / resolution) * resolution
        return shifts

    def gain(self) -> float:
        """Return the cost reduction from shifting the centers, assuming no point is reassigned."""
        return self.n_members @ np.square(self.moves()).sum(axis=1)


def trimmed_kmeans(
    points: DataFrame, centers: DataFrame, z: int, tolerance: float = 0.005
) -> DataFrame:
    """Run k-means from the given `centers`, ignoring the `z` farthest points in each iteration.

    Stops once the relative decrease in total `squared_error` from another iteration would be at
    most `tolerance`. Each returned center also has its `n_members` and `n_outliers`.
    """
    require_integer(0, z=z)
    require_fraction(tolerance=tolerance)
    points, initial_centers = _prepare_inputs(points, centers)
    clusters = (
        _iterate_until_converged(points, initial_centers, z, tolerance)
        if len(initial_centers)
        else None
    )
    return _clusters_to_dataframe(points, clusters, initial_centers.shape[1])


def kmeans(
    points: DataFrame, centers: DataFrame, k: int, tolerance: float = 0.005
) -> DataFrame:
    """Run standard k-means from the given `centers`, first extending them to `k` with k-means++.

    The cost never exceeds that of the given centers. No cluster is left empty, so fewer than `k`
    are returned only if there are fewer than `k` distinct vectors.
    """
    require_integer(1, k=k)
    require_fraction(tolerance=tolerance)
    points, initial_centers = _prepare_inputs(points, centers)
    clusters, active_centers = None, initial_centers
    while len(active_centers) and (
        clusters is None or len(active_centers) < len(clusters.centers)
    ):
        clusters = _iterate_until_converged(
            points, _add_kmeans_pp_centers(points, active_centers, k), 0, tolerance
        )
        active_centers = clusters.centers[clusters.n_members > 0]
    return _clusters_to_dataframe(points, clusters, initial_centers.shape[1]).drop(
        "n_outliers"
    )


def _prepare_inputs(
    points: DataFrame, centers: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    points, centers, dimension = validate_point_tables(points, centers)
    local_centers = collect_if_small(
        centers.select("center_rank", "features"), dimension
    )
    if local_centers is None:
        raise ValueError("k-means needs centers that fit the broadcast limit")
    initial_centers = to_matrix(
        local_centers.sort_by("center_rank")["features"], dimension
    )
    return points.select("point_id", "features"), initial_centers


def _iterate_until_converged(
    points: DataFrame, centers: np.ndarray, z: int, tolerance: float
) -> _Clusters:
    clusters = _Clusters.measure(points, centers, z)
    while clusters.gain() > tolerance * clusters.cost:
        updated_clusters = _Clusters.measure(
            points, clusters.centers + clusters.moves(), z
        )
        if updated_clusters.cost >= clusters.cost:
            break
        clusters = updated_clusters
    return clusters


def _add_kmeans_pp_centers(
    points: DataFrame, centers: np.ndarray, k: int
) -> np.ndarray:
    """Add centers sampled from all points in proportion to squared distance (k-means++).

    Sampling uses exponential keys derived from hashed ids, so reruns select the same points.
    """
    while len(centers) < k:
        uniform = (pmod(xxhash64("point_id", lit(len(centers))), 2**52) + 0.5) / 2**52
        sampling_key = sqrt(-log(uniform)) / col("distance")
        candidates = assign_to_vectors(points, centers).where("distance > 0")
        if (
            sampled_row := candidates.orderBy(sampling_key, "point_id").first()
        ) is None:
            break
        centers = np.vstack([centers, sampled_row.features])
    return centers


def _clusters_to_dataframe(
    points: DataFrame, clusters: _Clusters | None, dimension: int
) -> DataFrame:
    rows = []
    if clusters is not None:
        columns = (
            clusters.centers,
            clusters.n_members,
            clusters.n_outliers,
            clusters.squared_error,
        )
        rows = zip(
            range(len(clusters.centers)), *(column.tolist() for column in columns)
        )
    return with_dimension(
        create_local_dataframe(points.sparkSession, rows, _CLUSTER_SCHEMA), dimension
    )
