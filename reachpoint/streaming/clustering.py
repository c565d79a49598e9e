"""Cluster an unbounded stream of points using a fixed-size weighted summary.

The summary follows the doubling algorithm (Charikar, Chekuri, Feder and Motwani, 1997), applied to
whole micro-batches. Its rows are more than a `separation` t apart, and every processed point is
within 2t of its representative row. Each batch is first reduced per partition, without a shuffle,
which displaces a point by some error e. If e exceeds t, or too many rows remain after the merge, t
at least doubles, so the sum of all earlier displacements stays below the new one. Either condition
implies that size+1 points are far apart. This bounds t by four times, and the error by eight times,
the optimal radius for `size` centers.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from reachpoint.arguments import require_budgets, require_integer
from reachpoint.kernels.arrays import coalesce_batches, to_matrix, to_vectors
from reachpoint.kernels.cover import smallest_distance
from reachpoint.kernels.traversal import Assignment, greedy_net
from reachpoint.operators.assignment import assign_nearest
from reachpoint.operators.points import as_centers, validate_points, with_dimension
from reachpoint.operators.refinement import solve_summary
from reachpoint.scale.bounded import create_local_dataframe
from reachpoint.scale.groups import map_small_table
from reachpoint.scale.lineage import materialize
from reachpoint.sources.stored import SnapshotTable
from reachpoint.streaming.job import StreamJob

_WEIGHTED_POINT_COLUMNS = "point_id bigint, features array<double>, weight bigint"
_PICK_COLUMNS = f"{_WEIGHTED_POINT_COLUMNS}, max_error double"
_SUMMARY_COLUMNS = f"{_WEIGHTED_POINT_COLUMNS}, separation double"
# Size of the solver's summary, as a multiple of the minimum coreset size.
_SUMMARY_SIZE_FACTOR = 8
# Sizes of a block of points and of a sample of candidates, as multiples of the summary size.
_BLOCK_OVERSIZE, _PORTION_OVERSIZE = 256, 32


class StreamCoreset(StreamJob):
    """Maintain a coreset of at most `size` distinct weighted points for the whole stream."""

    def __init__(self, spark: SparkSession, output: str, size: int):
        require_integer(1, size=size)
        super().__init__(spark, output)
        self.size = size
        self.summary = SnapshotTable(spark, f"{output}/summary")
        self.summary.require_properties({"size": size})

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(col("point_id").cast("bigint"), "features")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not self.summary.has(batch_id):
            self.summary.replace(
                self._merged_with(batch), batch_id, {"size": self.size}
            )

    def result(self) -> DataFrame:
        return self.summary.read().drop("separation")

    def _merged_with(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch to weighted candidates and merge them into the summary.

        In each iteration, one task merges a random sample of the candidates, then all tasks filter
        out those the summary covers. This shrinks the candidate set by roughly the ratio of the
        sample size to the summary size.
        """
        batch, dimension = validate_points(batch)
        shape_kwargs = {"size": self.size, "dimension": dimension}
        candidates = batch.mapInArrow(
            partial(_reduce_blocks, **shape_kwargs), _PICK_COLUMNS
        )
        empty_summary = create_local_dataframe(self.spark, [], _SUMMARY_COLUMNS)
        summary = self.summary.read() if self.summary.exists else empty_summary
        for iteration in itertools.count():
            candidates = materialize(candidates)
            n_candidates, max_error = candidates.agg(
                count("*"), F.max("max_error")
            ).first()
            n_buckets = max(
                1, math.ceil(n_candidates / (_PORTION_OVERSIZE * self.size))
            )
            is_sampled = pmod(xxhash64("point_id", lit(iteration)), n_buckets) == 0
            sample = candidates.where(is_sampled).withColumn(
                "max_error", lit(max_error).cast("double")
            )
            combined = summary.unionByName(sample, allowMissingColumns=True)
            summary = map_small_table(
                combined, partial(_merge, **shape_kwargs), _SUMMARY_COLUMNS
            )
            summary = with_dimension(summary, dimension)
            if n_buckets == 1:
                return summary
            summary, candidates = _merge_into_summary(
                materialize(summary), candidates.where(~is_sampled)
            )


class StreamKCenter(StreamCoreset):
    """Recompute up to `k` centers with `z` outliers for the whole stream after every batch."""

    def __init__(self, spark: SparkSession, output: str, k: int, z: int):
        require_budgets(k, z)
        super().__init__(spark, output, _SUMMARY_SIZE_FACTOR * (k + z + 1))
        self.k, self.z = k, z
        self.centers = SnapshotTable(spark, f"{output}/centers")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(batch, batch_id)
        summary = super().result()
        n_points = summary.agg(F.sum("weight")).scalar()
        centers = solve_summary(summary, self.k, self.z).withColumn(
            "n_points", n_points
        )
        self.centers.replace(centers, batch_id)

    def result(self) -> DataFrame:
        return self.centers.read()


def _merge_into_summary(
    summary: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add each candidate's weight to its nearest summary row if it is within `separation`.

    Return the updated summary and the uncovered candidates.
    """
    if (first_row := summary.first()) is None:
        return summary, candidates
    assigned = materialize(assign_nearest(candidates, as_centers(summary)))
    is_covered = col("distance") <= first_row.separation
    weight_deltas = (
        assigned.where(is_covered)
        .groupBy("center_rank")
        .sum("weight")
        .toDF("point_id", "gain")
    )
    updated_weight = col("weight") + coalesce("gain", lit(0))
    return (
        summary.join(weight_deltas, "point_id", "left")
        .withColumn("weight", updated_weight)
        .drop("gain"),
        assigned.where(~is_covered).select(*candidates.columns),
    )


def _reduce_blocks(
    batches: Iterator[pa.RecordBatch], size: int, dimension: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each block of a partition to up to `size` weighted candidates with its `max_error`."""
    for block in coalesce_batches(batches, _BLOCK_OVERSIZE * size):
        assignment = Assignment(to_matrix(block["features"], dimension))
        selected_rows = [row for row, _ in assignment.traverse(size)]
        yield pa.record_batch(
            {
                "point_id": block["point_id"].to_numpy()[selected_rows],
                "features": to_vectors(assignment.points[selected_rows]),
                "weight": np.bincount(assignment.owner),
                "max_error": np.full(len(selected_rows), assignment.distance.max()),
            }
        )


def _merge(table: pa.Table, size: int, dimension: int) -> dict:
    """Merge existing summary rows (`separation` set) with new candidates (`max_error` set)."""
    # Sort existing rows first so that none is reassigned unless the separation grows.
    table = table.sort_by(
        [
            ("separation", "ascending"),
            ("weight", "descending"),
            ("point_id", "ascending"),
        ]
    )
    points = to_matrix(table["features"], dimension)
    separation, max_error = (
        pc.max(table[name]).as_py() or 0.0 for name in ("separation", "max_error")
    )
    if max_error > separation:
        separation = max(2 * separation, max_error)
    while True:
        net = greedy_net(points, np.nextafter(separation, np.inf))
        selected_rows = list(itertools.islice(net, size + 1))
        if len(selected_rows) <= size:
            break
        separation = max(2 * separation, smallest_distance(points[selected_rows]))
    return {
        "point_id": table["point_id"].to_numpy()[selected_rows],
        "features": to_vectors(points[selected_rows]),
        "weight": Assignment(points)
        .add(*points[selected_rows])
        .totals(table["weight"].to_numpy()),
        "separation": np.full(len(selected_rows), separation),
    }
