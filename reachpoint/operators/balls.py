"""Compute the exact weight within a radius of each candidate, avoiding pair joins in dense areas.

Candidates are matched to points in nearby grid cells. If all cells are sparse, this is a plain
join. Otherwise each cell is aggregated by bounding box: boxes fully inside a ball contribute their
total weight, and only points in boxes crossing its boundary are checked individually.

When only the highest-weight balls are needed, most candidates are pruned by branch and bound. Both
sides are aggregated into small boxes, giving lower and upper weight bounds for the candidates in
each box. Boxes that cannot qualify are pruned, repeating with finer boxes while worth the cost.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    first,
    greatest,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from reachpoint.arguments import require_non_negative
from reachpoint.functions.grid import (
    JOIN_AXES,
    bounding_box,
    cell_indices,
    cell_join_key,
    explode_nearby_cells,
)
from reachpoint.functions.vectors import coordinates, unchecked_distance
from reachpoint.kernels.arrays import to_matrix
from reachpoint.kernels.balls import ball_bounds, ball_totals
from reachpoint.operators.points import (
    validate_point_tables,
    validated_weight_column,
    aggregate_by_location,
    join_on_location,
)
from reachpoint.scale.groups import (
    map_cogroups,
    get_shuffle_partitions,
    repartition_by_keys,
)
from reachpoint.scale.limits import JOIN_KEY_ROWS, max_cover_rows
from reachpoint.scale.lineage import materialize
from reachpoint.scale.ranking import top_rows
from reachpoint.scale.skew import lookup_join, salt_hot_keys

# Target number of candidates per box in a pruning step.
_BOX_SIZE = 8
# Minimum fan-out per box that justifies a pruning step, and maximum fan-out of one step.
_FEWEST_CHILDREN, _MOST_CHILDREN = 8, 1024
# Subdividing a cell further than this exceeds double precision.
_MAX_GRID_RESOLUTION = 2**52
# Pair throughput of box aggregation relative to a plain join.
_BOX_SPEEDUP = 16

_TOTAL_COLUMNS = ("n_points", "ball_weight")
_BOUND_COLUMNS = ("at_least", "at_most", "on_rim")
_BEST_CANDIDATE_COLUMNS = ("point_id", "features", "ball_weight")
_CANDIDATE_COLUMNS = ["trial", "area", "floor", "point_id"]
_CELL_KEYS = ["trial", "cell"]
_BOX_KEYS = ["trial", "area", "box"]


def ball_weights(candidates: DataFrame, points: DataFrame, radius: float) -> DataFrame:
    """Return each candidate's `n_points` and `ball_weight` over points strictly within `radius`."""
    return _single_trial_aggregator(candidates, points, radius, n_areas=None)


def heaviest_ball(candidates: DataFrame, points: DataFrame, radius: float) -> DataFrame:
    """Return the candidate with the largest `ball_weight`; ties go to the smaller `point_id`."""
    totals = _single_trial_aggregator(candidates, points, radius, n_areas=1)
    return (
        totals.select(*_BEST_CANDIDATE_COLUMNS)
        .orderBy(desc("ball_weight"), "point_id")
        .limit(1)
    )


def _single_trial_aggregator(
    candidates: DataFrame, points: DataFrame, radius: float, n_areas: int | None
) -> DataFrame:
    """Compute ball totals, treating the input as a single trial with a single area."""
    require_non_negative(radius=radius)
    candidates, points, dimension = validate_point_tables(candidates, points)
    candidates = candidates.select("point_id", "features")
    if radius == 0:
        return candidates.withColumns(
            dict.fromkeys(_TOTAL_COLUMNS, lit(0).cast("bigint"))
        )
    trial_columns = dict.fromkeys(["trial", "area", "floor"], lit(0)) | {
        "radius": lit(float(radius))
    }
    points = points.select(
        "point_id", "features", validated_weight_column(points), lit(1).alias("copies")
    )
    aggregator = BallWeightAggregator(
        candidates.withColumns(trial_columns),
        points.withColumns(trial_columns),
        dimension,
    )
    if aggregator.is_sparse:
        return aggregator.totals(n_areas).drop(*trial_columns)
    deduplicated = (
        materialize(
            aggregate_by_location(df, copies=count("*")).withColumns(trial_columns)
        )
        for df in (candidates, points)
    )
    totals = BallWeightAggregator(*deduplicated, dimension).totals(n_areas)
    return join_on_location(
        candidates, totals.select("features", *_TOTAL_COLUMNS), dimension
    )


class BallWeightAggregator:
    """Aggregate point weights around candidates on a shared grid, choosing a plan by cell density.

    Both tables hold distinct validated vectors with a bigint `trial`, the trial's positive `radius`
    and a `point_id`. Points also have a `weight` and a duplicate count, `copies`. Candidates also
    have an `area` and the trial's `floor`, the minimum relevant `ball_weight`. Set `is_sparse` for
    subsets of tables already known to be sparse, to skip recomputing cell statistics.
    """

    def __init__(
        self,
        candidates: DataFrame,
        points: DataFrame,
        dimension: int,
        is_sparse: bool = False,
    ):
        self._dimension = dimension
        self._position = coordinates("features", dimension)
        cell_key = cell_join_key(self._position, _cell_side()).alias("cell")
        self._candidates = candidates
        self._points = points.withColumn("cell", cell_key)
        self.is_sparse = is_sparse
        if is_sparse:
            return
        cell_counts = (
            candidates.select("trial", cell_key, lit(False).alias("is_point"))
            .union(points.select("trial", cell_key, lit(True)))
            .groupBy(*_CELL_KEYS)
            .agg(count("*").alias("size"), count_if("is_point").alias("n_points"))
        )
        n_neighbours = col("n_points") * 2.0 ** min(dimension, JOIN_AXES)
        cost = _effort(col("size") - col("n_points"), n_neighbours)
        stats = cell_counts.agg(
            F.sum("size"), F.max("size"), approx_count_distinct("trial"), *cost
        )
        n_rows, max_cell_size, n_trials, *self._effort = stats.fillna(0).first()

        max_key_rows = JOIN_KEY_ROWS.rows(points)
        # Allow a join a few distance checks per row, or all pairs of one full key per partition.
        self._budget = max_key_rows * max(
            n_rows / _BOX_SPEEDUP, get_shuffle_partitions(points) * max_key_rows
        )
        self._bins_per_trial = 1 + n_rows // (max(n_trials, 1) * max_key_rows)
        self.is_sparse = (
            max_cell_size <= max_key_rows and self._effort[0] <= self._budget
        )

    def totals(self, n_areas: int | None) -> DataFrame:
        """Return exact totals per candidate. With `n_areas`, non-qualifying ones may be pruned."""
        candidates = self._candidates if n_areas is None else self._contenders(n_areas)
        return _with_sums(candidates, self._shares(candidates), _TOTAL_COLUMNS)

    def area_winners(self, n_areas: int) -> DataFrame:
        """Return the best candidate in each of a trial's top `n_areas` areas, ranked by `place`.

        Assumes that each trial has a positive `floor`.
        """
        if self.is_sparse:
            position = array(*map(first, self._position)).alias("features")
            weight = F.sum("ball_weight").alias("ball_weight")
            totals = (
                self._shares(self._candidates)
                .groupBy(*_CANDIDATE_COLUMNS)
                .agg(position, weight)
            )
        else:
            totals = self.totals(n_areas)
        best_per_area = (
            totals.where("ball_weight >= floor")
            .groupBy("trial", "area")
            .agg(
                F.max(struct(_merit("ball_weight"), *_BEST_CANDIDATE_COLUMNS)).alias(
                    "best"
                )
            )
            .select("trial", *(f"best.{name}" for name in _BEST_CANDIDATE_COLUMNS))
        )
        order = [desc("ball_weight"), "point_id"]
        return top_rows(best_per_area, order, n_areas, "place", by=["trial"])

    def _shares(self, candidates: DataFrame) -> DataFrame:
        """Return partial aggregates that sum to each candidate's totals."""
        probes = self._probes(candidates, "features", "features")
        points = self._points.select(*_CELL_KEYS, "features", "copies", "weight")
        if not self.is_sparse:
            return self._by_boxes(probes, points, _exact_totals, _TOTAL_COLUMNS)
        points = points.toDF(*_CELL_KEYS, "other", *_TOTAL_COLUMNS)
        pairs = repartition_by_keys(probes, _CELL_KEYS).join(
            repartition_by_keys(points, _CELL_KEYS).hint("merge"), _CELL_KEYS
        )
        distance = unchecked_distance("features", "other", self._dimension)
        return pairs.where(distance < col("radius"))

    def _contenders(self, n_areas: int) -> DataFrame:
        """Return the candidates that could rank first in one of the top `n_areas` areas."""
        if self.is_sparse:
            return self._candidates
        candidates, (n_checks, box_size), resolution = (
            self._candidates,
            self._effort,
            1.0,
        )
        while (
            n_checks > _BOX_SPEEDUP * self._budget
            and box_size >= _FEWEST_CHILDREN * _BOX_SIZE
        ):
            resolution *= min(box_size / _BOX_SIZE, _MOST_CHILDREN) ** (
                1 / self._dimension
            )
            if resolution > _MAX_GRID_RESOLUTION:
                break
            box_key = xxhash64(*cell_indices(self._position, _cell_side() / resolution))
            candidates = candidates.withColumn("box", box_key)
            boxes = self._bounded_boxes(
                candidates, self._points.withColumn("box", box_key)
            )
            boxes = materialize(_prune_boxes(boxes, n_areas))
            candidates = materialize(
                lookup_join(candidates, boxes.select(*_BOX_KEYS), _BOX_KEYS)
            )
            n_checks, box_size = (
                boxes.agg(*_effort(col("size"), col("on_rim"))).fillna(0).first()
            )
        return candidates

    def _bounded_boxes(self, candidates: DataFrame, points: DataFrame) -> DataFrame:
        """Return each candidate box with its ball weight bounds, `at_least` and `at_most`."""
        box_aggs = count("*").alias("size"), *bounding_box(self._position)
        min_id = F.min("point_id").alias("point_id")
        weight = F.sum("weight").alias("weight")
        boxes = materialize(
            candidates.groupBy(*_BOX_KEYS, "radius", "floor").agg(min_id, *box_aggs)
        )
        point_boxes = materialize(
            points.groupBy(*_CELL_KEYS, "box").agg(weight, *box_aggs)
        )
        partial_bounds = self._by_boxes(
            self._probes(boxes, "low", "high"), point_boxes, _bounds, _BOUND_COLUMNS
        )
        return materialize(_with_sums(boxes, partial_bounds, _BOUND_COLUMNS))

    def _probes(self, df: DataFrame, low: str, high: str) -> DataFrame:
        """Explode each candidate or candidate box into one row per cell within its radius."""
        corners = coordinates(low, self._dimension), coordinates(high, self._dimension)
        df = df.select(*dict.fromkeys([*_CANDIDATE_COLUMNS, "radius", low, high]))
        return explode_nearby_cells(df, "cell", *corners, col("radius"), _cell_side())

    def _by_boxes(
        self,
        probes: DataFrame,
        targets: DataFrame,
        kernel: Callable,
        sum_columns: Sequence[str],
    ) -> DataFrame:
        """Compute partial `sum_columns` per probe, binning small cells into one `kernel` call."""
        dimension = self._dimension
        bin_key = pmod(xxhash64("cell"), self._bins_per_trial)
        probes = probes.drop("area", "floor")
        binned = (df.withColumn("cell", bin_key) for df in (probes, targets))
        probes, targets, keys = salt_hot_keys(
            *binned, _CELL_KEYS, max_cover_rows(probes, dimension)
        )

        def aggregate_bin(bin_probes: pa.Table, bin_targets: pa.Table) -> dict:
            # Deduplicate probes, which repeat when several of their cells hash to the same bin.
            ids, indices = np.unique(bin_probes["point_id"], return_index=True)
            sums = kernel(
                bin_probes.take(indices),
                bin_targets,
                bin_probes["radius"][0].as_py(),
                dimension,
            )
            return {"point_id": ids, **dict(zip(sum_columns, sums, strict=True))}

        schema = ", ".join(f"{name} bigint" for name in ("point_id", *sum_columns))
        return map_cogroups(probes, targets, keys, aggregate_bin, schema)


def _exact_totals(
    probes: pa.Table, points: pa.Table, radius: float, dimension: int
) -> np.ndarray:
    centers, vectors = (
        to_matrix(table["features"], dimension) for table in (probes, points)
    )
    measures = np.column_stack([points["copies"], points["weight"]])
    return ball_totals(centers, vectors, measures, radius).T


def _bounds(
    probes: pa.Table, boxes: pa.Table, radius: float, dimension: int
) -> list[np.ndarray]:
    corners = probes["low"], probes["high"], boxes["low"], boxes["high"]
    measures = np.column_stack([boxes["weight"], boxes["size"]])
    contained, intersecting = ball_bounds(
        *(to_matrix(corner, dimension) for corner in corners), measures, radius
    )
    return [contained[:, 0], intersecting[:, 0], intersecting[:, 1] - contained[:, 1]]


def _with_sums(
    df: DataFrame, partial_sums: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    totals = partial_sums.groupBy("trial", "point_id").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    return df.join(totals, ["trial", "point_id"], "left").fillna(0, list(sum_columns))


def _prune_boxes(boxes: DataFrame, n_areas: int) -> DataFrame:
    """Keep boxes whose upper bound meets the area's best lower bound, trial cutoff and `floor`."""
    area_bounds = boxes.groupBy("trial", "area").agg(
        F.max(_merit("at_least")).alias("lead")
    )
    ranked = top_rows(area_bounds, [desc("lead")], n_areas, "place", by=["trial"])
    cutoffs = ranked.where(col("place") == n_areas).select(
        "trial", col("lead").alias("cut")
    )
    joined = lookup_join(
        boxes, area_bounds.join(cutoffs, "trial", "left"), ["trial", "area"]
    )
    return joined.where(_merit("at_most") >= greatest("lead", "cut")).where(
        "at_most >= floor"
    )


def _cell_side() -> Column:
    """Return the cell side length, chosen so that a ball intersects at most two cells per axis."""
    return 2 * col("radius")


def _effort(n_candidates: Column, n_neighbours: Column) -> tuple[Column, Column]:
    """Estimate the number of distance checks and the mean box size weighted by neighbour count."""
    n_checks = F.sum(n_candidates.cast("double") * n_neighbours)
    return n_checks.alias("checks"), try_divide(n_checks, F.sum(n_neighbours)).alias(
        "box_size"
    )


def _merit(weight_column: str) -> Column:
    """Return a sort key that is greater for a higher weight and, on ties, for a smaller id."""
    return struct(
        col(weight_column).alias("weight"), bitwise_not("point_id").alias("precedence")
    )
