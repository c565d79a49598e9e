"""Distributed greedy cover for large point sets, selecting multiple centers per pass.

Selecting a center only affects the balls of candidates within the selection radius plus the
covering radius of it. A candidate that outranks all others within that distance therefore cannot
lose weight before it is selected, so the sequential algorithm would eventually select it too. Each
pass accepts all such local maxima at once. Ball weights of successive centers never increase, so
sorting the accepted centers recovers the selection order. Well-separated clusters take two passes,
and no input takes more than k.

The points are checkpointed once and never rewritten. Each trial holds at most k selected centers,
which every pass broadcasts to determine which points are still uncovered.
"""

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachpoint.functions.grid import JOIN_AXES, cell_indices
from reachpoint.functions.vectors import coordinates, unchecked_distance
from reachpoint.kernels.cover import covering_factor, selection_factor
from reachpoint.operators.balls import BallWeightAggregator
from reachpoint.scale.groups import GROUP_COLUMN
from reachpoint.scale.limits import BROADCAST_VALUES
from reachpoint.scale.lineage import materialize

log = logging.getLogger(__name__)

# A cluster often spans several grid areas, so each pass considers this many per requested center.
_AREAS_PER_PICK = 4
# Estimated number of values in one set's state: a few trials with a few centers each.
_VALUES_PER_SET = 256


@dataclass
class Center:
    """A selected center. The optional fields are populated once its cover is complete."""

    priority: int
    features: list[float]
    ball_weight: int
    point_id: int | None = None
    covered_weight: int | None = None
    uncovered_weight: int | None = None


@dataclass
class Trial:
    """Greedy cover state for one point set at one positive radius."""

    group: dict
    k: int
    radius: float
    picks: list[Center] = field(default_factory=list)

    @property
    def floor(self) -> int:
        """The minimum ball weight a candidate needs to change the selected centers."""
        return self.picks[-1].ball_weight if len(self.picks) == self.k else 1

    def records(self, **extra_fields: object) -> list[dict]:
        """Return one record per selected center, each including `extra_fields`."""
        ranked = enumerate(self.picks)
        return [
            {
                GROUP_COLUMN: self.group,
                "center_rank": rank,
                **vars(center),
                **extra_fields,
            }
            for rank, center in ranked
        ]


@dataclass(frozen=True)
class LargeSets:
    """Distinct checkpointed `rows` of `group`, `priority`, `point_id`, `features` and `weight`."""

    rows: DataFrame
    dimension: int

    def in_batches(self, sets_df: DataFrame) -> Iterator[list[dict]]:
        """Collect `sets_df` (one row per set) in batches whose trials fit the broadcast limit."""
        batch_size = BROADCAST_VALUES.rows(sets_df, _VALUES_PER_SET)
        remaining_df = sets_df
        while (
            batch := remaining_df.orderBy(GROUP_COLUMN)
            .limit(batch_size)
            .toArrow()
            .to_pylist()
        ):
            yield batch
            if len(batch) < batch_size:
                return
            sets_df = materialize(sets_df)
            remaining_df = sets_df.where(
                col(GROUP_COLUMN) > self.table(batch[-1:]).scalar()
            )

    def table(self, records: Sequence[dict], columns_ddl: str = "") -> DataFrame:
        """Create a small DataFrame from `records`, with `group` and the columns in `columns_ddl`."""
        extra_fields = StructType.fromDDL(columns_ddl) if columns_ddl else []
        schema = StructType(
            [self.rows.schema[GROUP_COLUMN], *extra_fields]
        ).toNullable()
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        return self.rows.sparkSession.createDataFrame(arrow_table, schema)

    def cover(self, trials: Sequence[Trial], alpha: float) -> None:
        """Populate each trial's `picks` in place, sharing every pass over the data across trials."""
        active_trials, is_sparse = trials, False
        while active_trials:
            aggregator = BallWeightAggregator(
                *self._live_points(active_trials, alpha), self.dimension, is_sparse
            )
            top_candidates, is_sparse = (
                self._winners(aggregator, active_trials, alpha),
                aggregator.is_sparse,
            )
            active_trials = [
                trial
                for trial, candidates in zip(active_trials, top_candidates)
                if _advance_trial(trial, candidates)
            ]
            log.info(
                "a pass of the greedy cover left %d trials open", len(active_trials)
            )
        if trials:
            self._credit_weights(trials, alpha)

    def _with_distances(self, trials: Sequence[Trial]) -> DataFrame:
        """Join each trial's state to its points and add their `distances` to its centers."""
        trial_states = [
            {
                GROUP_COLUMN: trial.group,
                "trial": trial_id,
                "guess": trial.radius,
                "floor": trial.floor,
                "picked": [center.priority for center in trial.picks],
                "centers": [center.features for center in trial.picks],
            }
            for trial_id, trial in enumerate(trials)
        ]
        columns_ddl = (
            "trial bigint, guess double, floor bigint,"
            " picked array<bigint>, centers array<array<double>>"
        )
        distances = transform(
            "centers",
            lambda center: unchecked_distance("features", center, self.dimension),
        )
        joined_df = self.rows.join(
            broadcast(self.table(trial_states, columns_ddl)), GROUP_COLUMN
        )
        return joined_df.withColumn("distances", distances)

    def _area(self, alpha: float) -> Column:
        """Return each point's grid area, sized so a center affects only its own and adjacent areas."""
        area_width = (
            1.01 * (selection_factor(alpha) + covering_factor(alpha)) * col("guess")
        )
        return array(
            *cell_indices(
                coordinates("features", self.dimension)[:JOIN_AXES], area_width
            )
        )

    def _live_points(
        self, trials: Sequence[Trial], alpha: float
    ) -> tuple[DataFrame, DataFrame]:
        """Return candidates whose ball is not fully covered, and uncovered points with weight > 0."""
        selection = selection_factor(alpha)
        covering = covering_factor(alpha)
        radius = col("guess")
        min_distance = coalesce(array_min("distances"), lit(np.inf))
        ball_columns = [
            "trial",
            (selection * radius).alias("radius"),
            col("priority").alias("point_id"),
        ]
        distances_df = self._with_distances(trials)
        area_hash = xxhash64(self._area(alpha)).alias("area")
        candidates = distances_df.where(
            min_distance >= 0.99 * (covering - selection) * radius
        )
        uncovered_df = distances_df.where(
            (min_distance >= covering * radius) & (col("weight") > 0)
        )
        return (
            candidates.select(*ball_columns, "features", "floor", area_hash),
            uncovered_df.select(
                *ball_columns, "features", "weight", lit(1).alias("copies")
            ),
        )

    def _winners(
        self, aggregator: BallWeightAggregator, trials: Sequence[Trial], alpha: float
    ) -> list[list]:
        """Return ranked (center, area) pairs per trial for the heaviest ball in each top area."""
        top_df = aggregator.area_winners(
            _AREAS_PER_PICK * max(trial.k for trial in trials)
        )
        radius = lit([trial.radius for trial in trials])[col("trial")]
        with_area_df = top_df.withColumn("guess", radius).withColumn(
            "area", self._area(alpha)
        )
        top_candidates = [[] for _ in trials]
        for row in sorted(with_area_df.collect(), key=lambda row: row.place):
            center = Center(row.point_id, row.features, row.ball_weight)
            top_candidates[row.trial].append((center, row.area))
        return top_candidates

    def _credit_weights(self, trials: Sequence[Trial], alpha: float) -> None:
        """Assign each point's weight to the first center that covers it, and look up center ids."""
        cover_flags = transform(
            "distances",
            lambda distance: distance < covering_factor(alpha) * col("guess"),
        )
        center_key_column = when(
            array_contains("picked", col("priority")), struct("priority", "point_id")
        )
        first_cover_position = array_position(cover_flags, True)
        grouped = self._with_distances(trials).groupBy(
            "trial", first_cover_position, center_key_column
        )
        covered = Counter()
        remaining = Counter()
        point_ids = {}
        for trial_id, position, center_key, weight in grouped.agg(
            F.sum("weight")
        ).collect():
            covered[trial_id, position] += weight
            remaining[trial_id] += weight
            if center_key:
                point_ids[trial_id, center_key.priority] = center_key.point_id
        for trial_id, trial in enumerate(trials):
            for position, center in enumerate(trial.picks, 1):
                remaining[trial_id] -= covered[trial_id, position]
                center.point_id = point_ids[trial_id, center.priority]
                center.covered_weight, center.uncovered_weight = (
                    covered[trial_id, position],
                    remaining[trial_id],
                )


def _advance_trial(trial: Trial, candidates: list[tuple[Center, list[int]]]) -> bool:
    """Accept candidates not outranked in an adjacent area; return whether another pass is needed.

    No later center can outrank the top candidate, so the trial is done if it ranks k-th or later.
    """

    def is_adjacent(area: list[int], other_area: list[int]) -> bool:
        return all(abs(a - b) <= 1 for a, b in zip(area, other_area))

    for rank, (center, area) in enumerate(candidates):
        if not any(
            is_adjacent(area, other_area) for _, other_area in candidates[:rank]
        ):
            trial.picks.append(center)
    trial.picks.sort(key=lambda pick: (-pick.ball_weight, pick.priority))
    del trial.picks[trial.k :]
    return bool(candidates) and candidates[0][0] in trial.picks[: trial.k - 1]
