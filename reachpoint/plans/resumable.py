"""A direct radius search that checkpoints its progress and can resume after any guess."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reachpoint.arguments import require_budgets, require_integer
from reachpoint.kernels.cover import should_double_radius
from reachpoint.operators.cover import CENTER_SCHEMA, PointSets
from reachpoint.operators.large_cover import LargeSets, Trial
from reachpoint.operators.points import validate_points, with_dimension
from reachpoint.operators.radius_search import initial_radius
from reachpoint.scale.bounded import create_local_dataframe
from reachpoint.scale.groups import GROUP_COLUMN, GLOBAL_GROUP_KEY
from reachpoint.sources.stored import AppendTable, SnapshotTable, content_digest

_GUESS_COLUMNS = (
    "guess int, radius double, n_centers int, n_uncovered bigint, accepted boolean"
)


class ResumableSearch:
    """Logs each completed guess to `output/guesses` and writes the solution to `output/centers`.

    Unlike `kcenter_outliers_direct`, it also evaluates guesses known to be infeasible, since every
    guess is logged. An existing log for different budgets or points is rejected.
    """

    def __init__(self, points: DataFrame, k: int, z: int, output: str):
        require_budgets(k, z)
        self._points = validate_points(points)[0].select("point_id", "features")
        self._k, self._z = k, z
        self._parameters = {"k": k, "z": z, "points": content_digest(self._points)}
        self.guesses = AppendTable(points.sparkSession, f"{output}/guesses")
        self.centers = SnapshotTable(points.sparkSession, f"{output}/centers")
        self.guesses.require_properties(self._parameters)

    def run(self, guesses_at_once: int = 8) -> DataFrame:
        """Resume after the last logged guess, run until one is accepted, and return the full log.

        Guesses in the same batch share Spark jobs, so they complete and are logged together.
        """
        require_integer(1, guesses_at_once=guesses_at_once)
        if self._points.isEmpty():
            return create_local_dataframe(self.guesses.spark, [], _GUESS_COLUMNS)
        if self.guesses.exists:
            last_row = self.guesses.read().orderBy(desc("guess")).first()
            guess_number, radius, accepted = (
                last_row.guess + 1,
                2 * last_row.radius,
                last_row.accepted,
            )
        else:
            initial_row = initial_radius(self._points, self._k, self._z).first()
            guess_number, radius, accepted = 1, initial_row.initial_radius, False
        point_sets = None if accepted else PointSets.of(self._points, by=()).large
        while not accepted:
            if guess_number > 1 and not should_double_radius(radius / 2):
                raise OverflowError("the distances of these points do not fit a double")
            radii = [radius * 2**exponent for exponent in range(guesses_at_once)]
            accepted = self._try_guesses(point_sets, guess_number, radii)
            guess_number, radius = guess_number + guesses_at_once, 2 * radii[-1]
        return self.guesses.read()

    def _try_guesses(
        self, point_sets: LargeSets, first_guess: int, radii: list[float]
    ) -> bool:
        """Evaluate `radii`, log up to the first accepted guess, and return whether there is one."""
        # The radius is 0 only for a single distinct vector, which any positive radius covers.
        trials = [Trial(GLOBAL_GROUP_KEY, self._k, radius or 1.0) for radius in radii]
        point_sets.cover(trials, alpha=0)
        guess_rows = []
        for guess_number, (radius, trial) in enumerate(zip(radii, trials), first_guess):
            n_uncovered = trial.picks[-1].uncovered_weight
            guess_rows.append(
                (
                    guess_number,
                    radius,
                    len(trial.picks),
                    n_uncovered,
                    accepted := n_uncovered <= self._z,
                )
            )
            # Write the centers first, so they always exist once a guess is logged as accepted.
            if accepted:
                centers = point_sets.table(trial.records(), CENTER_SCHEMA).drop(
                    GROUP_COLUMN
                )
                self.centers.replace(
                    with_dimension(centers, point_sets.dimension), guess_number
                )
                break
        guesses_df = create_local_dataframe(
            self.guesses.spark, guess_rows, _GUESS_COLUMNS
        )
        self.guesses.append(guesses_df, first_guess, self._parameters)
        return accepted
