"""Size limits for a single task or broadcast.

Limits never drop rows or change an exact result. Each is the threshold at which an operator
switches from its cheapest plan to one that distributes the same work across more tasks. Set
`spark.reachpoint.<name>` on the session to tune a limit for your executors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A size threshold that can be overridden in the session config."""

    name: str
    default: int

    @property
    def setting(self) -> str:
        return f"spark.reachpoint.{self.name}"

    def rows(self, df: DataFrame, values_per_row: int = 1) -> int:
        """Return the limit as a row count, using the session config of `df`."""
        max_values = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        return max(1, max_values // values_per_row)


# Max values (rows times columns or coordinates) in a table that is collected or broadcast.
BROADCAST_VALUES = Limit("broadcastValues", 2**18)
# Max values per group that a task holds in memory for roughly linear-time work.
TASK_VALUES = Limit("taskValues", 2**21)
# Max points per set for a single-task greedy cover, which is quadratic in the worst case.
COVER_POINTS = Limit("coverPoints", 2**16)
# Max rows per join key on either side before the key is salted or its grid cell is refined.
JOIN_KEY_ROWS = Limit("joinKeyRows", 2**12)
# Max N for a top-N that Spark keeps in a per-task heap; larger N uses a range-partitioned sort.
TOP_ROWS = Limit("topRows", 999)


def max_cover_rows(points: DataFrame, dimension: int) -> int:
    """Return the maximum number of points one task can hold in memory and compare pairwise."""
    return min(COVER_POINTS.rows(points), TASK_VALUES.rows(points, dimension))
