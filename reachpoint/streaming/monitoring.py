"""Monitor a stream of points against deployed centers.

Periods are based on `logged_at`. Late-arriving points update their period regardless of the delay.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    isnotnull,
    lit,
    sort_array,
)

from reachpoint.arguments import require_integer, require_non_negative
from reachpoint.functions.periods import hour_start, period_start
from reachpoint.operators.assignment import assign_nearest
from reachpoint.operators.points import validate_points, with_dimension
from reachpoint.operators.scoring import rank_farthest
from reachpoint.sources.stored import AppendTable, KeyedTable
from reachpoint.sources.text import (
    accepted_lines,
    number_lines,
    parse_point_lines,
    rejected_lines,
)
from reachpoint.streaming.job import StreamJob


class CenterMonitor(StreamJob):
    """Base class for jobs that score points against a fixed, non-empty table of centers."""

    def __init__(self, spark: SparkSession, output: str, centers: DataFrame):
        if centers.isEmpty():
            raise ValueError("there are no centers to monitor")
        super().__init__(spark, output)
        self.centers, self.dimension = validate_points(centers)

    def assign_dated(self, batch: DataFrame) -> DataFrame:
        return assign_nearest(batch.where(isnotnull("logged_at")), self.centers)


class CenterLoad(CenterMonitor):
    """Track hourly `n_points` and `max_distance` for the points nearest to each center."""

    def __init__(self, spark: SparkSession, output: str, centers: DataFrame):
        super().__init__(spark, output, centers)
        self.hours = KeyedTable(spark, f"{output}/hours", ["hour_start", "center_rank"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        hourly_load = (
            self.assign_dated(batch)
            .groupBy(hour_start("logged_at").alias("hour_start"), "center_rank")
            .agg(count("*").alias("n_points"), F.max("distance").alias("max_distance"))
        )
        self.hours.accumulate(
            hourly_load,
            batch_id,
            n_points=F.sum("n_points"),
            max_distance=F.max("max_distance"),
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class WeeklyObjective(CenterMonitor):
    """Track each week's `n_points` and exact `objective`, storing only its top z+1 distances."""

    def __init__(self, spark: SparkSession, output: str, centers: DataFrame, z: int):
        require_integer(0, z=z)
        super().__init__(spark, output, centers)
        self.z = z
        self.weeks = KeyedTable(spark, f"{output}/weeks", ["week_start"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        week_start = period_start("logged_at", "week").alias("week_start")
        assigned = self.assign_dated(batch).select(week_start, "point_id", "distance")
        counts = assigned.groupBy("week_start").agg(count("*").alias("n_points"))
        top_distances = (
            rank_farthest(assigned, self.z + 1, ["week_start"])
            .groupBy("week_start")
            .agg(self._largest_of(collect_list("distance")).alias("largest"))
        )
        self.weeks.accumulate(
            counts.join(top_distances, "week_start"),
            batch_id,
            n_points=F.sum("n_points"),
            largest=self._largest_of(flatten(collect_list("largest"))),
        )

    def result(self) -> DataFrame:
        objective = coalesce(get("largest", self.z), lit(0.0)).alias("objective")
        return self.weeks.read().select("week_start", "n_points", objective)

    def _largest_of(self, distances: Column) -> Column:
        return F.slice(sort_array(distances, asc=False), 1, self.z + 1)


class OutlierAlerts(CenterMonitor):
    """Parse raw point lines and alert on each point with no center strictly within `radius`."""

    def __init__(
        self, spark: SparkSession, output: str, centers: DataFrame, radius: float
    ):
        require_non_negative(radius=radius)
        super().__init__(spark, output, centers)
        self.radius = radius
        self.alerts = AppendTable(spark, f"{output}/alerts")
        self.rejected = AppendTable(spark, f"{output}/rejected")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_point_lines(number_lines(batch), self.dimension)
        points = with_dimension(accepted_lines(parsed), self.dimension)
        assigned = assign_nearest(points, self.centers)
        self.alerts.append(assigned.where(col("distance") >= self.radius), batch_id)
        self.rejected.append(rejected_lines(parsed), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("features")
