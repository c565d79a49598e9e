"""A k-center model that fits centers and an outlier threshold, then scores new points."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reachpoint.operators.assignment import assign_nearest
from reachpoint.operators.kcenter import kcenter_outliers
from reachpoint.operators.scoring import kcenter_objective
from reachpoint.scale.lineage import materialize
from reachpoint.sources.stored import SnapshotTable, store


@dataclass(frozen=True)
class KCenterModel:
    """The coreset solver's centers, with their objective on the training points as `threshold`."""

    centers: DataFrame
    threshold: float
    k: int
    z: int
    num_shards: int

    @classmethod
    def fit(cls, points: DataFrame, k: int, z: int, num_shards: int) -> "KCenterModel":
        centers = materialize(kcenter_outliers(points, k, z, num_shards))
        if centers.isEmpty():
            raise ValueError("there are no training points")
        return cls(centers, kcenter_objective(points, centers, z), k, z, num_shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KCenterModel":
        table = SnapshotTable(spark, path)
        return cls(table.read(), **table.properties)

    def save(self, path: str) -> None:
        """Save the centers, threshold and parameters in a single write to keep them consistent."""
        properties = {
            name: value for name, value in vars(self).items() if name != "centers"
        }
        store(self.centers, path, properties=properties)

    def score(self, points: DataFrame) -> DataFrame:
        """Add `center_rank`, `distance`, `threshold` and `is_outlier` (`distance > threshold`)."""
        return assign_nearest(points, self.centers).withColumns(
            {
                "threshold": lit(self.threshold),
                "is_outlier": col("distance") > self.threshold,
            }
        )
