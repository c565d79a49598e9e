"""Tables that are updated incrementally, batch by batch, without reprocessing earlier input."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, hll_union_agg, isnull, lit

from reachpoint.functions.periods import day_of, period_start
from reachpoint.functions.vectors import location_keys, vector_from_keys
from reachpoint.operators.coreset import farthest_first
from reachpoint.operators.points import (
    validate_points,
    aggregate_by_location,
    with_dimension,
)
from reachpoint.operators.popularity import filter_purchases
from reachpoint.operators.sketches import build_monthly_sketches, roll_up_sketches
from reachpoint.sources.stored import (
    AppendTable,
    NamedBatch,
    KeyedTable,
    content_digest,
)

_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def iter_calendar_batches(
    df: DataFrame, time_col: str, period: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a named batch per month, quarter or year of `time_col`, oldest first, nulls last.

    Each batch is a range filter on `time_col`, which allows predicate pushdown. Merging a period
    again after it has changed is an error, so give late-arriving rows their own batch name.
    """
    period_rows = (
        df.select(period_start(time_col, period).cast("string")).distinct().collect()
    )
    period_starts = {start for (start,) in period_rows}
    for start in sorted(period_starts - {None}):
        lower, upper = (
            add_months(lit(start), months).cast(df.schema[time_col].dataType)
            for months in (0, _MONTHS_PER_PERIOD[period])
        )
        yield f"{period} of {start}", df.where(
            (col(time_col) >= lower) & (col(time_col) < upper)
        )
    if None in period_starts:
        yield "undated", df.where(isnull(time_col))
    if not period_starts:
        yield "empty", df


class IncrementalTable(ABC):
    """A keyed table into which each named batch is merged exactly once."""

    table: KeyedTable

    def merge(self, df: DataFrame, batch: str) -> None:
        """Merge one batch idempotently. Reusing a batch name with different rows is an error."""
        named_batch = NamedBatch(batch, content_digest(df))
        if not self.table.has(named_batch):
            self._merge(df, named_batch)

    def merge_all(self, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
        """Merge all uncommitted batches and return the stored table."""
        for batch, df in batches:
            self.merge(df, batch)
        return self.read()

    @abstractmethod
    def _merge(self, df: DataFrame, batch: NamedBatch) -> None:
        """Merge a batch that has not been committed to `table` yet."""

    def read(self) -> DataFrame:
        return self.table.read()


class IncrementalPopularity(IncrementalTable):
    """Tracks each product's popularity and the `loaded_on` of its first and latest new customer."""

    def __init__(self, spark: SparkSession, output: str):
        self.pairs = AppendTable(spark, f"{output}/pairs")
        self.table = KeyedTable(spark, f"{output}/popularity", ["product_id"])

    def _merge(self, df: DataFrame, batch: NamedBatch) -> None:
        pair_keys = ["product_id", "customer_id"]
        batch_pairs = (
            filter_purchases(df)
            .groupBy(*pair_keys)
            .agg(F.min("loaded_on").alias("added_on"))
        )
        # Derive deltas from the stored pairs, so a failure between the two writes loses no data.
        deltas = (
            self.pairs.append_unseen(batch_pairs, batch, pair_keys)
            .groupBy("product_id")
            .agg(
                count("*").alias("popularity"),
                F.min("added_on").alias("first_added_on"),
                F.max("added_on").alias("last_added_on"),
            )
        )
        self.table.accumulate(
            deltas,
            batch,
            popularity=F.sum("popularity"),
            first_added_on=F.min("first_added_on"),
            last_added_on=F.max("last_added_on"),
        )


class SketchArchive(IncrementalTable):
    """Stores an HLL sketch of customers per product and month, for roll-up to longer periods."""

    def __init__(self, spark: SparkSession, output: str):
        keys = ["month_start", "product_id"]
        self.table = KeyedTable(
            spark, f"{output}/sketches", keys, partition_by=["month_start"]
        )

    def _merge(self, df: DataFrame, batch: NamedBatch) -> None:
        self.table.accumulate(
            build_monthly_sketches(df), batch, sketch=hll_union_agg("sketch")
        )

    def popularity(self, periods: Sequence[str]) -> DataFrame:
        """Estimate popularity per `month`, `quarter` or `year` without reading any transactions."""
        return roll_up_sketches(self.read(), periods)


class LocationWeights(IncrementalTable):
    """Stores one weighted point per distinct vector, as input for the weighted solver."""

    def __init__(self, spark: SparkSession, output: str, dimension: int):
        self._dimension = dimension
        self._keys = location_keys("features", dimension)
        self.table = KeyedTable(spark, f"{output}/locations", list(self._keys))

    def _merge(self, df: DataFrame, batch: NamedBatch) -> None:
        locations = aggregate_by_location(validate_points(df, self._dimension)[0])
        keyed_df = locations.withColumns(self._keys).drop("features")
        self.table.accumulate(
            keyed_df, batch, point_id=F.min("point_id"), weight=F.sum("weight")
        )

    def read(self) -> DataFrame:
        features = vector_from_keys(self._keys).alias("features")
        locations = self.table.read().select(features, "point_id", "weight")
        return with_dimension(locations, self._dimension)


class DailyCoresets:
    """Stores `size` weighted points per day of `logged_at`, for merging into longer periods."""

    def __init__(self, spark: SparkSession, output: str, size: int):
        self.table = KeyedTable(spark, f"{output}/daily", ["day"], partition_by=["day"])
        self._size = size

    def update(self, points: DataFrame) -> None:
        """Build and upsert a coreset for each day in `points`, leaving other days unchanged."""
        dated_df = points.where(col("logged_at").isNotNull()).withColumn(
            "day", day_of("logged_at")
        )
        coresets = farthest_first(dated_df, self._size, by=["day"])
        self.table.upsert(
            coresets.select("day", "center_rank", "point_id", "features", "weight")
        )

    def merged(self, period: str) -> DataFrame:
        """Return a coreset per `<period>_start`, built only from the stored daily coresets."""
        start_col = f"{period}_start"
        daily_coresets = self.table.read().withColumn(
            start_col, period_start("day", period)
        )
        return farthest_first(daily_coresets, self._size, by=[start_col])
