"""Exact order statistics of a column without sorting it.

Each pass builds a bounded histogram, refining only the buckets that contain a requested position.
Only histograms are shuffled, regardless of the row count or the number of duplicate values.
"""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, isnotnull, lit, log2, when

from reachpoint.functions.evaluation import evaluate_once

# The first histogram is logarithmic, so the value range need not be known in advance.
_BUCKETS_PER_DOUBLING = 64
_BUCKETS_PER_PASS, _FEWEST_PER_RANGE = 2**15, 2**8


class _Bucket(NamedTuple):
    """A histogram bucket of `size` values in one `group`, with minimum `low` and maximum `high`."""

    low: float
    high: float
    size: int
    group: object


class DescendingValues:
    """Looks up values in a column of non-negative doubles by their position in descending order.

    `copies` is an optional frequency weight: the number of positions each row occupies. `by` is an
    optional low-cardinality, non-null grouping column. Positions are then relative to each group,
    and all groups are processed in the same passes.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        copies: Column | None = None,
        by: str | None = None,
    ):
        copies = lit(1) if copies is None else copies
        group = col(by) if by else lit(0)
        self._values = rows.select(column, copies, group).toDF(
            "value", "copies", "group"
        )
        bucket = floor(log2("value") * _BUCKETS_PER_DOUBLING)
        self._buckets = _collect_histogram(self._values.withColumn("bucket", bucket))

    def __len__(self) -> int:
        return self.sizes().total()

    def sizes(self) -> Counter:
        """Return the weighted row count of each group."""
        sizes = Counter()
        for bucket in self._buckets:
            sizes[bucket.group] += bucket.size
        return sizes

    def at(self, positions: Iterable[int]) -> dict[int, float]:
        """Return the exact value at each 1-based position. For ungrouped data only."""
        values = self.near((0, position) for position in positions)
        return {position: value for (_, position), value in values.items()}

    def near(
        self, targets: Iterable[tuple[object, int]], error: float = 0
    ) -> dict[tuple, float]:
        """Return a value per (group, position), with rank error at most `error` * group size."""
        targets, sizes = list(targets), self.sizes()
        while True:
            target_buckets = {target: self._holder(*target) for target in targets}
            splittable = (
                bucket for bucket in target_buckets.values() if bucket.low < bucket.high
            )
            to_split = {
                bucket
                for bucket in splittable
                if bucket.size > error * sizes[bucket.group]
            }
            if not to_split:
                return {target: bucket.low for target, bucket in target_buckets.items()}
            self._split(to_split)

    def _holder(self, group: object, position: int) -> _Bucket:
        for bucket in self._buckets:
            position -= bucket.size if bucket.group == group else 0
            if position <= 0:
                return bucket
        raise IndexError("there are not that many values")

    def _split(self, buckets: set[_Bucket]) -> None:
        value, group = col("value"), col("group")
        scaled_values = [
            when(
                (group == key) & value.between(low, high),
                2 * i + (value - low) / (high - low),
            )
            for i, (low, high, _, key) in enumerate(buckets)
        ]
        buckets_per_range = max(_FEWEST_PER_RANGE, _BUCKETS_PER_PASS // len(buckets))
        bucket_id = evaluate_once(floor(coalesce(*scaled_values) * buckets_per_range))
        sub_buckets = _collect_histogram(
            self._values.withColumn("bucket", bucket_id).where(isnotnull("bucket"))
        )
        self._buckets = sorted({*self._buckets, *sub_buckets} - buckets, reverse=True)


def _collect_histogram(df: DataFrame) -> list[_Bucket]:
    aggregates = map(
        expr, ["min(value) AS low", "max(value) AS high", "sum(copies) AS size"]
    )
    buckets = df.groupBy("group", "bucket").agg(*aggregates).select(*_Bucket._fields)
    return sorted(map(_Bucket._make, buckets.collect()), reverse=True)
