"""Row numbering and top-N queries that avoid processing a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reachpoint.scale.bounded import fits_broadcast
from reachpoint.scale.groups import pack_group
from reachpoint.scale.limits import TOP_ROWS
from reachpoint.scale.lineage import materialize
from reachpoint.scale.skew import lookup_join

Order = Sequence[Column | str]


def with_position(
    df: DataFrame, order: Order, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `output_col`, the 1-based bigint row number within each group, sorted by `order`.

    A range-partitioned sort splits large groups into sorted runs that are numbered in parallel. The
    runs are checkpointed first, so that a retried task sees the same runs that were counted.
    """
    run_keys = {"_key": pack_group(by), "_run": spark_partition_id()}
    df = materialize(
        df.orderBy(*by, *order).withColumns(
            run_keys | {"_serial": monotonically_increasing_id()}
        )
    )
    runs = df.groupBy(*run_keys).agg(
        count("*").alias("length"), F.min("_serial").alias("first")
    )
    offset = (
        exclusive_running_sum("length", Window.partitionBy("_key").orderBy("_run"))
        + 1
        - col("first")
    )
    return (
        lookup_join(df, runs.select(*run_keys, offset.alias("_shift")), list(run_keys))
        .withColumn(output_col, col("_serial") + col("_shift"))
        .drop(*run_keys, "_serial", "_shift")
    )


def exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    """Sum `column` over the preceding rows of `window`, whose ordering must have no ties."""
    return F.sum(column).over(window) - col(column)


def join_run_offsets(df: DataFrame, runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join `df` to `runs` and add `offset`, the total `length` of all preceding runs.

    `runs` must be unique on `keys`, which also define the run order. Only `runs` is sorted.
    """
    runs, can_broadcast = fits_broadcast(runs)
    if can_broadcast:
        offsets = runs.withColumn(
            "offset", exclusive_running_sum("length", Window.orderBy(*keys))
        )
        return df.join(broadcast(offsets), list(keys))
    runs = materialize(runs.orderBy(*keys).withColumn("_range", spark_partition_id()))
    partition_sizes = runs.groupBy("_range").agg(F.sum("length").alias("length"))
    base_offsets = partition_sizes.select(
        "_range",
        exclusive_running_sum("length", Window.orderBy("_range")).alias("_base"),
    )
    offset = col("_base") + exclusive_running_sum(
        "length", Window.partitionBy("_range").orderBy(*keys)
    )
    offsets = (
        runs.join(base_offsets, "_range")
        .withColumn("offset", offset)
        .drop("_range", "_base")
    )
    return lookup_join(df, offsets, keys)


def top_rows(
    df: DataFrame, order: Order, n: int, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows per group by `order`, with their 1-based rank in `output_col`.

    For small `n`, each task keeps only its own top `n` rows per group before the shuffle.
    """
    if n > TOP_ROWS.rows(df):
        ranked = with_position(df, order, output_col, by)
    else:
        # Without keys the window has a single partition, but the limit caps its input at n rows.
        candidates = df if by else df.orderBy(*order).limit(n)
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = candidates.withColumn(output_col, row_number().over(window))
    rank_type = "int" if n < 2**31 else "bigint"
    return ranked.where(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast(rank_type)
    )
