"""Helpers for grouping keys and for applying NumPy functions to groups of bounded size.

Grouped operators pack the caller's key columns into one struct column, `group`. The struct is a
null-safe join key, and it can also represent a single global group when there are no keys.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GROUP_COLUMN = "group"
# Value of the group column when there are no grouping keys.
GLOBAL_GROUP_KEY = {"whole_table": 0}

GroupFunction = Callable[..., Mapping[str, object] | None]


def pack_group(by: Sequence[str]) -> Column:
    """Pack the key columns `by` into the struct column `group`."""
    fields = by or [lit(value).alias(name) for name, value in GLOBAL_GROUP_KEY.items()]
    return struct(*fields).alias(GROUP_COLUMN)


def unpack_group(by: Sequence[str]) -> list[Column]:
    """Extract the key columns packed by `pack_group`."""
    return [col(GROUP_COLUMN)[name].alias(name) for name in by]


def combine_summaries(by: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Combine DataFrames with one row per group, like a full outer join; `by` may be empty."""
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    agg_exprs = (F.max(name).alias(name) for name in union_df.columns if name not in by)
    return union_df.groupBy(*by).agg(*agg_exprs)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition with an explicit partition count so AQE won't coalesce compute-heavy work."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def map_groups(
    df: DataFrame, keys: Sequence[str], function: GroupFunction, columns: str
) -> DataFrame:
    """Apply `function` to each group as an Arrow table. The caller must bound the group size.

    `function` returns a mapping of column names to values that matches the DDL schema `columns`,
    or None for no rows. The key columns are prepended to the output.
    """
    schema, prepend_keys = _prepare_keyed_output(df, keys, columns)
    grouped = repartition_by_keys(df, keys).groupBy(*keys)
    return grouped.applyInArrow(
        lambda key, table: prepend_keys(key, function(table)), schema
    )


def map_group_batches(
    df: DataFrame, keys: Sequence[str], function: GroupFunction, columns: str
) -> DataFrame:
    """Like `map_groups`, but `function` consumes each group incrementally as a batch iterator."""
    schema, prepend_keys = _prepare_keyed_output(df, keys, columns)

    def process_batches(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from prepend_keys(key, function(batches)).to_batches()

    return (
        repartition_by_keys(df, keys)
        .groupBy(*keys)
        .applyInArrow(process_batches, schema)
    )


def map_small_table(df: DataFrame, function: GroupFunction, columns: str) -> DataFrame:
    """Like `map_groups`, with `df` as a single group. The caller must ensure it fits one task."""
    return map_groups(
        df.select(pack_group(()), "*"), [GROUP_COLUMN], function, columns
    ).drop(GROUP_COLUMN)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: GroupFunction,
    columns: str,
    left_outer: bool = False,
) -> DataFrame:
    """Like `map_groups` for keys present on both sides; neither side is explicitly repartitioned.

    With `left_outer`, keys found only in `left` are also processed, with an empty right table.
    """
    schema, prepend_keys = _prepare_keyed_output(left, keys, columns)

    def process_cogroup(
        key: tuple, left_table: pa.Table, right_table: pa.Table
    ) -> pa.Table:
        should_process = left_table.num_rows and (right_table.num_rows or left_outer)
        return prepend_keys(
            key, function(left_table, right_table) if should_process else None
        )

    # Assign new expression IDs to avoid ambiguity when both sides derive from the same DataFrame.
    right = right.toDF(*right.columns)
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def _prepare_keyed_output(
    df: DataFrame, keys: Sequence[str], columns: str
) -> tuple[StructType, Callable]:
    value_schema = StructType.fromDDL(columns)
    schema = StructType([*(df.schema[key] for key in keys), *value_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    fields = [arrow_schema.field(name) for name in value_schema.names]

    def prepend_keys(
        key: tuple[pa.Scalar, ...], result: Mapping[str, object] | None
    ) -> pa.Table:
        if result is None:
            return arrow_schema.empty_table()
        value_arrays = [
            pa.array(result[field.name], field.type, from_pandas=True)
            for field in fields
        ]
        key_arrays = [pa.repeat(key_value, len(value_arrays[0])) for key_value in key]
        return pa.Table.from_arrays(key_arrays + value_arrays, schema=arrow_schema)

    return schema, prepend_keys
