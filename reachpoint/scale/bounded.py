"""Size-checked collect and broadcast helpers."""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachpoint.functions.bits import bit_mask
from reachpoint.scale.limits import BROADCAST_VALUES
from reachpoint.scale.lineage import materialize_counted

# A Bloom filter holds at most 2 ** _BLOOM_WORD_INDEX_BITS 64-bit words.
_BLOOM_WORD_INDEX_BITS = 21


def collect_if_small(
    df: DataFrame, values_per_row: int | None = None
) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it exceeds the broadcast limit."""
    max_rows = BROADCAST_VALUES.rows(df, values_per_row or len(df.columns))
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def fits_broadcast(
    df: DataFrame, values_per_row: int | None = None
) -> tuple[DataFrame, bool]:
    """Materialize `df` and return it with a flag for whether it fits the broadcast limit."""
    df, n_rows = materialize_counted(df)
    return df, n_rows <= BROADCAST_VALUES.rows(df, values_per_row or len(df.columns))


def broadcast_if_small(df: DataFrame, values_per_row: int | None = None) -> DataFrame:
    """Hint a broadcast join if `df` fits the broadcast limit, otherwise a sort-merge join."""
    df, can_broadcast = fits_broadcast(df, values_per_row)
    return broadcast(df) if can_broadcast else df.hint("merge")


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to rows whose `keys` may occur in `keys_df`, without shuffling `df`.

    Uses a broadcast Bloom filter with a fixed maximum size, so every matching row is kept. The
    false positive rate is about 1% at ten million keys and increases beyond that.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_INDEX_BITS)
    mask = reduce(
        Column.bitwiseOR, (bit_mask(shiftright(key_hash, 6 * i)) for i in range(3))
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small local DataFrame that has size statistics and needs no Python task."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class BroadcastObject:
    """A broadcast object of bounded size whose class need not be installed on the executors."""

    def __init__(self, spark: SparkSession, value: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        return cloudpickle.loads(self._pickled.value)
