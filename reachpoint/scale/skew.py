"""Joins that handle data skew by salting hot keys.

Adaptive query execution splits a partition only if it is large in bytes and no adjacent
aggregation relies on the same partitioning. A key with 100,000 narrow rows on each side is small
in bytes but still requires ten billion comparisons, so hot keys are salted explicitly.

The number of salt buckets per key is estimated from a sample. Rows are assigned to buckets by a
hash of the whole row, so they should be distinct. Sampling affects only the plan: every matching
pair of rows is joined exactly once.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reachpoint.scale.bounded import broadcast_if_small, fits_broadcast
from reachpoint.scale.groups import GROUP_COLUMN, repartition_by_keys
from reachpoint.scale.limits import JOIN_KEY_ROWS, TASK_VALUES
from reachpoint.scale.lineage import materialize, materialize_counted

log = logging.getLogger(__name__)

# Assumed row width, used to size each salt bucket of a lookup join to fill one task.
_VALUES_PER_ROW = 32
# Target number of sampled rows per salt bucket.
_SAMPLES_PER_SALT_BUCKET = 64
# Any key outside the top 10,000 accounts for less than 0.01% of a lookup join's input.
_MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    values_per_row: int | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` table that has only a few rows per key.

    A lookup within the limit is broadcast explicitly, because Spark cannot estimate the size of an
    aggregate and would detect that it is small only after shuffling `df`. For a larger lookup, hot
    keys are salted and their lookup rows are replicated to every salt bucket.
    """
    keys = list(keys)
    lookup, can_broadcast = fits_broadcast(lookup, values_per_row)
    if can_broadcast:
        return df.join(broadcast(lookup), keys, how)
    salt_counts = _find_hot_keys(keys, TASK_VALUES.rows(df, _VALUES_PER_ROW), _parts=df)
    hot_keys = _materialize_if_nonempty(
        salt_counts.orderBy(desc("_parts"), *keys).limit(_MAX_HOT_KEYS)
    )
    if hot_keys is not None:
        df = _add_salt_columns(df, hot_keys, keys, _part=_hash_salt(df, "_parts"))
        lookup = _add_salt_columns(
            lookup, hot_keys, keys, _part=_explode_salts("_parts")
        )
        keys.append("_part")
    return df.join(lookup.hint("merge"), keys, how).drop("_part")


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join on `keys`, salting hot keys to spread them across tasks."""
    left, right, salted_keys = salt_hot_keys(
        left, right, keys, JOIN_KEY_ROWS.rows(left)
    )
    return left.join(right.hint("merge"), salted_keys).drop("left_part", "right_part")


def salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt and repartition both sides, and return them with the new join keys.

    Hot keys are split into salt buckets of about `limit` rows per side. Each bucket on one side is
    replicated once per bucket on the other side.
    """
    keys = list(keys)
    hot_keys = _materialize_if_nonempty(
        _find_hot_keys(keys, limit, _lefts=left, _rights=right)
    )
    if hot_keys is not None:
        left_salt = _hash_salt(left, "_lefts")
        right_salt = _hash_salt(right, "_rights")
        left = _add_salt_columns(
            left,
            hot_keys,
            keys,
            left_part=left_salt,
            right_part=_explode_salts("_rights"),
        )
        right = _add_salt_columns(
            right,
            hot_keys,
            keys,
            left_part=_explode_salts("_lefts"),
            right_part=right_salt,
        )
        keys += ["left_part", "right_part"]
    return repartition_by_keys(left, keys), repartition_by_keys(right, keys), keys


def split_by_group_size(
    df: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `limit` rows and larger groups, which gain `group_size`.

    Group sizes are exact. The second result is None if no group exceeds the limit.
    """
    group_sizes = df.groupBy(GROUP_COLUMN).agg(F.count("*").alias("group_size"))
    min_size, max_size = group_sizes.agg(
        F.min("group_size"), F.max("group_size")
    ).first()
    if max_size is None or max_size <= limit:
        return df, None
    log.info(
        "the largest group has %d rows; those above %d are split up", max_size, limit
    )
    if min_size == max_size:
        return df.limit(0), df.withColumn("group_size", lit(max_size))
    large_groups = materialize(group_sizes.where(col("group_size") > limit))
    large_group_rows = lookup_join(df, large_groups, [GROUP_COLUMN])
    if min_size > limit:
        return df.limit(0), large_group_rows
    return lookup_join(df, large_groups, [GROUP_COLUMN], "left_anti"), large_group_rows


def _find_hot_keys(keys: list[str], limit: int, **sides: DataFrame) -> DataFrame:
    """Return keys estimated to exceed `limit` rows on any side, with salt bucket counts per side."""
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / limit)
    samples = [
        df.select(*keys, lit(side).alias("_side")).sample(fraction, seed=0)
        for side, df in sides.items()
    ]
    counts = {side: count_if(col("_side") == side) for side in sides}
    aggregates = [
        ceil(count / (fraction * limit)).alias(side) for side, count in counts.items()
    ]
    salt_counts = reduce(DataFrame.union, samples).groupBy(*keys).agg(*aggregates)
    return salt_counts.where(greatest(lit(1), *sides) > 1)


def _materialize_if_nonempty(hot_keys: DataFrame) -> DataFrame | None:
    """Checkpoint the hot keys so that both join sides see the same set; return None if empty."""
    hot_keys, count = materialize_counted(hot_keys)
    return broadcast_if_small(hot_keys) if count else None


def _add_salt_columns(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], **salts: Column
) -> DataFrame:
    """Add the `salts` columns to `df` using a null-safe join to `hot_keys`.

    Null keys are salted too: they match nothing, but an outer join still shuffles their rows.
    """
    hot_keys = hot_keys.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    salt_cols = (salt.alias(name) for name, salt in salts.items())
    return df.join(hot_keys, join_condition, "left").select(*df.columns, *salt_cols)


def _hash_salt(df: DataFrame, salt_count_col: str) -> Column:
    return pmod(xxhash64(*df.columns), greatest(salt_count_col, lit(1)))


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), greatest(salt_count_col, lit(1)) - 1))
