"""Deterministic sampling that is independent of row order, partitioning and task retries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**52


def hash_sample(
    points: DataFrame, size: int, n_points: int, seed: int = 0
) -> DataFrame:
    """Return the `size` points with the lowest ID hashes, or all points if there are fewer.

    `n_points` is the input row count. Prefiltering on a conservative hash threshold keeps the
    combined task output close to the sample size, regardless of the number of tasks.
    """
    id_hash = pmod(xxhash64("point_id", lit(seed)), _HASH_RANGE)
    fraction = (2 * size + 100) / max(n_points, 1)
    return (
        points.where(id_hash < fraction * _HASH_RANGE)
        .orderBy(id_hash, "point_id")
        .limit(size)
    )
