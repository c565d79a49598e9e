"""Exact top-k search by inner product, with columnar branch and bound (de Vries et al., 2002).

Vectors are stored by dimension, with the highest-magnitude dimensions first. After each dimension
block, the Cauchy-Schwarz inequality bounds the remaining contribution by the product of the query's
and vector's remaining norms. Pairs that cannot reach the query's k-th best score are pruned.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from reachpoint.arguments import require_integer, require_positive
from reachpoint.llm.vector_scan import (
    TileSearch,
    VectorTable,
    block_squared_norms,
    search_tiles,
    prepare_vectors,
)

# Conservative bound on a sum's rounding error, relative to the product of the two vector norms.
_ROUNDING_TOLERANCE = 1e-10


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Replace each component x with floor(scale * x), or null if x is null or non-finite."""
    require_positive(scale=scale)
    doubles = col("embedding").cast("array<double>")
    quantized = transform(doubles, lambda x: when(F.abs(x) < np.inf, floor(x * scale)))
    return vectors.withColumn("embedding", quantized)


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, `rank` (1-based), `vec_id`, `score`.

    `queries` has columns `query_id` and `embedding`; `vectors` has `vec_id` and `embedding`. A
    query never matches its own id, and ties are broken by the smallest `vec_id`. Scores are inner
    products: bigints clamped to the bigint range for integer vectors, and doubles otherwise.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, shorter vectors are zero-padded, and other columns are ignored.
    """
    require_integer(1, k=k)
    return run_exact_search(
        prepare_vectors(queries, "query_id"), prepare_vectors(vectors, "vec_id"), k
    )


def run_exact_search(queries: VectorTable, vectors: VectorTable, k: int) -> DataFrame:
    """Run the `exact_top_k` search on tables already processed by `prepare_vectors`."""
    dimension = min(queries.dimension, vectors.dimension)
    n_shards = vectors.pieces(dimension)
    is_integral = all(
        isinstance(table.rows.schema["embedding"].dataType.elementType, IntegralType)
        for table in (queries, vectors)
    )
    return search_tiles(
        queries.rows.withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1)))),
        vectors.rows.withColumn("shard", pmod(xxhash64("id"), n_shards).cast("int")),
        queries.pieces(dimension, at_least=1),
        partial(_branch_and_bound, dimension=dimension, k=k),
        k,
        "bigint" if is_integral else "double",
    )


def _branch_and_bound(
    queries: pa.Table, vectors: pa.Table, dimension: int, k: int
) -> dict:
    tile = TileSearch(queries, vectors, dimension, k)
    left = tile.queries.astype(float)
    right = tile.vectors.astype(float)
    dimension_order = np.argsort(
        -np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
    left = left[dimension_order]
    right = right[dimension_order]
    left_tail_norms = _remaining_norms(left)
    right_tail_norms = _remaining_norms(right)

    def can_reach_top_k(block, partial_dots, query, vector):
        return (
            partial_dots
            + left_tail_norms[block, query] * right_tail_norms[block, vector]
            >= tile.floor[query]
        )

    tile.scan(
        left, right, np.arange(len(queries)), range(len(vectors)), can_reach_top_k
    )
    return tile.result()


def _remaining_norms(columns: np.ndarray) -> np.ndarray:
    """Return each vector's norm over the dimensions after each block, plus a rounding margin."""
    suffix_sq_norms = block_squared_norms(columns)[::-1].cumsum(axis=0)[::-1]
    remaining_sq_norms = np.vstack([suffix_sq_norms[1:], np.zeros(columns.shape[1])])
    return np.sqrt(remaining_sq_norms + _ROUNDING_TOLERANCE * suffix_sq_norms[0])
