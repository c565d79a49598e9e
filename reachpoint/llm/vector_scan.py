"""Tiling and dimension-block scans shared by exact and approximate vector search.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task
searches one tile (a shard and a block). Neither side is broadcast, so both may be of any size.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reachpoint.functions.evaluation import evaluate_once
from reachpoint.scale.groups import GroupFunction, map_cogroups, repartition_by_keys
from reachpoint.scale.lineage import materialize
from reachpoint.scale.ranking import top_rows

_TILE_VALUES = 2**20
_MIN_SHARDS = 8
# Query and vector batch sizes, chosen so that a scan's partial sums fit in the CPU cache.
_SCAN_QUERIES, _SCAN_VECTORS = 256, 1024
# Below this fraction of unpruned pairs, gathering them is cheaper than a full matrix product.
_COMPACTION_THRESHOLD = 1 / 16
_DIMENSION_BLOCKS = 8
_MAX_SCORE = 2**63 - 1

# Takes the dimension block index, the partial sums, and query and vector indices that
# broadcast against those sums. Returns a boolean mask of the pairs to keep.
PruningRule = Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class VectorTable(NamedTuple):
    """Checkpointed `id` and `embedding` rows with their count, max dimension and max norm."""

    rows: DataFrame
    size: int
    dimension: int
    largest_norm: float

    def pieces(self, dimension: int, at_least: int = _MIN_SHARDS) -> int:
        """Return the number of partitions needed for each one to fit in a tile."""
        return max(at_least, math.ceil(self.size * max(dimension, 64) / _TILE_VALUES))


def prepare_vectors(
    df: DataFrame, id_column: str, allow_zero: bool = True
) -> VectorTable:
    """Keep rows with a non-null id and a finite norm, deduplicating to the max vector per id."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = isnotnull("id") & (col("squares") < math.inf)
    rows = materialize(
        df.select(col(id_column).cast("bigint").alias("id"), "embedding")
        .withColumn("squares", evaluate_once(squared_norm))
        .where(is_valid if allow_zero else is_valid & (col("squares") > 0))
        .groupBy("id")
        .agg(F.max("embedding").alias("embedding"), F.max("squares").alias("squares"))
    )
    stats = rows.agg(count("*"), F.max(F.size("embedding")), F.max("squares"))
    size, dimension, squared_norm = stats.first()
    return VectorTable(
        rows.drop("squares"), size, dimension or 1, math.sqrt(squared_norm or 0)
    )


def search_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    n_blocks: int,
    search_fn: GroupFunction,
    k: int,
    score_type: str,
) -> DataFrame:
    """Run `search_fn` on each `shard`'s queries and vectors, and merge the top `k` per query."""
    tile_keys = ["shard", "block"]
    queries = queries.withColumn("block", pmod(xxhash64("id"), n_blocks).cast("int"))
    vectors = vectors.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    matches = map_cogroups(
        repartition_by_keys(queries, tile_keys),
        repartition_by_keys(vectors, tile_keys),
        tile_keys,
        search_fn,
        schema,
    )
    top_k = top_rows(
        matches.drop(*tile_keys), [desc("score"), "vec_id"], k, "rank", by=["query_id"]
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def to_vertical_layout(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    """Return the embeddings as a zero-padded int64 or float64 matrix with one row per dimension."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    is_integer = pa.types.is_integer(rows["embedding"].type.value_type)
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=dimension)),
        np.int64 if is_integer else float,
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    )
    return np.ascontiguousarray(matrix.T[:dimension])


def dimension_blocks(dimension: int) -> list[slice]:
    boundaries = np.unique(np.linspace(0, dimension, _DIMENSION_BLOCKS + 1).astype(int))
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def block_squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared norm per dimension block of each vector in vertical layout."""
    blocks = dimension_blocks(len(vectors))
    return np.array([np.square(vectors[block]).sum(axis=0) for block in blocks])


class TileSearch:
    """Top-`k` search for each query in one tile, excluding the vector with the query's own id.

    `floor` holds each query's k-th best exact score so far, or negative infinity.
    """

    def __init__(self, queries: pa.Table, vectors: pa.Table, dimension: int, k: int):
        self.queries = to_vertical_layout(queries, dimension)
        self.vectors = to_vertical_layout(vectors, dimension)
        self.floor = np.full(len(queries), -np.inf)
        self._query_ids = queries["id"].to_numpy()
        self._vector_ids = vectors["id"].to_numpy()
        self._k = k
        self._query, self._vector = np.empty((2, 0), np.int64)
        self._score = np.empty(0, np.result_type(self.queries, self.vectors))

    def scan(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        query_indices: np.ndarray,
        vector_indices: range,
        pruning_rule: PruningRule,
    ) -> None:
        """Scan the vectors at `vector_indices` to update the top `k` for `query_indices`.

        `queries` and `vectors` are the full matrices in the vertical layout that `pruning_rule`
        expects. Pairs remaining after the last dimension block are scored on the original vectors.
        """
        for batch in self._growing_runs(vector_indices, query_indices):
            candidate_pairs = [
                _prune_pairs(
                    queries,
                    vectors,
                    query_indices[start : start + _SCAN_QUERIES],
                    batch,
                    pruning_rule,
                )
                for start in range(0, len(query_indices), _SCAN_QUERIES)
            ]
            self._admit(*np.hstack([np.empty((2, 0), np.int64), *candidate_pairs]))

    def result(self) -> dict[str, np.ndarray]:
        return {
            "query_id": self._query_ids[self._query],
            "vec_id": self._vector_ids[self._vector],
            "score": self._score,
        }

    def _growing_runs(
        self, vector_indices: range, query_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield index batches, starting small if any query has no `floor` to prune against yet."""
        batch_size = (
            2 * self._k if np.isinf(self.floor[query_indices]).any() else _SCAN_VECTORS
        )
        while vector_indices:
            batch_size = min(batch_size, _SCAN_VECTORS)
            yield np.array(vector_indices[:batch_size])
            vector_indices = vector_indices[batch_size:]
            batch_size = 4 * batch_size

    def _admit(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        scores = self._exact_scores(query_idx, vector_idx)
        is_not_self = self._query_ids[query_idx] != self._vector_ids[vector_idx]
        is_candidate = is_not_self & (scores >= self.floor[query_idx])
        query_idx, vector_idx, scores = (
            np.concatenate([current, new[is_candidate]])
            for current, new in [
                (self._query, query_idx),
                (self._vector, vector_idx),
                (self._score, scores),
            ]
        )
        order = np.lexsort((self._vector_ids[vector_idx], -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank < self._k]
        kth = order[rank == self._k - 1]
        self._query, self._vector, self._score = (
            query_idx[top_k],
            vector_idx[top_k],
            scores[top_k],
        )
        self.floor[query_idx[kth]] = scores[kth]

    def _exact_scores(
        self, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Compute inner products in dimension order. Integer scores saturate on overflow."""

        def inner_products(dtype: type) -> np.ndarray:
            axes = zip(self.queries, self.vectors)
            return sum(
                np.multiply(a[query_idx], b[vector_idx], dtype=dtype) for a, b in axes
            )

        float_scores = inner_products(float)
        if self._score.dtype == float:
            return float_scores
        saturated = np.where(float_scores > 0, _MAX_SCORE, -_MAX_SCORE)
        return np.where(
            np.abs(float_scores) < _MAX_SCORE, inner_products(np.int64), saturated
        )


def _prune_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_batch: np.ndarray,
    vector_batch: np.ndarray,
    pruning_rule: PruningRule,
) -> np.ndarray:
    """Accumulate inner products by dimension block and return the indices of unpruned pairs.

    Uses dense matrix products until few pairs remain, then computes only those pairs.
    """
    blocks = enumerate(dimension_blocks(len(queries)))
    sums = np.zeros((len(query_batch), len(vector_batch)))
    active = np.ones(sums.shape, bool)
    for block_idx, block in blocks:
        sums += queries[block, query_batch].T @ vectors[block, vector_batch]
        active &= pruning_rule(block_idx, sums, query_batch[:, None], vector_batch)
        if np.count_nonzero(active) < _COMPACTION_THRESHOLD * active.size:
            break
    rows, columns = np.nonzero(active)
    query_idx = query_batch[rows]
    vector_idx = vector_batch[columns]
    sums = sums[rows, columns]
    for block_idx, block in blocks:
        sums += np.einsum(
            "dp,dp->p", queries[block, query_idx], vectors[block, vector_idx]
        )
        active = pruning_rule(block_idx, sums, query_idx, vector_idx)
        query_idx = query_idx[active]
        vector_idx = vector_idx[active]
        sums = sums[active]
    return np.stack([query_idx, vector_idx])
