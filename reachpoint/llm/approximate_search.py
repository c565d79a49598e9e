"""Approximate maximum inner product search with inverted lists and adaptive dimension sampling.

Each vector is assigned to the list of its nearest centroid by cosine similarity, and each query
probes the lists with the most similar centroids. An extra coordinate gives all vectors the same
norm, so maximising the inner product is equivalent to minimising the distance. After a random
rotation, the partial distance over the leading dimensions estimates the full distance. A hypothesis
test after each dimension block prunes candidates that are significantly farther than the current
k-th nearest neighbour (Gao and Long, 2023).
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    xxhash64,
)

from reachpoint.arguments import require_integer, require_positive, require_fraction
from reachpoint.llm.exact_search import run_exact_search
from reachpoint.llm.texts import concat_ranges
from reachpoint.llm.vector_scan import (
    TileSearch,
    block_squared_norms,
    dimension_blocks,
    search_tiles,
    prepare_vectors,
    to_vertical_layout,
)
from reachpoint.scale.bounded import BroadcastObject, create_local_dataframe
from reachpoint.scale.lineage import materialize
from reachpoint.scale.sampling import hash_sample

# Bounds the size of the broadcast rotation matrix, which is quadratic in the dimension.
_MAX_DIMENSIONS = 4096
_KMEANS_PASSES = 10
_MIN_SAMPLES_PER_LIST = 8
# Batch size for comparing vectors against all centroids.
_ROWS_PER_BATCH = 1024
_ROUNDING_TOLERANCE = 1e-9


class _InvertedLists(NamedTuple):
    """Unit centroids and list sizes. The lists are concatenated and split into equal shards."""

    centroids: np.ndarray
    sizes: np.ndarray
    shard_rows: int
    rotation: np.ndarray
    largest_norm: float


class VectorIndex:
    """An inverted file (IVF) index over all rows of `vectors` (`vec_id`, `embedding`).

    Sampling is used only to fit the centroids, on at most `sample_values` vector components.
    `n_lists` sets the number of centroids; it defaults to the square root of the row count and is
    limited by the sample size. Large lists span multiple shards to avoid task skew.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Rows
    are deduplicated by id, shorter vectors are zero-padded, and other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_lists: int | None = None,
        sample_values: int = 2**21,
        seed: int = 0,
    ):
        require_integer(1, n_lists=n_lists or 1, sample_values=sample_values)
        spark = vectors.sparkSession
        rng = np.random.default_rng(seed)
        self._table = table = prepare_vectors(vectors, "vec_id", allow_zero=False)
        if table.dimension > _MAX_DIMENSIONS:
            raise ValueError(
                f"at most {_MAX_DIMENSIONS} dimensions, got {table.dimension}"
            )
        self._seed = seed
        sample = self._sample(max(1, sample_values // table.dimension), seed).toArrow()
        centroids = _spherical_kmeans(
            _unit_embeddings(sample, table.dimension), n_lists or math.isqrt(table.size)
        )
        assigned_df = materialize(
            table.rows.mapInArrow(
                partial(_assign_to_lists, centroids=BroadcastObject(spark, centroids)),
                f"{table.rows.schema.toDDL()}, list int",
            )
        )
        sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in assigned_df.groupBy("list").count().collect():
            sizes[list_id] = size
        shard_rows = max(1, math.ceil(table.size / table.pieces(table.dimension)))
        rotation, _ = np.linalg.qr(rng.normal(size=(table.dimension + 1,) * 2))
        self._lists = _InvertedLists(
            centroids, sizes, shard_rows, rotation, table.largest_norm
        )

        extents = zip(
            range(len(sizes)), (sizes.cumsum() - sizes).tolist(), sizes.tolist()
        )
        position = col("start") + pmod(xxhash64("id"), col("size"))
        self._entries = assigned_df.join(
            broadcast(
                create_local_dataframe(
                    spark, extents, "list int, start bigint, size bigint"
                )
            ),
            "list",
        ).select("id", "embedding", "list", floor(position / shard_rows).alias("shard"))

    def search(
        self, queries: DataFrame, k: int, probes: int, caution: float = 2.1
    ) -> DataFrame:
        """Return each query's top `k` matches as `query_id`, `rank` (1-based), `vec_id`, `score`.

        `queries` has columns `query_id` and `embedding`. Each query probes `probes` lists, or more
        if they contain too few vectors, and never matches its own id. Scores are the exact inner
        products of the original vectors, with ties broken by the smallest `vec_id`. The probability
        of pruning a true neighbour decreases exponentially with the square of `caution`.
        """
        require_integer(1, k=k, probes=probes)
        require_positive(caution=caution)
        query_table = prepare_vectors(queries, "query_id", allow_zero=False)
        lists = BroadcastObject(queries.sparkSession, self._lists)
        routed_df = query_table.rows.mapInArrow(
            partial(_route_queries, lists=lists, probes=probes, k=k),
            f"{query_table.rows.schema.toDDL()}, least_affinity double, shard bigint",
        )
        scan = partial(_scan_lists, lists=lists, k=k, caution=caution)
        n_blocks = query_table.pieces(self._table.dimension, at_least=1)
        return search_tiles(routed_df, self._entries, n_blocks, scan, k, "double")

    def probes_for(self, recall: float, k: int, trials: int = 200) -> int:
        """Estimate the fewest probes needed to cover a fraction `recall` of the true top `k`.

        The ground truth comes from an exact search of `trials` indexed vectors against all rows.
        """
        require_fraction(recall=recall)
        require_integer(1, k=k, trials=trials)
        sample = materialize(self._sample(trials, self._seed + 1))
        exact_df = run_exact_search(
            self._table._replace(rows=sample, size=trials), self._table, k
        )
        matches = self._entries.join(broadcast(exact_df), col("id") == col("vec_id"))
        matches = matches.select("query_id", "list").toArrow()
        sample = sample.toArrow().sort_by("id")
        if not len(matches):
            return 1
        similarities = _centroid_similarities(sample, self._lists.centroids)
        ranks = np.argsort(np.argsort(-similarities, axis=1, kind="stable"), axis=1) + 1
        query_idx = np.searchsorted(
            sample["id"].to_numpy(), matches["query_id"].to_numpy()
        )
        return int(
            np.quantile(
                ranks[query_idx, matches["list"].to_numpy()], recall, method="higher"
            )
        )

    def _sample(self, size: int, seed: int) -> DataFrame:
        df = self._table.rows.withColumnRenamed("id", "point_id")
        return hash_sample(df, size, self._table.size, seed).withColumnRenamed(
            "point_id", "id"
        )


def approximate_top_k(
    queries: DataFrame, vectors: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index `vectors` and search with enough probes for the target `recall`; see `VectorIndex`."""
    index = VectorIndex(vectors)
    return index.search(queries, k, index.probes_for(recall, k))


def measured_recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of (`query_id`, `vec_id`) pairs in `exact` that appear in `found`.

    Returns 1 if `exact` is empty.
    """
    join_keys = ["query_id", "vec_id"]
    hits_df = exact.select(*join_keys).join(
        found.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    recall = hits_df.agg(avg(coalesce("hit", lit(0)))).first()[0]
    return 1.0 if recall is None else recall


def _unit_embeddings(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    """Return the L2-normalised embeddings, one per row."""
    return _normalize_rows(to_vertical_layout(rows, dimension).T)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _centroid_similarities(
    rows: pa.Table | pa.RecordBatch, centroids: np.ndarray
) -> np.ndarray:
    return _unit_embeddings(rows, centroids.shape[1]) @ centroids.T


def _spherical_kmeans(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit unit centroids, initialised from the first distinct rows of a randomly ordered sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    unique_idx = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    centroids = sample[
        unique_idx[: min(n_lists, math.ceil(len(sample) / _MIN_SAMPLES_PER_LIST))]
    ]
    batches = np.array_split(sample, math.ceil(len(sample) / _ROWS_PER_BATCH))
    for _ in range(_KMEANS_PASSES):
        nearest = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        sums = np.stack([np.bincount(nearest, column) for column in sample.T], axis=1)
        centroids = _normalize_rows(sums[np.unique(nearest)])
    return centroids


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ROWS_PER_BATCH)
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )


def _assign_to_lists(
    batches: Iterable[pa.RecordBatch], centroids: BroadcastObject
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        nearest = _centroid_similarities(batch, centroids.value).argmax(axis=1)
        yield batch.append_column("list", pa.array(nearest, pa.int32()))


def _route_queries(
    batches: Iterable[pa.RecordBatch], lists: BroadcastObject, probes: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every shard that contains one of its probed lists.

    The set of probed lists can be large, so it is encoded as a minimum centroid similarity.
    """
    centroids, sizes, shard_rows, *_ = lists.value
    first_shard = (sizes.cumsum() - sizes) // shard_rows
    shard_counts = np.where(
        sizes > 0, (sizes.cumsum() - 1) // shard_rows - first_shard + 1, 0
    )
    n_shards = sizes.sum() // shard_rows + 1
    for queries in _split_batches(batches):
        similarities = _centroid_similarities(queries, centroids)
        order = np.argsort(-similarities, axis=1)
        min_last_probe = (sizes[order].cumsum(axis=1) <= k).sum(axis=1)
        last_probe = np.minimum(np.maximum(min_last_probe, probes - 1), len(sizes) - 1)
        row_idx = np.arange(len(queries))
        thresholds = similarities[row_idx, order[row_idx, last_probe]]
        query_idx, list_ids = np.nonzero(similarities >= thresholds[:, None])
        routes = concat_ranges(
            query_idx * n_shards + first_shard[list_ids], shard_counts[list_ids]
        )
        query_idx, shard_ids = np.divmod(np.unique(routes), n_shards)
        routed = queries.take(query_idx).append_column(
            "least_affinity", pa.array(thresholds[query_idx])
        )
        yield routed.append_column("shard", pa.array(shard_ids))


def _scan_lists(
    queries: pa.Table, vectors: pa.Table, lists: BroadcastObject, k: int, caution: float
) -> dict:
    centroids, _, _, rotation, largest_norm = lists.value
    vectors = vectors.sort_by([("list", "ascending"), ("id", "ascending")])
    tile = TileSearch(queries, vectors, centroids.shape[1], k)

    scaled = tile.vectors / largest_norm
    unit_queries = _normalize_rows(tile.queries.T)
    extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=0), 0))
    left = rotation[:, :-1] @ unit_queries.T
    right = rotation @ np.vstack([scaled, extra_coord])
    left_sq_norms = block_squared_norms(left).cumsum(axis=0)
    right_sq_norms = block_squared_norms(right).cumsum(axis=0)
    score_scale = (np.linalg.norm(tile.queries, axis=0) * largest_norm).clip(
        np.finfo(float).tiny
    )
    dims_seen = np.array([block.stop for block in dimension_blocks(len(left))])
    max_ratios = np.minimum(
        dims_seen / len(left) * np.square(1 + caution / np.sqrt(dims_seen)), 1
    )

    def is_within_threshold(block, partial_dots, query, vector):
        kth_sq_distance = 2 - 2 * tile.floor[query] / score_scale[query]
        threshold = (
            max_ratios[block] * kth_sq_distance
            + _ROUNDING_TOLERANCE
            - left_sq_norms[block, query]
        )
        return right_sq_norms[block, vector] - 2 * partial_dots <= threshold

    list_ids, starts, sizes = np.unique(
        vectors["list"], return_index=True, return_counts=True
    )
    min_similarity = queries["least_affinity"].to_numpy() - _ROUNDING_TOLERANCE
    for list_id, start, size in zip(list_ids, starts, sizes):
        query_idx = np.flatnonzero(unit_queries @ centroids[list_id] >= min_similarity)
        tile.scan(
            left, right, query_idx, range(start, start + size), is_within_threshold
        )
    return tile.result()
