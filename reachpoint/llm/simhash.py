"""SimHash near-duplicate detection using a range join on per-segment bit counts.

Each fingerprint is split into 32 two-bit segments, and the popcount of each segment is one
coordinate of a point. Flipping a bit changes one coordinate by one, so the Manhattan distance
between two points is a lower bound on the Hamming distance between their fingerprints.

Points within Manhattan distance d differ on at most d axes. The axes are assigned round-robin to
d + m bands, and each combination of m bands defines a unit grid, so such points share a cell in at
least one grid. Within a cell, candidate pairs that pass the Manhattan bound are verified by exact
Hamming distance.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from reachpoint.arguments import require_integer
from reachpoint.kernels.arrays import align_batches_to_groups
from reachpoint.llm.texts import Words, map_texts, concat_ranges
from reachpoint.scale.bounded import broadcast_if_small
from reachpoint.scale.graph import connected_component_labels, local_component_labels
from reachpoint.scale.groups import repartition_by_keys
from reachpoint.scale.limits import JOIN_KEY_ROWS
from reachpoint.scale.lineage import materialize, materialize_counted
from reachpoint.scale.skew import lookup_join

_AXES = 32
_LOW_BIT_OF_EACH_SEGMENT = 0x5555555555555555
# Probability that two random two-bit segments have the same popcount.
_COUNT_MATCH_PROBABILITY = 3 / 8
# Use more and finer grids until random fingerprints would average at most this many rows per cell.
_MEAN_CELL_ROWS = 512
_MAX_GRIDS = 256
_EDGES_PER_BATCH = 2**20
_HASH_SEED = 42


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (bigint) and `component_id` for each row of `docs`.

    Two documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. A fingerprint bit is set if it is
    set in the XXH64 hash of more than half of the text's shingles, counting duplicates, after ASCII
    lowercasing. A text with fewer than `shingle_words` words forms a single shingle.

    Null and blank texts have fingerprint 0 and are matched like any other text. Duplicate rows are
    preserved, null ids are ignored when choosing `component_id`, and other columns are ignored.
    """
    require_integer(1, shingle_words=shingle_words)
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprints = materialize(docs.select("doc_id", fingerprint.alias("fingerprint")))
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Like `simhash_groups`, for rows with a `doc_id` and a precomputed non-null `fingerprint`."""
    require_integer(0, max_distance=max_distance)
    if max_distance >= _AXES:
        raise ValueError(f"max_distance must be below {_AXES}, got {max_distance}")
    fingerprints = fingerprints.select("doc_id", col("fingerprint").alias("node"))
    nodes, n_nodes = materialize_counted(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first"))
    )
    # Without this checkpoint, each task would hold two Python workers at once.
    edges = materialize(
        _build_edges(nodes, _build_grid_masks(n_nodes, max_distance), max_distance)
    )
    labels = connected_component_labels(edges)
    label = coalesce("label", "node").alias("label")
    labelled = materialize(
        nodes.join(labels, "node", "left").select("node", "first", label)
    )
    component_ids = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    node_components = lookup_join(labelled, component_ids, ["label"]).select(
        "node", "component_id"
    )
    return lookup_join(fingerprints, node_components, ["node"]).select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each `simhash_groups` group, with all columns.

    Rows with the same id and text are deduplicated. Different texts that share an id are all kept
    if that id is the smallest in any group, and all dropped otherwise. Rows with a null id are
    always kept.
    """
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    duplicate_ids = materialize(
        simhash_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(is_canonical, F.count("*").alias("rows"))
        .where("NOT leads OR rows > 1")
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_canonical_ids = duplicate_ids.where("leads").select("doc_id")
    if not repeated_canonical_ids.isEmpty():
        repeated_docs = docs.join(
            broadcast_if_small(repeated_canonical_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select(docs["*"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.first, shingle_counts)
    hashes = words.hashes(
        starts, starts + np.repeat(widths, shingle_counts), _HASH_SEED
    )

    # Counting byte values takes 8 passes over the hashes, versus 64 for counting bits directly.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    row_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _segment_counts(fingerprint: Column) -> Column:
    """Map a fingerprint to a point, encoding each segment's popcount in unary: 00, 01 or 11.

    With this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    high_bits = shiftrightunsigned(fingerprint, 1)
    any_set = fingerprint.bitwiseOR(high_bits).bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
    both_set = fingerprint.bitwiseAND(high_bits).bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
    return any_set.bitwiseOR(shiftleft(both_set, 1))


def _build_grid_masks(n_points: int, distance: int) -> list[int]:
    """Return each grid's axis bitmask. The number of bands per grid does not affect the matches."""
    for bands_per_grid in count(min(2, _AXES - distance)):
        n_bands = distance + bands_per_grid
        mean_cell_rows = n_points * _COUNT_MATCH_PROBABILITY ** (
            _AXES * bands_per_grid / n_bands
        )
        at_limit = n_bands == _AXES or math.comb(n_bands + 1, distance) > _MAX_GRIDS
        if mean_cell_rows <= _MEAN_CELL_ROWS or at_limit:
            break
    band_masks = [
        sum(3 << 2 * axis for axis in range(b, _AXES, n_bands)) for b in range(n_bands)
    ]
    grid_masks = np.array(
        [sum(masks) for masks in combinations(band_masks, bands_per_grid)], np.uint64
    )
    return grid_masks.view(np.int64).tolist()


def _build_edges(nodes: DataFrame, grid_masks: list[int], distance: int) -> DataFrame:
    """Build edges with the same connected components as the graph of all pairs within `distance`.

    Skewed cells are split into hash buckets, and each pair of buckets is compared in its own tile.
    """
    point = _segment_counts(col("node"))
    grid = explode(array(*(lit(mask).cast("bigint") for mask in grid_masks)))
    cells = nodes.select("node", grid.alias("grid")).select(
        "node", xxhash64("grid", point.bitwiseAND(col("grid"))).alias("cell")
    )
    n_buckets = ceil(F.count("*") / JOIN_KEY_ROWS.rows(nodes)).alias("parts")
    skewed_cells = broadcast_if_small(
        cells.groupBy("cell").agg(n_buckets).where("parts > 2")
    )
    bucket = pmod(xxhash64("node"), col("parts"))
    other_buckets = array_remove(sequence(lit(0), col("parts") - 1), bucket)
    tile = xxhash64("cell", least(bucket, "other"), greatest(bucket, "other"))
    tiles = (
        cells.join(skewed_cells, "cell", "left")
        .withColumn("other", explode_outer(other_buckets))
        .select(tile.alias("tile"), "node")
    )
    return (
        repartition_by_keys(tiles, ["tile"])
        .sortWithinPartitions("tile")
        .select("tile", "node", point.alias("point"))
        .mapInArrow(partial(_find_tile_edges, distance=distance), "a bigint, b bigint")
    )


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matches, to avoid emitting every pair in a dense group."""
    for batch in align_batches_to_groups(batches, "tile"):
        tiles, nodes, points = (
            column.to_numpy().view(np.uint64) for column in batch.columns
        )
        edges = [np.empty((2, 0), np.uint64)]
        n_buffered = 0
        for pairs in _find_close_pairs(tiles, nodes, points, distance):
            edges.append(pairs)
            n_buffered += pairs.shape[1]
            if n_buffered > _EDGES_PER_BATCH:
                edges, n_buffered = [_spanning_forest(edges)], 0
        a, b = _spanning_forest(edges).view(np.int64)
        yield pa.record_batch({"a": a, "b": b})


def _find_close_pairs(
    tiles: np.ndarray, nodes: np.ndarray, points: np.ndarray, distance: int
) -> Iterator[np.ndarray]:
    """Yield same-tile pairs within `distance`, one row offset at a time, vectorized over tiles."""
    left, offset = np.arange(len(tiles) - 1), 1
    while len(left := left[tiles[left] == tiles[left + offset]]):
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= distance
        ]
        pairs = np.stack([nodes[candidates], nodes[candidates + offset]])
        yield pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= distance]
        offset += 1
        left = left[left + offset < len(tiles)]


def _spanning_forest(edges: list[np.ndarray]) -> np.ndarray:
    nodes, roots = local_component_labels(*np.hstack(edges))
    return np.stack([nodes[nodes != roots], roots[nodes != roots]])
