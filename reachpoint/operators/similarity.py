"""Approximate similarity join for high-dimensional points, where grid indexing is ineffective.

Uses locality-sensitive hashing (Datar, Immorlica, Indyk and Mirrokni, 2004): each hash table
buckets the points by a few quantized random projections. Points that share a bucket are compared
exactly. Vectors are deduplicated before hashing and expanded afterwards, so no duplicate is missed.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, greatest, least, lit

from reachpoint.arguments import require_positive, require_fraction
from reachpoint.functions.vectors import unchecked_distance
from reachpoint.kernels.arrays import to_matrix, to_vectors
from reachpoint.kernels.geometry import distance_matrix
from reachpoint.operators.points import (
    validate_points,
    aggregate_by_location,
    join_on_location,
)
from reachpoint.operators.proximity import rename_for_join_side
from reachpoint.scale.lineage import materialize
from reachpoint.scale.sampling import hash_sample
from reachpoint.scale.skew import skew_join

# Bucket sizes are estimated from a histogram of sampled distances, in multiples of the radius.
_SAMPLE_POINTS = 1000
_DISTANCE_BINS = np.geomspace(0.01, 10_000, 121)
# Candidate bin widths, in multiples of the radius, and candidate projection counts per key.
_WIDTHS, _DEPTHS = (2, 3, 4, 6), range(1, 25)
# Shuffling one row costs about as much as comparing this many pairs.
_PAIRS_PER_SHUFFLED_ROW = 100


@dataclass(frozen=True)
class HashFamily:
    """LSH family with `tables` keys per point, each from `depth` projections quantized to `width`."""

    width: float
    depth: int
    tables: int

    @classmethod
    def cheapest(
        cls, sample: np.ndarray, n_points: int, radius: float, recall: float
    ) -> "HashFamily":
        """Select the family with the lowest shuffle and comparison cost for `recall` at `radius`.

        Denser or larger datasets get more projections per key, which keeps buckets small.
        """
        distances = distance_matrix(sample, sample)[np.triu_indices(len(sample), 1)]
        counts, _ = np.histogram(
            (distances / radius).clip(_DISTANCE_BINS[0], _DISTANCE_BINS[-1]),
            _DISTANCE_BINS,
        )
        histogram = list(
            zip(counts * n_points / max(len(distances), 1), _DISTANCE_BINS)
        )
        candidates = []
        for width, depth in itertools.product(_WIDTHS, _DEPTHS):
            n_tables = math.ceil(
                math.log1p(-recall)
                / math.log1p(-(_collision_probability(width) ** depth))
            )
            collisions = sum(
                count * _collision_probability(width / distance) ** depth
                for count, distance in histogram
            )
            cost = n_tables * (_PAIRS_PER_SHUFFLED_ROW + collisions)
            candidates.append((cost, width * radius, depth, n_tables))
        return cls(*min(candidates)[1:])

    def keys(self, dimension: int, seed: int) -> Column:
        """Return an array column with each point's bucket keys, one per hash table."""
        rng = np.random.default_rng(seed)
        shape = (self.tables, self.depth)
        directions = rng.normal(size=(dimension, *shape)) / self.width
        offsets = rng.random(shape)
        multipliers = rng.integers(2**63, size=shape) | 1

        @arrow_udf("array<bigint>")
        def compute_bucket_keys(features: pa.Array) -> pa.Array:
            projections = np.einsum(
                "nd,dtk->ntk", to_matrix(features, dimension), directions
            )
            bin_indices = (
                np.floor(projections + offsets).clip(-(2**62), 2**62).astype(np.int64)
            )
            return to_vectors(
                (bin_indices * multipliers).sum(axis=2) + np.arange(shape[0])
            )

        return compute_bucket_keys("features")


def approx_radius_join(
    points: DataFrame, radius: float, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Return unordered pairs strictly within `radius`, with `left_id` < `right_id` and `distance`.

    There are no false positives. A pair at the radius boundary is found with probability `recall`,
    and closer pairs with higher probability. Identical vectors are always matched.
    """
    require_positive(radius=radius)
    require_fraction(recall=recall)
    points, dimension = validate_points(points)
    points = points.select("point_id", "features")
    locations = materialize(aggregate_by_location(points))
    n_locations = locations.count()
    sample = hash_sample(locations, _SAMPLE_POINTS, n_locations, seed).toArrow()[
        "features"
    ]
    family = HashFamily.cheapest(
        to_matrix(sample, dimension), n_locations, radius, recall
    )
    bucket = explode(family.keys(dimension, seed)).alias("bucket")
    hashed = locations.select("point_id", "features", bucket)
    distance = unchecked_distance("left_features", "right_features", dimension)
    location_pairs = (
        skew_join(
            rename_for_join_side(hashed, "left"),
            rename_for_join_side(hashed, "right"),
            ["bucket"],
        )
        .where((col("left_id") < col("right_id")) & (distance < radius))
        .select("left_id", "right_id", distance.alias("distance"))
        .distinct()
    )
    return _expand_to_point_pairs(location_pairs, points, locations, dimension)


def _expand_to_point_pairs(
    location_pairs: DataFrame, points: DataFrame, locations: DataFrame, dimension: int
) -> DataFrame:
    """Expand pairs of distinct vectors, each identified by its first point ID, into point pairs."""
    duplicate_locations = locations.where("weight > 1").select(
        "features", col("point_id").alias("first")
    )
    duplicate_points = join_on_location(points, duplicate_locations, dimension).where(
        "point_id != first"
    )
    duplicate_points = materialize(duplicate_points.select("first", "point_id"))
    pairs = location_pairs.union(duplicate_locations.select("first", "first", lit(0.0)))
    for join_key, point_id_column in (("left_id", "a"), ("right_id", "b")):
        pairs = materialize(pairs)
        expanded_pairs = skew_join(
            pairs, duplicate_points.toDF(join_key, point_id_column), [join_key]
        )
        pairs = pairs.withColumn(point_id_column, col(join_key)).unionByName(
            expanded_pairs
        )
    return pairs.where("left_id != right_id OR a < b").select(
        least("a", "b").alias("left_id"),
        greatest("a", "b").alias("right_id"),
        "distance",
    )


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bin whose width is `ratio` times their distance."""
    correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-ratio * ratio / 2)
    return math.erf(ratio / math.sqrt(2)) - correction
