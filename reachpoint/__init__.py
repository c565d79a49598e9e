"""Product popularity and outlier-tolerant k-center clustering on Apache Spark.

This package exports the readers and core operators. See `reachpoint.operators` for additional
operators, and `reachpoint.plans` and `reachpoint.streaming` for end-to-end jobs.
"""

import sys

from pyspark import cloudpickle

from reachpoint.functions.parsing import parse_vector
from reachpoint.functions.vectors import euclidean
from reachpoint.operators.assignment import assign_nearest
from reachpoint.operators.balls import ball_weights, heaviest_ball
from reachpoint.operators.coreset import farthest_first, weighted_coreset
from reachpoint.operators.cover import greedy_cover
from reachpoint.operators.kcenter import (
    kcenter_outliers,
    kcenter_outliers_by_group,
    kcenter_outliers_direct,
)
from reachpoint.operators.points import assign_shards, valid_points, valid_weights
from reachpoint.operators.popularity import (
    filter_country,
    filter_purchases,
    pair_count,
    popularity_report,
    product_customer_pairs,
    product_popularity,
    row_count,
    sorted_popularity,
    top_products,
)
from reachpoint.operators.proximity import (
    pairwise_distances,
    radius_join,
    uncovered_points,
    uncovered_weight,
)
from reachpoint.operators.radius_search import initial_radius, weighted_kcenter_outliers
from reachpoint.operators.scoring import (
    center_weights,
    clustering_report,
    farthest_points,
    kcenter_objective,
    label_points,
)
from reachpoint.scale.lineage import materialize
from reachpoint.session import get_session
from reachpoint.sources.stored import load, store
from reachpoint.sources.text import read_points, read_transactions

__all__ = [
    "assign_nearest",
    "assign_shards",
    "ball_weights",
    "center_weights",
    "clustering_report",
    "euclidean",
    "farthest_first",
    "farthest_points",
    "filter_country",
    "filter_purchases",
    "get_session",
    "greedy_cover",
    "heaviest_ball",
    "initial_radius",
    "kcenter_objective",
    "kcenter_outliers",
    "kcenter_outliers_by_group",
    "kcenter_outliers_direct",
    "label_points",
    "load",
    "materialize",
    "pair_count",
    "pairwise_distances",
    "parse_vector",
    "popularity_report",
    "product_customer_pairs",
    "product_popularity",
    "radius_join",
    "read_points",
    "read_transactions",
    "row_count",
    "sorted_popularity",
    "store",
    "top_products",
    "uncovered_points",
    "uncovered_weight",
    "valid_points",
    "valid_weights",
    "weighted_coreset",
    "weighted_kcenter_outliers",
]

# Pickle task functions and their helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
