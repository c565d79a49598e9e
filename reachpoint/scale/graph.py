"""Connected components of a graph stored as an edge list with bigint columns `a` and `b`.

Each task computes local components for each batch of its edges. When a node receives multiple
labels, those labels are linked by edges that form the smaller graph for the next iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, xxhash64

from reachpoint.scale.groups import repartition_by_keys
from reachpoint.scale.lineage import materialize, materialize_counted
from reachpoint.scale.skew import lookup_join


def connected_component_labels(
    edges_df: DataFrame, locality_col: str | None = None
) -> DataFrame:
    """Return each `node` that has an edge, with its component's minimum node ID as `label`.

    Edges with the same `locality_col` value are merged first; if it is omitted, the existing
    partitioning is used. When co-located edges tend to share nodes, little cross-task merging
    is needed.
    """
    if locality_col:
        edges_df = repartition_by_keys(edges_df, [locality_col]).sortWithinPartitions(
            locality_col
        )
    return _contract_graph(edges_df.select("a", "b"), depth=0)


def local_component_labels(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the `src`-`dst` edges and the minimum node ID in each one's component.

    Repeatedly links each edge's larger endpoint to the smaller one and applies path compression.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _contract_graph(edges_df: DataFrame, depth: int) -> DataFrame:
    local_labels_df = materialize(
        edges_df.mapInArrow(_label_batches, "node bigint, label bigint")
    )
    min_labels_df = local_labels_df.groupBy("node").agg(F.min("label").alias("label"))
    label_pairs_df = local_labels_df.toDF("node", "a").join(
        min_labels_df.toDF("node", "b"), "node"
    )
    label_edges_df, n_edges = materialize_counted(
        label_pairs_df.select("a", "b").where("a != b").distinct()
    )
    if n_edges == 0:
        return min_labels_df
    # Partition edges by a pseudorandom endpoint so that long chains shrink by a constant fraction.
    partition_key = least(*(xxhash64(endpoint, lit(depth)) for endpoint in "ab"))
    merged_df = _contract_graph(
        label_edges_df.repartition(partition_key).sortWithinPartitions(partition_key),
        depth + 1,
    )
    joined_df = lookup_join(
        min_labels_df, merged_df.toDF("label", "merged"), ["label"], "left"
    )
    return joined_df.select("node", coalesce("merged", "label").alias("label"))


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, labels = local_component_labels(
            batch["a"].to_numpy(), batch["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "label": labels})
