"""Distributed connected components for graphs that do not fit on a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull

from streamtally.llm.arrays import Batches, coalesce_batches, rebatch_by_key
from streamtally.llm.hot_keys import is_hot_key, salted_join
from streamtally.llm.staging import ScratchDir

EDGE_SCHEMA = "node long, component long"

# Number of edges that a task contracts at a time.
_EDGES_PER_CHUNK = 1_000_000


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on the edges and return the non-root nodes with their roots (each component's smallest node)."""
    nodes, endpoint_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoint_idx[: len(left)]
    dst = endpoint_idx[len(left) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_edges(batches: Batches) -> Batches:
    for chunk in coalesce_batches(batches, _EDGES_PER_CHUNK):
        nodes, roots = find_local_roots(
            chunk["node"].to_numpy(), chunk["component"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that prevent the graph from being a star forest, with their smallest parent as ``lower``.

    Such a node has multiple parents, or has both a parent and children (counted in ``followers``). The centres
    of large stars are hot keys and are also returned, with a null ``lower``.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, component, component, NULL) AS (component, target)"
    )
    node_stats = endpoints.groupBy("component").agg(
        F.min("target").alias("lower"),
        count_if(isnull("target")).alias("followers"),
        count("*").alias("ends"),
    )
    return node_stats.filter(
        (col("lower").isNotNull() & (col("ends") > 1)) | is_hot_key("followers")
    )


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, omitting that smallest node itself.

    ``edges`` has the same two columns, and edge direction is ignored. Iterations alternate the small-star and
    large-star steps of Kiveris et al. (2014), with small-star extended by a task-local union-find. Edges are
    partitioned by their larger endpoint, so the centre of a giant component does not cause partition skew.
    """
    edges = edges.mapInArrow(_contract_edges, EDGE_SCHEMA)
    while True:
        edges_by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = scratch.stage(
            edges_by_node.mapInArrow(
                lambda batches: _contract_edges(rebatch_by_key(batches, "node")),
                EDGE_SCHEMA,
            )
        )
        non_star_nodes = scratch.stage(_find_non_star_nodes(edges))
        parent_pointers = non_star_nodes.filter(col("lower").isNotNull())
        if parent_pointers.isEmpty():
            return edges
        joined_edges = salted_join(
            edges,
            parent_pointers,
            non_star_nodes.select("component", "followers"),
            "left",
            by="node",
        )
        edges = joined_edges.select(
            "node", coalesce("lower", "component").alias("component")
        )


def with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` label of each row's ``node``, defaulting to the node itself if it has no label."""
    return df.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
