"""Distributed connected components for graphs of any size and topology.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) reduce every component to a star rooted at its smallest node. The steps use only min
aggregations and skew-aware joins, so node degree is unbounded. Between iterations each task
contracts its partition's edges locally, so most graphs converge in one or two iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.batches import Batches, coalesce_batches
from tabwright.llm.storage import materialize
from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join

_EDGES_PER_CONTRACTION = 1_000_000


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given the edges (`src`, `dst`)."""
    parent = np.arange(num_nodes)
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _contract_batches(batches: Batches) -> Batches:
    for edges in coalesce_batches(batches, _EDGES_PER_CONTRACTION):
        nodes, endpoints = np.unique(np.stack(edges.columns), return_inverse=True)
        roots = nodes[label_components(len(nodes), *endpoints)]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges per partition. Larger partitions contract more, so small graphs skip the rebalance."""
    graph = checkpoint_and_measure(edges)
    partitioned_df = (
        graph.frame if graph.is_small else graph.frame.hint("rebalance", "node")
    )
    return materialize(
        partitioned_df.mapInArrow(_contract_batches, "node BIGINT, root BIGINT"),
        "components",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_leaf)")
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return node_stats.filter("is_leaf = 1 AND edges > 1").count() == 0


def _with_min_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add `lowest`, the minimum neighbor of `endpoint_col`, defaulting to the endpoint itself."""
    min_neighbors = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min(edges["root"]).alias("lowest")
    )
    joined_df = broadcast_or_skew_join(
        edges, checkpoint_and_measure(min_neighbors), [endpoint_col], "left"
    )
    return joined_df.withColumn("lowest", F.coalesce("lowest", endpoint_col))


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    large_star = _with_min_neighbor(edges, "root").select(
        "node", F.col("lowest").alias("root")
    )
    large_star = materialize(large_star.distinct(), "components")
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    small_star = _with_min_neighbor(large_star, "node").select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    )
    return small_star.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` must have two non-null BIGINT columns. Edge direction, duplicate edges and self-loops
    are ignored.
    """
    star_edges = _contract_edges(edges.toDF("node", "root"))
    while not _is_star_forest(star_edges):
        star_edges = _contract_edges(_run_star_iteration(star_edges))
    return star_edges
