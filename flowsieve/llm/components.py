"""Distributed connected components for graphs too large for a single machine.

Nodes are hash-partitioned. In each iteration, every partition runs union-find on the edges incident to its nodes
and replaces them with two-level stars: each node links to its component's leader in its own partition, and only
those leaders link to the root. The root therefore gets one edge per partition, regardless of component size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, pmod, xxhash64

from flowsieve.llm.buffers import mix64
from flowsieve.storage import materialize

EDGES_PER_PARTITION = 500_000

_STARS_SCHEMA = "a long, b long, root long, is_own boolean, is_settled boolean"


def connected_components(
    links: DataFrame, links_per_home: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return one (node, root) row per node in the edge list ``links`` (a, b). Connected nodes share a root.

    The iteration count is logarithmic in the longest path. Each iteration is materialized to shared storage.
    """
    links = materialize(links.select("a", "b"))
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(links.count() / links_per_home),
    )
    while True:
        partitioned_df = links.withColumns(
            {
                f"home_{endpoint}": pmod(xxhash64(endpoint), num_partitions)
                for endpoint in "ab"
            }
        ).withColumn("home", explode(array_distinct(array("home_a", "home_b"))))
        stars_df = materialize(
            partitioned_df.groupBy("home").applyInArrow(
                _build_local_stars, _STARS_SCHEMA
            )
        )
        if stars_df.filter(~col("is_settled")).isEmpty():
            return stars_df.filter("is_own").select(col("a").alias("node"), "root")
        links = stars_df.filter(col("is_own") | (col("a") != col("b"))).select("a", "b")


def spanning_forest(links: np.ndarray) -> np.ndarray:
    """Return a minimal edge set with the same connectivity as ``links``, an array of shape (2, num_edges)."""
    nodes, node_indices = np.unique(links, return_inverse=True)
    roots = nodes[_find_roots(len(nodes), *node_indices.reshape(links.shape))]
    return np.stack([nodes[nodes != roots], roots[nodes != roots]])


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _build_local_stars(links: pa.Table) -> pa.Table:
    """Return one row per node seen by a partition, with its edge for the next iteration and its local root."""
    endpoints = np.concatenate([links["a"], links["b"]])
    endpoint_partitions = np.concatenate([links["home_a"], links["home_b"]])
    # Order nodes by hash so that long paths are not in sorted order, which would blow up the edge count.
    _, first_indices, node_indices = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    partition_ids = endpoint_partitions[first_indices]
    left, right = node_indices.reshape(2, -1)
    all_indices = np.arange(len(nodes))
    roots = _find_roots(len(nodes), left, right)

    _, leaders, group_ids = np.unique(
        roots * (partition_ids.max() + 1) + partition_ids,
        return_index=True,
        return_inverse=True,
    )
    targets = np.where(leaders[group_ids] == all_indices, roots, leaders[group_ids])
    # Convergence check: all partitions agree on the roots once every cross-partition edge ends at the root in both.
    is_converged = (
        (partition_ids[left] == partition_ids[right])
        | (np.minimum(left, right) == roots[left])
    ).all()
    return pa.table(
        {
            "a": nodes,
            "b": nodes[targets],
            "root": nodes[roots],
            "is_own": partition_ids == links["home"][0].as_py(),
            "is_settled": np.full(len(nodes), is_converged),
        }
    )
