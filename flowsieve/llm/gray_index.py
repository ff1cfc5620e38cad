"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical index in Gray code order.

Neighbours in Gray order share most of their leading bits. The sorted fingerprints are the leaves of a tree in
which each node stores two bitmasks, ``ones`` and ``zeros``, marking the bits that are constant in its subtree.
The number of conflicting constant bits between two nodes is a lower bound on the distance between their leaves.
The bound never decreases with depth, so a pair of subtrees is pruned once it exceeds the maximum distance.

The tree is split into *pages* of bounded size. Spark traverses the levels above the pages with joins; a task
traverses the levels within a page. The cost grows as n log(n) ** distance, with no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
)

from flowsieve.llm.components import spanning_forest
from flowsieve.storage import materialize

PAGE_SIZE = 1 << 20

_PAGE_BITS = 20
_UPPER_FAN_OUT_BITS = 4
_PAIRS_PER_STEP = 1 << 15
_EDGES_PER_FOREST = 1 << 19
_PAGES_SCHEMA = "node long, ones long, zeros long, fingerprints binary"

_TreeLevel = tuple[np.ndarray, np.ndarray]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all pairs within ``max_distance``.

    The ``fingerprint`` values must be distinct and cheap to rescan. The full set of matching pairs is never
    materialized: each task reduces its matches to a spanning forest.
    """
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    # Range boundaries are estimated from a sample, so target 75% of a page per partition to leave headroom.
    n_partitions = max(
        parallelism, math.ceil(fingerprints.count() / (0.75 * page_size))
    )
    ordered = (
        with_gray_rank(fingerprints)
        .repartitionByRange(n_partitions, "rank")
        .sortWithinPartitions("rank")
    )
    pages = materialize(
        ordered.select("fingerprint").mapInArrow(
            partial(_build_pages, page_size), _PAGES_SCHEMA
        )
    )

    # Each host page is compared with itself first, then with the later pages that may contain a match.
    candidate_pairs = _find_candidate_page_pairs(pages, n_partitions, max_distance)
    hosts_by_page = candidate_pairs.groupBy(col("b").alias("node")).agg(
        collect_list("a").alias("hosts")
    )
    comparisons = pages.join(hosts_by_page, "node").select(
        explode("hosts").alias("host"), "node", "fingerprints"
    )
    return (
        comparisons.repartitionById(
            n_partitions, shiftright("host", _PAGE_BITS).cast("int")
        )
        .sortWithinPartitions("host", "node")
        .mapInArrow(partial(_compare_page_pairs, max_distance), "a long, b long")
    )


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add ``rank``, the position of ``fingerprint`` in the reflected Gray code, shifted to the signed range."""
    ranked = fingerprints.select("fingerprint", col("fingerprint").alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return ranked.withColumn("rank", col("rank").bitwiseXOR(lit(-(1 << 63))))


def _build_pages(
    page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pages numbered in Gray order, each with masks of the bits common to all its fingerprints."""
    for page_index, page in enumerate(_rebatch_into_pages(batches, page_size)):
        yield pa.record_batch(
            {
                "node": [(TaskContext.get().partitionId() << _PAGE_BITS) + page_index],
                "ones": [np.bitwise_and.reduce(page)],
                "zeros": [np.bitwise_and.reduce(~page)],
                "fingerprints": [page.tobytes()],
            }
        )


def _rebatch_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[np.ndarray]:
    buffer = np.empty(0, np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, batch["fingerprint"]])
        while len(buffer) >= page_size:
            yield buffer[:page_size]
            buffer = buffer[page_size:]
    if len(buffer):
        yield buffer


def _min_hamming_distance(ones_a, zeros_a, ones_b, zeros_b) -> np.ndarray:
    return np.bitwise_count(ones_a & zeros_b | zeros_a & ones_b)


def _find_candidate_page_pairs(
    pages: DataFrame, n_partitions: int, max_distance: int
) -> DataFrame:
    """Search the index top-down for page pairs (a, b), a <= b, that may contain a match within ``max_distance``."""
    levels = [
        pages.select(
            "node", "ones", "zeros", shiftright("node", _PAGE_BITS).alias("parent")
        )
    ]
    for _ in range(math.ceil((n_partitions - 1).bit_length() / _UPPER_FAN_OUT_BITS)):
        mask_aggs = [bit_and(column).alias(column) for column in ("ones", "zeros")]
        parents = levels[-1].groupBy(col("parent").alias("node")).agg(*mask_aggs)
        levels.append(
            parents.withColumn("parent", shiftright("node", _UPPER_FAN_OUT_BITS))
        )

    pairs = pages.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS a", "id AS b"
    )
    for level in reversed(levels):
        for side in "ab":
            pairs = pairs.join(
                level.toDF(f"node_{side}", f"ones_{side}", f"zeros_{side}", side), side
            )
        pairs = (
            pairs.filter("node_a <= node_b")
            .filter(
                expr("bit_count(ones_a & zeros_b | zeros_a & ones_b)") <= max_distance
            )
            .selectExpr("node_a AS a", "node_b AS b")
        )
    return pairs


def _compare_page_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    host_tree: list[_TreeLevel] = []
    for batch in batches:
        for host, node, fingerprints in zip(*batch.columns, strict=True):
            tree = _build_tree(np.frombuffer(fingerprints.as_py(), np.uint64))
            if node == host:
                host_tree = tree
            edge_buffer = [np.empty((2, 0), np.uint64)]
            n_pending = 0
            for pairs in _find_close_leaf_pairs(host_tree, tree, max_distance):
                edge_buffer.append(pairs)
                if (n_pending := n_pending + pairs.shape[1]) > _EDGES_PER_FOREST:
                    edge_buffer = [spanning_forest(np.hstack(edge_buffer))]
                    n_pending = 0
            yield pa.record_batch(
                list(spanning_forest(np.hstack(edge_buffer)).view(np.int64)), ["a", "b"]
            )


def _build_tree(fingerprints: np.ndarray) -> list[_TreeLevel]:
    """Build the (ones, zeros) levels of a full binary tree, leaves first. Padding leaves mismatch on every bit."""
    padding = ~np.zeros(
        (1 << (len(fingerprints) - 1).bit_length()) - len(fingerprints), np.uint64
    )
    levels = [(np.append(fingerprints, padding), np.append(~fingerprints, padding))]
    while len(levels[-1][0]) > 1:
        levels.append(tuple(masks[0::2] & masks[1::2] for masks in levels[-1]))
    return levels


def _find_close_leaf_pairs(
    left: list[_TreeLevel], right: list[_TreeLevel], max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse two trees in bounded batches of node pairs and yield the fingerprint pairs within ``max_distance``."""
    root = np.zeros(1, np.int64)
    # Start one level above the roots so that they are compared like any other nodes.
    stack = [(max(len(left), len(right)), root, root)]
    while stack:
        height, a, b = stack.pop()
        if height == 0:
            yield np.stack([left[0][0][a], right[0][0][b]])
            continue
        candidate_pairs, right_children = [], _children(right, height, b)
        for child_a, *masks_a in _children(left, height, a):
            for child_b, *masks_b in right_children:
                matches = _min_hamming_distance(*masks_a, *masks_b) <= max_distance
                matches = np.flatnonzero(
                    matches & (child_a <= child_b) if left is right else matches
                )
                candidate_pairs.append((child_a[matches], child_b[matches]))
        a, b = (np.concatenate(side) for side in zip(*candidate_pairs, strict=True))
        for start in range(0, len(a), _PAIRS_PER_STEP):
            stack.append(
                (
                    height - 1,
                    a[start : start + _PAIRS_PER_STEP],
                    b[start : start + _PAIRS_PER_STEP],
                )
            )


def _children(
    tree: list[_TreeLevel], height: int, nodes: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return the left and right children of ``nodes`` with their masks, or just the root if ``height`` is above it."""
    ones, zeros = tree[min(height, len(tree)) - 1]
    children = [nodes] if height >= len(tree) else [2 * nodes, 2 * nodes + 1]
    return [(child, ones[child], zeros[child]) for child in children]
