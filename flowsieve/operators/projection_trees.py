"""Approximate nearest neighbour search with a forest of random projection trees (Dasgupta and Freund, STOC 2008).

Each tree splits a class along random directions until no leaf exceeds ``leaf_rows``, and rows are compared only
within their leaf. Compute and shuffle costs are linear per tree, and one pass over the data builds eight levels.
Trees are added until the target recall is reached on a sample of probe rows whose exact neighbours are known.
The number of trees required depends mainly on the intrinsic dimensionality of a class rather than its size.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
)

from flowsieve.frames import get_shuffle_partitions
from flowsieve.functions.distances import find_nearest_neighbors
from flowsieve.functions.draws import below, seeded_hash
from flowsieve.functions.matrices import to_matrix
from flowsieve.operators.joins import Lookup, compute_salt
from flowsieve.operators.neighbours import CANDIDATE_SCHEMA, select_nearest_candidates
from flowsieve.settings import SEED
from flowsieve.storage import materialize

RECALL = 0.95
LEAF_ROWS = 8192

_PILOT_ROWS = 1000
_MOST_BRANCHES = 256
_SAMPLE_ROWS_PER_BRANCH = 64
_LANE_ROWS = 65_536
_POINT_COLUMNS = ("row_id", "group", "features", "wanted")


def forest_search(
    points: DataFrame, count: int, recall: float = RECALL, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """Run an approximate search for ``nearest_neighbours``, adding trees until each class reaches ``recall``."""
    class_sizes = _find_oversized_nodes(points, "group", leaf_rows)
    # A class that fits in a single leaf is searched exhaustively, so it needs no probe rows.
    is_probe = coalesce(
        below(col("size"), SEED, "pilot", "row_id") < _PILOT_ROWS, lit(False)
    )
    points = class_sizes.attach(
        points, "group", compute_salt("row_id"), "left"
    ).withColumn("wanted", col("wanted") | is_probe)
    nearest_df = select_nearest_candidates(
        _search_trees(points, range(1), count, leaf_rows), count
    )
    if not class_sizes.rows:
        return nearest_df

    large_classes_df = points.filter(col("size").isNotNull())
    ground_truth_df = _cogroup_with_selected_rows(
        large_classes_df,
        "group",
        is_probe,
        partial(_find_neighbour_candidates, count),
        CANDIDATE_SCHEMA,
    )
    probes_df = materialize(
        select_nearest_candidates(ground_truth_df, count)
        .groupBy("row_id", "group")
        .agg(F.max("distance").alias("radius"))
    )
    num_trees = 1
    while True:
        nearest_df = materialize(nearest_df)
        observed_recall = avg((col("distance") <= col("radius")).cast("int")).alias(
            "found"
        )
        low_recall_classes = Lookup.of(
            nearest_df.join(probes_df, ["row_id", "group"])
            .groupBy("group")
            .agg(observed_recall)
            .filter(f"found < {recall}")
        )
        if not low_recall_classes.rows:
            return nearest_df
        new_tree_ids = range(
            num_trees,
            _estimate_required_trees(
                num_trees,
                low_recall_classes.table.agg(F.min("found")).first()[0],
                recall,
            ),
        )
        candidates_df = _search_trees(
            low_recall_classes.attach(points, "group", compute_salt("row_id")),
            new_tree_ids,
            count,
            leaf_rows,
        )
        nearest_df = select_nearest_candidates(
            nearest_df.drop("neighbour_rank").unionByName(candidates_df), count
        )
        num_trees = new_tree_ids.stop


def _estimate_required_trees(
    num_trees: int, observed_recall: float, recall: float
) -> int:
    """Estimate the number of trees needed to reach ``recall``, assuming trees miss neighbours independently."""
    estimate = (
        num_trees
        * math.log(1 - min(recall, 0.999))
        / math.log(1 - max(observed_recall, 0.05))
    )
    return max(num_trees + 1, math.ceil(estimate))


def _find_oversized_nodes(rows: DataFrame, key: str, leaf_rows: int) -> Lookup:
    return Lookup.of(
        rows.groupBy(key)
        .agg(F.count("*").alias("size"))
        .filter(col("size") > leaf_rows)
    )


def _search_trees(
    points: DataFrame, tree_ids: range, count: int, leaf_rows: int
) -> DataFrame:
    """Build the given trees for every class and find each ``wanted`` row's nearest neighbours within its leaves."""
    roots = explode(
        array(*[seeded_hash(SEED, f"tree {tree_id}", "group") for tree_id in tree_ids])
    ).alias("node")
    frontier_df = points.select(*_POINT_COLUMNS, roots)
    leaf_dfs = []
    # Size branches at two thirds of leaf capacity so that sampling error rarely forces another pass.
    num_branches = least(ceil(col("size") * 1.5 / leaf_rows), lit(_MOST_BRANCHES))
    in_sample = below(
        col("size"), SEED, "cut", "node", "row_id"
    ) < _SAMPLE_ROWS_PER_BRANCH * col("branches")
    while (
        oversized_nodes := _find_oversized_nodes(frontier_df, "node", leaf_rows)
    ).rows:
        with_size_df = oversized_nodes.attach(
            frontier_df, "node", compute_salt("row_id"), "left"
        )
        leaf_dfs.append(
            with_size_df.filter(col("size").isNull()).select(frontier_df.columns)
        )
        to_split_df = with_size_df.filter(col("size").isNotNull()).withColumn(
            "branches", num_branches
        )
        frontier_df = materialize(
            _cogroup_with_selected_rows(
                to_split_df, "node", in_sample, _route_to_subtree, frontier_df.schema
            )
        )

    def search_leaf(leaf: pa.Table) -> pa.Table:
        return _find_neighbour_candidates(count, leaf.filter(leaf["wanted"]), leaf)

    # The search is expensive per row, so fix the partition count to stop AQE from coalescing small partitions.
    partitioned_df = reduce(DataFrame.union, leaf_dfs, frontier_df).repartition(
        get_shuffle_partitions(points.sparkSession), "node"
    )
    return partitioned_df.groupBy("node").applyInArrow(search_leaf, CANDIDATE_SCHEMA)


def _cogroup_with_selected_rows(
    rows: DataFrame,
    key: str,
    is_selected: Column,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Split each ``key`` group into bounded buckets and call ``func`` on its few selected rows and each bucket."""
    num_buckets = ceil(col("size") / _LANE_ROWS)
    selected_df = rows.filter(is_selected).withColumn(
        "lane", explode(sequence(lit(0), num_buckets - 1))
    )
    bucketed_df = rows.withColumn("lane", below(num_buckets, SEED, "lane", "row_id"))
    combined_df = selected_df.withColumn("is_chosen", lit(True)).union(
        bucketed_df.withColumn("is_chosen", lit(False))
    )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        selected_mask = bucket["is_chosen"].to_numpy()
        return func(
            bucket.filter(selected_mask).sort_by("row_id"),
            bucket.filter(~selected_mask),
        )

    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return (
        combined_df.repartition(num_partitions, key, "lane")
        .groupBy(key, "lane")
        .applyInArrow(process_bucket, schema)
    )


def _find_neighbour_candidates(
    count: int, seekers: pa.Table, candidates: pa.Table
) -> pa.Table:
    if not seekers.num_rows:
        return pa.table({})
    query_arrays, candidate_arrays = (
        (to_matrix(table["features"]), table["row_id"].to_numpy())
        for table in (seekers, candidates)
    )
    neighbours = find_nearest_neighbors(
        *query_arrays, *candidate_arrays, count, np.full(seekers.num_rows, np.inf)
    )
    return (
        seekers.select(["row_id", "group"])
        .take(neighbours.seeker)
        .append_column("neighbour_row_id", candidates["row_id"].take(neighbours.point))
        .append_column("distance", pa.array(neighbours.distance))
    )


def _route_to_subtree(sample: pa.Table, rows: pa.Table) -> pa.Table:
    """Route a node's rows through the subtree built from ``sample``. Every bucket builds the same subtree."""
    rng = np.random.default_rng(rows["node"][0].as_py() % 2**64)
    vectors = to_matrix(rows["features"])
    node_ids = np.empty(rows.num_rows, np.int64)
    stack = [
        (
            to_matrix(sample["features"]),
            np.arange(rows.num_rows),
            rows["branches"][0].as_py(),
        )
    ]
    while stack:
        sample_vectors, row_indices, num_branches = stack.pop()
        if num_branches == 1 or len(sample_vectors) < 2:
            node_ids[row_indices] = rng.integers(2**63)
            continue
        direction = _sample_projection_direction(sample_vectors, rng)
        left_branches = num_branches // 2
        threshold = np.quantile(
            sample_vectors @ direction, left_branches / num_branches, method="midpoint"
        )
        is_left_sample = sample_vectors @ direction <= threshold
        is_left = vectors[row_indices] @ direction <= threshold
        stack.append(
            (sample_vectors[is_left_sample], row_indices[is_left], left_branches)
        )
        stack.append(
            (
                sample_vectors[~is_left_sample],
                row_indices[~is_left],
                num_branches - left_branches,
            )
        )
    return rows.select(_POINT_COLUMNS).append_column("node", pa.array(node_ids))


def _sample_projection_direction(
    vectors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a direction biased towards high-variance axes, where a split separates the fewest neighbours."""
    centred = vectors - np.median(vectors, axis=0)
    unit_vectors = centred / np.maximum(
        np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return np.sign(unit_vectors @ rng.normal(size=vectors.shape[1])) @ unit_vectors
