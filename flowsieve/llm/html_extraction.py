"""Extract the main text of web pages using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node contains main text. Independent predictions can be inconsistent:
a paragraph may be kept inside a dropped sidebar, or an article kept without any of its children. Decoding
therefore selects the most likely labelling of the whole tree in which every kept node has a kept parent and every
kept element has a kept child. Pages are parsed within their input partitions, with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.frames import cached
from flowsieve.llm.corpus import (
    map_slices,
    apply_text_kernel,
    select_texts,
    sanitized_text,
)
from flowsieve.llm.dom import node_features, parse_pages
from flowsieve.storage import new_scratch_path

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class NodeModel:
    """Boosted trees stored as flat arrays with one entry per tree node. A leaf's child indices point to itself."""

    roots: np.ndarray
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict, for each feature row, the log-odds that its DOM node contains main text."""
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        flat_features = features.ravel(order="F")
        feature_offsets = self.features * len(features)
        for root in self.roots:
            node_ids = np.full(len(features), root)
            for _ in range(self.depth):
                node_ids = self.children.take(
                    2 * node_ids
                    + (
                        flat_features.take(feature_offsets.take(node_ids) + rows)
                        > self.thresholds.take(node_ids)
                    )
                )
            total += self.values.take(node_ids)
        return total


def train_node_model(
    examples: DataFrame, n_trees: int = 16, max_depth: int = 6
) -> NodeModel:
    """Train the node classifier with Spark ML on all nodes of the labelled pages (html, text).

    A text block is labelled positive if it matches a line of ``text``. An element is positive if any descendant is.
    """
    pages = examples.select(sanitized_text(), sanitized_text("html"))
    nodes = map_slices(
        pages, _label_nodes, "label double, features array<float>", _SLICE_BYTES
    )
    with cached(
        nodes.withColumn("features", array_to_vector("features"))
    ) as training_data:
        gbt_model = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.4,
            minInstancesPerNode=3,
            seed=0,
        ).fit(training_data)
    return _to_node_model(examples.sparkSession, gbt_model, max_depth)


def extract_main_text(pages: DataFrame, model: NodeModel) -> DataFrame:
    """Extract the main text, returning one row (page_id, url, text) per row of ``pages`` (page_id, url, html).

    The text contains the kept blocks in document order, one per line, with character references decoded and
    whitespace collapsed; ``<br>`` counts as whitespace. It is empty if the HTML is null or empty, or if no block is
    kept. Malformed markup and pages of any length or depth are parsed in full. Null ids, null URLs and duplicate
    rows pass through, empty input returns no rows, and other columns are ignored.
    """
    rows = select_texts(pages, col("page_id"), col("url"), name="html")
    return apply_text_kernel(
        rows, lambda: partial(_main_texts, model), "text string", _SLICE_BYTES
    )


def decode_tree(
    parents: Sequence[int], is_text: Sequence[bool], log_odds: Sequence[float]
) -> list[bool]:
    """Return the keep mask that maximises the total log-odds over a forest in document order.

    A kept non-root node requires a kept parent, and a kept non-text node requires a kept child. Ties are resolved
    by dropping the node.
    """
    gains = list(log_odds)
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if not is_text[node]:
            gains[node] += (
                min(0, gains[best_child[node]]) if best_child[node] >= 0 else -math.inf
            )
        if (parent := parents[node]) >= 0:
            gains[parent] += max(0, gains[node])
            if best_child[parent] < 0 or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    keep_mask: list[bool] = []
    for node, parent in enumerate(parents):
        keep_mask.append(
            gains[node] > 0
            if parent < 0
            else keep_mask[parent] and (gains[node] > 0 or best_child[parent] == node)
        )
    return keep_mask


def _main_texts(model: NodeModel, pages: pa.Array) -> list[list[str]]:
    nodes = parse_pages(pages.to_pylist())
    log_odds = model.log_odds(node_features(nodes)).tolist()
    keep_mask = decode_tree(
        [node.parent for node in nodes], [bool(node.text) for node in nodes], log_odds
    )
    blocks_by_page: list[list[str]] = []
    for node, is_kept in zip(nodes, keep_mask, strict=True):
        if node.parent < 0:
            blocks_by_page.append([])
        elif is_kept and node.text:
            blocks_by_page[-1].append(node.text)
    return [["\n".join(blocks) for blocks in blocks_by_page]]


def _label_nodes(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slices:
        nodes, main_texts = parse_pages(batch["html"].to_pylist()), iter(
            batch["text"].to_pylist()
        )
        labels, lines = np.zeros(len(nodes)), set()
        for node_id, node in enumerate(nodes):
            if node.parent < 0:
                lines = {
                    " ".join(line.split()) for line in next(main_texts).split("\n")
                }
            current_id = node_id if node.text and node.text in lines else -1
            while current_id >= 0 and not labels[current_id]:
                labels[current_id], current_id = 1, nodes[current_id].parent
        features = node_features(nodes)
        yield [
            labels,
            pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]),
        ]


def _to_node_model(
    spark: SparkSession, gbt_model: GBTClassificationModel, max_depth: int
) -> NodeModel:
    """Save the Spark ML model and load its trees as arrays, so inference can run in the task that parses a page."""
    path = f"{new_scratch_path(spark)}/trees"
    gbt_model.save(path)
    rows = sorted(
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    tree_ids = np.array([row.treeID for row in rows])
    roots = np.flatnonzero([row.id == 0 for row in rows])
    children = [
        (row.leftChild, row.rightChild) if row.leftChild >= 0 else (row.id, row.id)
        for row in rows
    ]
    return NodeModel(
        roots=roots,
        depth=max_depth,
        features=np.array([max(row.split.featureIndex, 0) for row in rows]),
        thresholds=np.array(
            [next(iter(row.split.leftCategoriesOrThreshold), 0.0) for row in rows]
        ),
        children=np.array(children) + roots[tree_ids, None],
        # Spark's margin is half the log-odds.
        values=2
        * np.array(gbt_model.treeWeights)[tree_ids]
        * [row.prediction for row in rows],
    )
