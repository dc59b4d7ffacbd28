"""Vectorised batch inference for saved random forests, several times faster than row-by-row scoring."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class _Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node id.

    The children of node n are `children[2n]` and `children[2n + 1]`. Leaves point to themselves.
    """

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray


def predicted_class(
    spark: SparkSession, forest_path: str, max_depth: int, features: list[Column]
) -> Column:
    """Predict the class with a saved `RandomForestClassificationModel`. Features must be continuous and non-null."""
    raw_nodes = spark.read.parquet(f"{forest_path}/data").select("treeID", "nodeData.*")
    nodes = raw_nodes.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "nvl(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "IF(leftChild < 0, array(id, id), array(leftChild, rightChild)) AS children",
        "impurityStats",
    )
    nodes_by_tree = {}
    for tree_id, _, *node in sorted(nodes.collect()):
        nodes_by_tree.setdefault(tree_id, []).append(node)
    trees = [
        _build_tree(*map(np.array, zip(*tree_nodes)))
        for tree_nodes in nodes_by_tree.values()
    ]

    def predict_batch(*columns: pa.Array) -> pa.Array:
        values = np.column_stack([column.to_numpy() for column in columns]).ravel()
        row_offsets = np.arange(0, len(values), len(columns))
        votes = np.zeros((len(row_offsets), trees[0].shares.shape[1]))
        for tree in trees:
            node_ids = np.zeros_like(row_offsets)
            for _ in range(max_depth):
                node_ids = tree.children[
                    2 * node_ids
                    + (
                        values[row_offsets + tree.features[node_ids]]
                        > tree.thresholds[node_ids]
                    )
                ]
            votes += tree.shares.take(node_ids, axis=0)
        return pa.array(votes.argmax(axis=1), pa.int32())

    return F.arrow_udf(predict_batch, "int")(*features)


def _build_tree(
    features: np.ndarray,
    thresholds: np.ndarray,
    children: np.ndarray,
    weights: np.ndarray,
) -> _Tree:
    # Sum left to right to match Spark's floating-point rounding, so that near-ties resolve the same way.
    totals = weights.cumsum(axis=1)[:, -1:]
    return _Tree(
        features,
        thresholds,
        children.ravel(),
        weights / np.where(totals == 0, np.inf, totals),
    )
