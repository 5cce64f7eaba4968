"""A compact representation of MLlib regression trees, for cheaply scoring and saving thousands."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.models.inputs import FEATURES
from riskweave.models.matrices import map_matrix
from riskweave.shipping import register_module_by_value
from riskweave.storage import join_path, scratch_folder

register_module_by_value(__name__)

# Column holding the cumulative log-odds contribution of the trees applied so far.
TOTAL = "_total"
# Vector column holding only the features that a given set of trees splits on.
_USED_FEATURES = "_used"

# The required subset of the schema that MLlib uses to save a forest.
_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurityStats: array<double>, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""
# Small enough for a block to fit in the CPU cache while it is transposed.
_TRANSPOSE_BLOCK_ROWS = 128


class Node(NamedTuple):
    """A tree node. The root has index 0, and both child indices of a leaf point to itself.

    Attributes:
        left: Index of the child for rows whose feature value is at most the threshold.
        step: Log-odds contribution for rows that end at this node.
        gain: Reduction in weighted squared error from the split, summed over the node's rows.
    """

    feature: int
    threshold: float
    left: int
    right: int
    step: float
    gain: float

    @property
    def is_split(self) -> bool:
        return self.left != self.right


Tree = Sequence[Node]


def read_trees(
    spark: SparkSession, forest: RandomForestRegressionModel, scale: float, l2: float
) -> list[Tree]:
    """Extract a forest's trees, multiplying leaf values by `scale * weight / (weight + l2)`."""
    with scratch_folder(spark) as temp_dir:
        forest.save(temp_dir)
        saved_df = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(
            join_path(temp_dir, "data")
        )
        nodes = saved_df.selectExpr(
            "treeID", "nodeData.*", "nodeData.impurityStats[0] AS weight"
        )
        rows = nodes.selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
            "IF(leftChild < 0, id, leftChild)",
            "IF(rightChild < 0, id, rightChild)",
            f"nanvl(try_divide({scale}D * prediction * weight, weight + {l2}D), 0D)",
            "greatest(gain * weight, 0D)",
        )
        trees: dict[int, list[Node]] = {}
        for tree_id, _, *fields in sorted(rows.collect()):
            trees.setdefault(tree_id, []).append(
                Node(*(field or 0 for field in fields))
            )
    return list(trees.values())


def running_margins(offset: float, trees: Sequence[Tree], count: int) -> Column:
    """Return an array column of the cumulative log odds after each of the last `count` trees."""
    node_matrices = [np.array(tree, float) for tree in trees]

    def compute_margins(rows: np.ndarray) -> np.ndarray:
        columns = _transpose(rows)
        total, staged_margins = np.zeros(len(rows)), []
        for tree_index, nodes in enumerate(node_matrices):
            total += _steps(nodes, columns)
            if tree_index >= len(node_matrices) - count:
                staged_margins.append(offset + total)
        return np.array(staged_margins).T

    return map_matrix(compute_margins, vector_to_array(FEATURES), "array<double>")


def _select_used_features(
    rows: DataFrame, trees: Sequence[Tree]
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return the rows with `_USED_FEATURES` added, and node matrices reindexed to that vector.

    Transferring a feature to NumPy costs more than evaluating many splits on it.
    """
    node_matrices = [np.array(tree, float) for tree in trees]
    feature_indices = [
        nodes[:, Node._fields.index("feature")] for nodes in node_matrices
    ]
    used_indices = np.unique(np.concatenate(feature_indices)).astype(int)
    for indices in feature_indices:
        indices[:] = used_indices.searchsorted(indices)
    slicer = VectorSlicer(
        inputCol=FEATURES, outputCol=_USED_FEATURES, indices=used_indices.tolist()
    )
    return slicer.transform(rows), node_matrices


def add_tree_predictions(rows: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Add tree predictions to `TOTAL`. Incremental calls are bitwise identical to a single call."""
    if not trees:
        return rows
    sliced, node_matrices = _select_used_features(rows, trees)

    def update_totals(matrix: np.ndarray) -> np.ndarray:
        columns = _transpose(matrix)
        total = columns[-1].copy()
        for nodes in node_matrices:
            total += _steps(nodes, columns)
        return total

    inputs = F.concat(vector_to_array(_USED_FEATURES), F.array(TOTAL))
    return sliced.withColumn(TOTAL, map_matrix(update_totals, inputs, "double")).drop(
        _USED_FEATURES
    )


def _transpose(rows: np.ndarray) -> np.ndarray:
    columns = np.empty(rows.shape[::-1])
    for start in range(0, len(rows), _TRANSPOSE_BLOCK_ROWS):
        block = slice(start, start + _TRANSPOSE_BLOCK_ROWS)
        columns[:, block] = rows[block].T
    return columns


def _steps(nodes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each row's log-odds contribution from one tree, given as a node matrix.

    Each split is evaluated on an entire column. For shallow trees, this is several times faster
    than traversing the tree row by row.
    """
    node_fields = nodes.tolist()
    index_type = np.min_scalar_type(-len(nodes)).type
    return nodes[:, Node._fields.index("step")].take(
        _find_leaves(node_fields, index_type, columns, 0)
    )


def _find_leaves(
    node_fields: list[list[float]], number: type, columns: np.ndarray, node: int
) -> np.ndarray:
    """Return the index of the leaf that each row reaches from `node`."""
    feature, threshold, left, right, *_ = node_fields[node]
    if left == right:
        return number(node)
    left_leaves = _find_leaves(node_fields, number, columns, int(left))
    right_leaves = _find_leaves(node_fields, number, columns, int(right))
    return left_leaves + (columns[int(feature)] > threshold).view(np.int8) * (
        right_leaves - left_leaves
    )
