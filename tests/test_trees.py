"""Tests for computing cumulative boosted tree margins with column expressions."""

import pytest
from pyspark.sql import functions as F

from riskweave.models.inputs import impute_zeros
from riskweave.models.matrices import map_matrix
from riskweave.models.trees import Node, running_margins
from tests.support import collect_sorted_rows


def make_rounding_tree(depth):
    """Build a full binary tree that predicts ceil(feature), clipped to [0, 2 ** depth - 1]."""
    splits = [
        Node(
            0,
            (2 * offset + 1) * 2 ** (depth - level - 1) - 1,
            2 * node + 1,
            2 * node + 2,
            0,
            1,
        )
        for level in range(depth)
        for offset, node in enumerate(range(2**level - 1, 2 ** (level + 1) - 1))
    ]
    leaves = enumerate(range(len(splits), 2 * len(splits) + 1))
    return splits + [
        Node(0, 0.0, node, node, leaf_value, 0.0) for leaf_value, node in leaves
    ]


@pytest.mark.parametrize("count", [1, 4])
def test_running_margins_sum_leaf_values_across_tree_depths(spark, count):
    df = impute_zeros(
        spark.range(0, 300, 1, 1).selectExpr("id", "array(double(id)) AS values")
    )
    margins = running_margins(
        0.5, [make_rounding_tree(depth) for depth in (0, 6, 7, 9)], count
    )
    for x, actual in df.select("id", margins).collect():
        leaf_values = [0, min(x, 63), min(x, 127), x]
        assert actual == [0.5 + sum(leaf_values[: i + 1]) for i in range(4)][-count:]


def test_map_matrix_converts_null_to_nan(spark):
    df = spark.range(2).selectExpr("array(double(id), NULL) AS values")
    is_nan = map_matrix(
        lambda matrix: matrix != matrix, F.col("values"), "array<boolean>"
    )
    assert collect_sorted_rows(df.select(is_nan)) == [([False, True],)] * 2
