"""Tests for ROC AUC per score array position, used to evaluate boosting rounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators.metrics import roc_auc_by_position
from tests.support import pairwise_auc, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("rows_per_range", [40, 1000])
def test_computes_exact_auc_per_position_without_explode(spark, rows_per_range):
    df = spark.range(0, 300, 1, 3).selectExpr(
        "nullif(id % 3, 2) AS y",
        """array(sin(id) + id % 3, id % 7, 1, IF(id % 4 = 0, NULL, cos(id)),
            double(element_at(array('-0.0', '0', 'nan', 'inf', '-inf'), int(id / 7 % 5) + 1))) s""",
    )
    labels, scores = map(np.array, zip(*df.collect(), strict=True))
    scores_by_position = np.nan_to_num(scores.astype(float)).T
    auc_df = roc_auc_by_position(df, "y", F.col("s"), 300, rows_per_range)
    assert "Generate" not in get_physical_plan(auc_df)
    assert collect_sorted_rows(auc_df) == [
        (position, 100, 200, pairwise_auc(labels, values))
        for position, values in enumerate(scores_by_position)
    ]


def test_single_class_returns_null_auc_and_empty_input_returns_no_rows(spark):
    df = spark.range(3).selectExpr("1 AS y", "array(id / 3) AS s")
    assert collect_sorted_rows(roc_auc_by_position(df, "y", F.col("s"), 3)) == [
        (0, 3, 0, None)
    ]
    assert (
        collect_sorted_rows(
            roc_auc_by_position(df.filter("s[0] > 5"), "y", F.col("s"), 0)
        )
        == []
    )
