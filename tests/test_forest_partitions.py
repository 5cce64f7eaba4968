"""Tests for random forest input partitioning; each partition shuffles one histogram per node."""

from threading import Barrier

import pytest

from riskweave.models.catalog import Forest
from riskweave.models.classifiers import predict
from riskweave.models.inputs import impute_zeros
from tests.support import collect_sorted_rows


class PartitionCountingEstimator(Forest):
    def fit(self, dataset):
        return (
            dataset.rdd.getNumPartitions(),
            *dataset.selectExpr("count(*)", "sum(id)").first(),
        )


def make_fold_df(spark, n_rows, n_partitions):
    return spark.range(0, n_rows, 1, n_partitions).selectExpr("id", "id % 5 AS fold")


@pytest.mark.parametrize(
    ("settings", "n_rows", "given", "expected"),
    [
        ({}, 100_000, 20, 20),
        ({}, 1_000_000, 2, 2),
        ({}, 1_000_000, 35, 4),
        ({}, 16_000_000, 70, 10),
        ({"trees": 10}, 1_000_000, 35, 7),
        ({"max_depth": 3}, 1_000_000, 35, 35),
    ],
)
def test_large_forest_coalesces_input_without_row_loss(
    spark, settings, n_rows, given, expected
):
    (actual,) = PartitionCountingEstimator(**settings).fit_folds(
        make_fold_df(spark, n_rows, given), [0]
    )
    assert actual == (
        expected,
        n_rows * 4 // 5,
        sum(range(n_rows)) - sum(range(0, n_rows, 5)),
    )


def test_coalesced_folds_are_fitted_concurrently(spark):
    cores = spark.sparkContext.defaultParallelism
    folds = range(min(max(cores // 2, 1), 5))
    barrier = Barrier(len(folds), timeout=30)

    class BarrierForest(Forest):
        def fit(self, dataset):
            return barrier.wait()

    arrival_indices = BarrierForest().fit_folds(
        make_fold_df(spark, 1_000_000, 8 * cores), folds
    )
    assert sorted(arrival_indices) == list(folds)


def test_forest_on_coalesced_partitions_is_accurate_and_deterministic(spark):
    columns = (
        "*",
        "int(id % 7 > 4) AS label",
        "array(double(id % 7), sin(id)) AS values",
    )
    df = impute_zeros(make_fold_df(spark, 140_000, 12).selectExpr(*columns))
    models = Forest(trees=3).fit_folds(df, [0, 0])
    first, second = (
        collect_sorted_rows(predict(m, df.filter("id < 70")), "label", "score")
        for m in models
    )
    assert first == second and all(label == round(score) for label, score in first)
