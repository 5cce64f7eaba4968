"""Tests for forest training concurrency across cross-validation folds."""

import time

import pytest

from riskweave.models.catalog import Forest
from riskweave.models.validation import Folds, fit_fold_models


@pytest.mark.parametrize(("partitions_per_core", "most_at_once"), [(1, 5), (8, 1)])
def test_limits_fold_concurrency_for_large_tables(
    spark, partitions_per_core, most_at_once
):
    active_fits, concurrency_samples = [], []

    class SpyForest(Forest):
        def fit(self, dataset):
            active_fits.append(self)
            concurrency_samples.append(len(active_fits))
            time.sleep(0.5)
            active_fits.pop()
            return dataset

    n_partitions = partitions_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, 1, n_partitions).selectExpr("id", "id % 2 AS y")
    train_dfs = fit_fold_models(SpyForest(), Folds.of(df, "id", "y"))
    assert max(concurrency_samples) == most_at_once
    for fold, train_df in enumerate(train_dfs):
        assert [row.id for row in train_df.collect()] == [
            n for n in range(100) if n // 20 != fold
        ]
