"""Tests for the memory budget boosting uses to batch MLlib's node histogram aggregation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from riskweave.models import boosting
from riskweave.models.catalog import MODELS
from riskweave.models.inputs import impute_zeros


def make_synthetic_df(spark, n_rows, n_features):
    values_expr = f"transform(sequence(1, {n_features}), n -> double(pmod(xxhash64(id, n), 1000)))"
    df = spark.range(0, n_rows, 1, 1).selectExpr("id", f"{values_expr} AS values")
    label_expr = "int(values[0] + values[1] + pmod(xxhash64(id), 2000) > 2200) AS label"
    return impute_zeros(df.selectExpr("*", label_expr)).drop("values")


def record_histogram_sizes(monkeypatch, **overrides):
    """Patch the regressor and return a list that records each pass's histogram budget in MB."""
    budgets_mb = []

    def make_regressor(**params):
        estimator = RandomForestRegressor(**params | overrides)
        budgets_mb.append(estimator.getMaxMemoryInMB())
        return estimator

    monkeypatch.setattr(boosting, "RandomForestRegressor", make_regressor)
    return budgets_mb


def test_batched_histogram_aggregation_produces_same_trees(spark, monkeypatch):
    df = make_synthetic_df(spark, 12_000, 40)
    classifier = replace(
        MODELS["deep_boosting"].classifier, round_limit=25, column_share=1.0
    )
    budgets_mb = record_histogram_sizes(monkeypatch)
    batched_model = classifier.fit(df)
    assert budgets_mb == [4]
    record_histogram_sizes(monkeypatch, maxMemoryInMB=256)
    for actual, expected in zip(
        batched_model.trees, classifier.fit(df).trees, strict=True
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.parametrize(
    ("name", "n_rows"), [("deep_boosting", 2_000), ("weighted_boosting", 12_000)]
)
def test_uses_default_memory_budget_for_few_rows_or_nodes(
    spark, monkeypatch, name, n_rows
):
    budgets_mb = record_histogram_sizes(monkeypatch)
    replace(MODELS[name].classifier, round_limit=1).fit(
        make_synthetic_df(spark, n_rows, 2)
    )
    assert budgets_mb == [RandomForestRegressor().getMaxMemoryInMB()]
