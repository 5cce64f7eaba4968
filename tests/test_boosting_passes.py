"""Tests for incremental prediction updates and caching across boosting passes."""

from dataclasses import replace

import pytest
from pyspark.ml.linalg import Vectors

from riskweave.models import boosting, trees
from riskweave.models.boosting import Boosting
from riskweave.models.trees import Node
from tests.test_boosting_histograms import make_synthetic_df

STUMPS = Boosting(max_depth=1, row_share=0.8, column_share=0.8, measure_train=False)


def get_cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_most_passes_evaluate_only_latest_tree(spark, monkeypatch):
    eval_count = spark.sparkContext.accumulator(0)
    original_steps = trees._steps

    def spy_steps(nodes, columns):
        eval_count.add(columns.shape[1])
        return original_steps(nodes, columns)

    monkeypatch.setattr(trees, "_steps", spy_steps)
    df = make_synthetic_df(spark, 200, 4)
    cached_before = get_cached_rdd_ids(spark)
    replace(STUMPS, round_limit=10).fit_and_stop(df, df)
    evals_per_pass = [0, 1, 1, 1, 1, 1, 1, 1, 8, 1]
    auc_evals = 10
    assert eval_count.value == 200 * (sum(evals_per_pass) + auc_evals)
    assert get_cached_rdd_ids(spark) <= cached_before


def test_incremental_totals_match_full_recomputation(spark, monkeypatch):
    df = make_synthetic_df(spark, 400, 6)
    classifier = replace(STUMPS, max_depth=3, round_limit=3)
    incremental_model = classifier.fit(df)
    monkeypatch.setattr(boosting, "_CHAINED_PASSES", 1)
    assert incremental_model == classifier.fit(df)


def test_failed_pass_does_not_leak_cached_rdds(spark, monkeypatch):
    def raise_error(**params):
        raise RuntimeError("no forest")

    monkeypatch.setattr(boosting, "RandomForestRegressor", raise_error)
    cached_before = get_cached_rdd_ids(spark)
    with pytest.raises(RuntimeError, match="no forest"):
        STUMPS.fit(make_synthetic_df(spark, 50, 2))
    assert get_cached_rdd_ids(spark) <= cached_before


def test_adds_tree_predictions_for_dense_and_sparse_vectors(spark):
    dense = Vectors.dense(0, 9, 9, 1)
    sparse = Vectors.sparse(4, {1: 9})
    df = spark.createDataFrame(
        [(dense, 0.5), (sparse, 0.25)], ["features", trees.TOTAL]
    )
    stump = [Node(3, 0.5, 1, 2, 0, 1), Node(0, 0, 1, 1, -1, 0), Node(0, 0, 2, 2, 2, 0)]
    result_df = trees.add_tree_predictions(df, [stump, [Node(0, 0, 0, 0, 10, 0)]])
    assert result_df.collect() == [(dense, 12.5), (sparse, 9.25)]


def test_pass_prunes_features_not_used_in_splits(spark, monkeypatch):
    cell_counters = []
    original_map_matrix = trees.map_matrix

    def spy_map_matrix(function, arrays, return_type):
        cell_counters.append(cell_counter := spark.sparkContext.accumulator(0))

        def count_and_apply(matrix):
            cell_counter.add(matrix.size)
            return function(matrix)

        return original_map_matrix(count_and_apply, arrays, return_type)

    monkeypatch.setattr(trees, "map_matrix", spy_map_matrix)
    df = make_synthetic_df(spark, 200, 40)
    first_tree, _ = replace(STUMPS, round_limit=2).fit_and_stop(df, df).trees
    n_features_plus_total = len({node.feature for node in first_tree}) + 1
    assert cell_counters[0].value == 200 * n_features_plus_total
