"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from riskweave.models.inputs import impute_zeros
from riskweave.operators.columns import numeric_columns
from riskweave.plans.training import TrainingData
from riskweave.queries import deliveries, features, rollups, stacking
from riskweave.sources.feature_sets import FeatureSet
from riskweave.sources.tables import read_applications
from tests.support import get_physical_plan


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+)", plan)


def test_full_history_block_uses_partial_aggregation_and_one_shuffle(
    spark, tiny_tables
):
    plan = get_physical_plan(features.installment_features(spark, tiny_tables))
    assert find_shuffles(plan) == ["hashpartitioning"]
    assert plan.index("Exchange") < plan.index("partial_min")


def test_history_slices_limit_rows_and_prune_columns_before_single_shuffle(
    spark, tiny_tables
):
    plan = get_physical_plan(rollups.build_recent_history_features(spark, tiny_tables))
    assert find_shuffles(plan) == ["hashpartitioning"]
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*24, Partial", plan)
    assert "contract_status" not in plan and "cnt_instalment" not in plan


def test_packed_feature_blocks_are_not_broadcast(spark, tiny_tables):
    plan = get_physical_plan(features.matrix_table(spark, tiny_tables))
    assert re.findall(r"(\w+Join) \[sk_id_curr", plan) == ["SortMergeJoin"] * 7


def test_feature_matrix_joins_do_not_reshuffle_blocks(unmerged_spark, tiny_tables):
    plan = get_physical_plan(features.matrix_table(unmerged_spark, tiny_tables))
    # One shuffle each for the applicants, five full-history aggregates and two history slices.
    assert len(re.findall(r"Exchange hashpartitioning\(sk_id_curr", plan)) == 8
    assert not re.search(r"SinglePartition|Python|Arrow|Cartesian|Broadcast", plan)


def test_training_data_is_materialised_only_after_imputation(spark, tiny_tables):
    train_df, test_df = (
        df.select(numeric_columns(df)) for df in read_applications(spark, tiny_tables)
    )
    training_data = TrainingData.of(FeatureSet(train_df, test_df))
    assert "ExistingRDD" not in get_physical_plan(training_data.folds.rows)
    assert "FileScan" not in get_physical_plan(
        training_data.prepared(impute_zeros).folds.rows
    )


def test_merge_predictions_uses_one_shuffle_per_split(spark, tiny_tables):
    plan = get_physical_plan(stacking.merge_predictions(spark, tiny_tables))
    assert len(find_shuffles(plan)) == 2 and "Join" not in plan
    assert "EqualTo(feature_version,1.3)" in plan


def test_csv_type_inference_splits_each_line_once(spark, tiny_tables):
    assert (
        get_physical_plan(deliveries.infer_csv_types(spark, tiny_tables)).count(
            "split("
        )
        == 1
    )
