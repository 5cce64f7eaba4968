"""Tests for cross-validation, early stopping and the model catalog on synthetic data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskweave.concurrency import map_concurrently
from riskweave.models.boosting import (
    LIMIT,
    PATIENCE,
    Boosting,
    find_early_stopping_rounds,
)
from riskweave.models.catalog import MODELS, configure_model
from riskweave.models.classifiers import EventRate, PenalisedLogistic, predict
from riskweave.models.inputs import impute_extremes
from riskweave.models.trees import read_trees, running_margins
from riskweave.models.validation import Folds, cross_validate, out_of_fold_predict
from riskweave.plans.training import TrainingData
from riskweave.sources.feature_sets import FeatureSet
from tests import direct_models
from tests.support import pairwise_auc, get_physical_plan, collect_sorted_rows

FEATURES = ["signal", "gappy", "noise", "empty"]


@pytest.fixture(scope="module")
def planted():
    """Return 1,500 train and 100 test rows whose label depends on two of four features."""
    rng = np.random.default_rng(0)
    signal, weak_signal, mask_noise, label_noise = rng.normal(size=(4, 1600))
    pdf = pd.DataFrame(
        {
            "sk_id_curr": np.arange(1600) * 3,
            "target": (signal + 0.5 * weak_signal + 0.5 * label_noise > 1).astype(
                "int32"
            ),
            "signal": signal,
            "gappy": np.select(
                [mask_noise > 1, mask_noise < -2], [np.nan, np.inf], weak_signal
            ),
            "noise": rng.normal(size=1600),
            "empty": np.nan,
        }
    )
    return pdf[:1500], pdf[1500:]


def make_examples(spark, train, test):
    return TrainingData.of(
        FeatureSet(spark.createDataFrame(train), spark.createDataFrame(test))
    )


@pytest.fixture(scope="module")
def examples(spark, planted):
    return make_examples(spark, *planted)


def run(name, examples):
    spec = configure_model(
        name, {"round_limit": 4} if name.endswith("boosting") else {}
    )
    prepared = examples.prepared(spec.fill)
    return cross_validate(spec.classifier, prepared.folds, prepared.test)


def run_models(spark, names, examples):
    results = map_concurrently(
        spark, lambda name: run(name, examples), names, at_once=3
    )
    return dict(zip(names, results, strict=True))


@pytest.fixture(scope="module")
def results(spark, examples):
    return run_models(spark, MODELS, examples)


def collect_sorted_scores(result):
    return result.scores.toPandas().sort_values(
        ["test", "sk_id_curr"], ignore_index=True
    )


@pytest.mark.parametrize("name", MODELS)
def test_model_produces_valid_scores_and_meets_auc_threshold(results, planted, name):
    result = results[name]
    scores = collect_sorted_scores(result)
    train, test = scores[:1500], scores[1500:]
    assert scores.sk_id_curr.tolist() == list(range(0, 4800, 3))
    assert scores.score.between(0, 1).all()
    assert train.fold.tolist() == direct_models.assign_fold_ids(1500).tolist()
    assert test.target.isna().all() and test.fold.isna().all()
    assert result.auc == pytest.approx(pairwise_auc(train.target, train.score))
    assert result.fold_aucs[0] == pytest.approx(
        pairwise_auc(train.target[:300], train.score[:300])
    )
    assert min(result.auc, pairwise_auc(planted[1].target, test.score)) > 0.8


@pytest.mark.parametrize(
    ("name", "fill"),
    [
        ("naive_bayes", direct_models.with_zero_imputation),
        ("imputed_naive_bayes", direct_models.with_mean_imputation),
    ],
)
def test_naive_bayes_matches_reference_implementation(results, planted, name, fill):
    expected = direct_models.cross_val_predict(
        fill(direct_models.predict_gaussian_nb), *planted, FEATURES
    )
    np.testing.assert_allclose(
        collect_sorted_scores(results[name]).score, expected, rtol=0, atol=1e-10
    )


def test_out_of_fold_scores_have_no_label_leakage(spark, results, planted):
    train, test = planted
    flipped = train.assign(
        target=train.target.where(train.index >= 300, 1 - train.target)
    )
    names = ["weighted_boosting", "oversampled_boosting", "imputed_forest"]
    for name, flipped_result in run_models(
        spark, names, make_examples(spark, flipped[::-1], test)
    ).items():
        before = collect_sorted_scores(results[name]).score
        after = collect_sorted_scores(flipped_result).score
        np.testing.assert_allclose(after[:300], before[:300], rtol=1e-9, err_msg=name)
        assert not np.allclose(after[300:], before[300:])


def test_logistic_scoring_works_in_session_with_observed_metrics(spark):
    df = (
        spark.newSession()
        .range(8)
        .selectExpr("id % 2 AS label", "array(id / 8) AS values")
    )
    df.observe(Observation(), F.count("*")).collect()
    model = PenalisedLogistic().fit(impute_extremes(df))
    scores = predict(model, impute_extremes(df)).select("score").toPandas().score
    assert scores.mean() == pytest.approx(0.5, abs=1e-4)


def test_forest_ranks_rows_when_no_leaf_is_majority_positive(spark):
    df = spark.range(2000).selectExpr(
        "id AS sk_id_curr", "int(id % 10 = 0) AS target", "id % 2 AS x"
    )
    result = run("extra_trees", TrainingData.of(FeatureSet(df, df)))
    assert result.auc == pytest.approx(1 - 0.5 * 4 / 9)


def test_cross_validate_accepts_mllib_pipeline(spark, planted):
    assembler = VectorAssembler(inputCols=["noise"], outputCol="features")
    folds = Folds.of(spark.createDataFrame(planted[0]), "sk_id_curr", "target", k=3)
    result = cross_validate(
        Pipeline(stages=[assembler, DecisionTreeClassifier(seed=1)]), folds
    )
    assert len(result.models) == 3 and result.test.count() == 0
    assert result.auc == pytest.approx(0.5, abs=0.06)


def test_model_trained_on_single_class_predicts_that_class(spark):
    df = spark.range(4).selectExpr("id AS key", "int(id = 0) AS y", "'a' AS kind")
    result = cross_validate(
        EventRate("kind"), Folds.of(df, "key", "y"), df.limit(1).drop("y")
    )
    scores = [
        score
        for *_, score in collect_sorted_rows(result.scores, "test", "key", "score")
    ]
    assert scores == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3, (1 + 1 / 4) / 5])


def test_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="every y must be 0 or 1"):
        Folds.of(spark.range(3).selectExpr("id", "id AS y"), "id", "y")


def test_expression_based_models_score_all_folds_in_one_scan(examples, results):
    df = examples.prepared(MODELS["naive_bayes"].fill).folds.rows
    assert (
        get_physical_plan(out_of_fold_predict(results["naive_bayes"].models, df)).count(
            "Scan"
        )
        == 1
    )


def test_rejects_unknown_models_and_settings():
    with pytest.raises(ValueError, match="unknown model"):
        configure_model("crystal_ball")
    with pytest.raises(ValueError, match="no settings"):
        configure_model("naive_bayes", {"trees": 3})


@pytest.mark.parametrize(
    ("aucs", "expected"),
    [
        ([0.6, 0.7, 0.69, 0.68, 0.9], (2, 4)),
        ([0.6, 0.6, 0.6, 0.9], (1, 3)),
        ([0.6, 0.5, 0.7, 0.6], (3, 4)),
        ([None] * 5, (1, 3)),
    ],
)
def test_early_stopping_triggers_after_two_rounds_without_improvement(aucs, expected):
    assert find_early_stopping_rounds(aucs, patience=2) == expected


def test_boosting_predicts_using_best_round(examples):
    df = impute_extremes(examples.folds.rows)
    train_df = df.where("fold > 0")
    validation_df = df.where("fold = 0")
    model = Boosting(learning_rate=0.5, max_depth=1, patience=2).fit_and_stop(
        train_df, validation_df
    )
    assert len(model.aucs) == model.best_round + 2 > 4
    assert model.aucs[model.best_round - 1] == max(model.aucs)

    def score_validation_set(fitted):
        return (
            predict(fitted, validation_df)
            .select("id", "label", "score")
            .orderBy("id")
            .toPandas()
        )

    for n_rounds in (1, model.best_round, len(model.aucs)):
        scores = score_validation_set(replace(model, best_round=n_rounds))
        assert pairwise_auc(scores.label, scores.score) == pytest.approx(
            model.aucs[n_rounds - 1]
        )
    assert model.stopped_by == PATIENCE
    train_scores = predict(model, train_df).select("label", "score").toPandas()
    train_auc = pairwise_auc(train_scores.label, train_scores.score)
    assert model.train_aucs[model.best_round - 1] == pytest.approx(train_auc)


def test_boosting_does_not_split_below_min_gain(examples):
    model = Boosting(min_gain=1e6, round_limit=1).fit(
        impute_extremes(examples.folds.rows)
    )
    assert (model.aucs, model.stopped_by, len(model.trees[0])) == ([0.5], LIMIT, 1)


def test_extracted_trees_match_mllib_predictions(spark, examples):
    df = impute_extremes(examples.folds.rows)
    forest = RandomForestRegressor(numTrees=3, maxDepth=6, seed=1).fit(df)
    mean_prediction = running_margins(
        0.0, read_trees(spark, forest, scale=1 / 3, l2=0.0), 1
    )[0]
    predictions = (
        forest.transform(df)
        .select("prediction", mean_prediction.alias("own"))
        .toPandas()
    )
    np.testing.assert_allclose(predictions.own, predictions.prediction)
