"""End-to-end tests on the sample tables: feature builds, training, stacking and the CLI."""

import json
import logging

import numpy as np
import pytest

from riskweave import cli
from riskweave.plans.training import train_models
from tests import direct_models
from tests.support import pairwise_auc, read_csv_folder, read_report

pytestmark = pytest.mark.slow

MODELS = ["naive_bayes", "extra_trees"]


def list_part_files(base_dir, pattern):
    return {path.name for path in base_dir.glob(f"{pattern}/part-*")}


@pytest.fixture(scope="module")
def work(spark, small_tables, tmp_path_factory):
    """Run all pipeline stages through the CLI and return the work directory."""
    work_dir = tmp_path_factory.mktemp("work")
    cli.main(
        ["run", "--tables", small_tables, "--work", str(work_dir), "--models", *MODELS]
    )
    return work_dir


def test_pipeline_writes_features_predictions_and_submission(work):
    feature_report = json.loads((work / "1.3-features.json").read_text())
    train, test = (
        read_csv_folder(work / f"1.3-features-{split}") for split in ("train", "test")
    )
    assert (len(train) + len(test), len(train.columns)) == (
        feature_report["n_rows"],
        feature_report["n_columns"],
    )
    assert list(train.columns.drop("target")) == list(test.columns)
    assert feature_report["dropped_columns"] and not set(
        feature_report["dropped_columns"]
    ) & set(train.columns)

    predictions = read_csv_folder(work / "predictions" / "1.3-extra_trees")
    auc = pairwise_auc(predictions.target, predictions.extra_trees)
    model_report = json.loads((work / "reports" / "1.3-extra_trees.json").read_text())
    assert auc > 0.65 and model_report["pooled_auc"] == pytest.approx(auc)
    submission = read_csv_folder(work / "submissions" / "1.3-stack")
    assert sorted(submission.sk_id_curr) == sorted(test.sk_id_curr)
    assert submission.target.between(0, 1).all()
    stacking_report = read_report(work, "1.3-stack")
    assert stacking_report["rows_before_merge"]["train"] == dict.fromkeys(
        MODELS, len(train)
    )
    assert stacking_report["rows_after_merge"] == {
        "train": len(train),
        "test": len(test),
    }


@pytest.mark.parametrize(
    ("model", "fill"),
    [
        ("naive_bayes", direct_models.with_zero_imputation),
        ("imputed_naive_bayes", direct_models.with_mean_imputation),
    ],
)
def test_naive_bayes_matches_reference_on_pipeline_features(spark, work, model, fill):
    train, test = (
        read_csv_folder(work / f"1.3-features-{split}") for split in ("train", "test")
    )
    feature_columns = test.columns.drop(["sk_id_curr", "test"])
    reference_predict = fill(direct_models.predict_gaussian_nb)
    expected = direct_models.cross_val_predict(
        reference_predict, train, test, feature_columns
    )
    scores_df = train_models(spark, str(work), "1.3", [model])[model].scores
    actual = scores_df.orderBy("test", "sk_id_curr").toPandas().score
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_cli_query_prints_and_saves_results(spark, tiny_tables, tmp_path, capsys):
    command = ["query", "--name", "profiles.class_balance", "--tables", tiny_tables]
    cli.main(command)
    assert "row_share" in capsys.readouterr().out
    cli.main([*command, "--save", str(tmp_path / "balance")])
    assert spark.read.parquet(str(tmp_path / "balance")).count() == 2
