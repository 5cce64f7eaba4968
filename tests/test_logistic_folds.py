"""Tests that logistic regression shares each pass over the data across folds."""

import pytest

from riskweave.models.classifiers import PenalisedLogistic
from riskweave.models.inputs import impute_zeros
from riskweave.models.validation import Folds, fit_fold_models
from tests.support import with_read_counter


def test_scan_count_is_determined_by_slowest_converging_fold(spark):
    df = spark.range(0, 60, 1, spark.sparkContext.defaultParallelism).selectExpr(
        "id",
        "id DIV 30 AS fold",
        "int(id % 3 = 0) AS label",
        "array(id % 6, sin(id)) AS values",
    )
    instrumented_df, read_counter = with_read_counter(df)
    class_counts = {
        (fold, label): (20, 10)[label] for fold in (0, 1) for label in (0, 1)
    }
    folds = Folds(impute_zeros(instrumented_df), "id", "label", 2, class_counts)
    models = fit_fold_models(PenalisedLogistic(), folds)
    assert read_counter.value == 60 * (1 + max(model.n_passes for model in models))
    standalone_model = PenalisedLogistic().fit(impute_zeros(df.filter("fold != 0")))
    assert models[0].weights == pytest.approx(standalone_model.weights, rel=1e-9)
