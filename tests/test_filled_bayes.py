"""Tests for naive Bayes with per-fold mean imputation."""

import numpy as np

from riskweave.models.catalog import NaiveBayes
from riskweave.models.validation import out_of_fold_predict
from tests import direct_models
from tests.support import approx_rows, with_read_counter, collect_sorted_rows


def make_three_fold_df(spark, features_sql):
    return spark.range(0, 60, 1, 2).selectExpr(
        "id",
        "id DIV 20 AS fold",
        "int(id % 4 = 0) AS label",
        f"array({features_sql}) AS values",
    )


def test_scans_input_once_to_fit_all_folds_and_once_to_score(spark):
    df = make_three_fold_df(
        spark,
        """IF(id % 7 = 0, double('inf'), sin(id)), nullif(id % 6, 1), IF(id < 20, id, NULL),
        IF(id % 4 = 0, NULL, cos(id)), NULL""",
    )
    instrumented_df, rows_read = with_read_counter(df)
    models = NaiveBayes(fill_means=True).fit_folds(instrumented_df, range(3))
    scored_pdf = out_of_fold_predict(models, instrumented_df).toPandas()
    assert rows_read.value == 2 * 60
    x = np.stack(scored_pdf["values"]).astype(float)
    y = scored_pdf.label.to_numpy()
    reference_predict = direct_models.with_mean_imputation(
        direct_models.predict_gaussian_nb
    )
    for fold_mask in (scored_pdf.fold == fold for fold in range(3)):
        expected = reference_predict(x[~fold_mask], y[~fold_mask], x[fold_mask])
        np.testing.assert_allclose(
            scored_pdf.score[fold_mask], expected, rtol=0, atol=1e-10
        )


def test_predicts_class_prior_for_constant_and_all_null_features(spark):
    df = make_three_fold_df(spark, "IF(id % 7 = 0, NULL, 0.1D), NULL")
    models = NaiveBayes(fill_means=True).fit_folds(df, range(3))
    assert collect_sorted_rows(out_of_fold_predict(models, df), "score") == approx_rows(
        *[(0.25,)] * 60
    )
