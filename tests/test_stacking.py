"""Tests for merging and stacking base model scores against a reference implementation."""

import numpy as np
import pytest
from riskweave.queries import stacking, stacking_sql
from riskweave.queries.common_sql import APPLICATIONS
from tests import direct_models
from tests.support import run_sql

COLUMNS = [f"base_{letter}" for letter in "abcdef"]
RATINGS = ["ext_source_1", "ext_source_2", "ext_source_3"]


@pytest.fixture(scope="module")
def merged(small_tables):
    merged_pdf = run_sql(
        f"""
        SELECT scores.*, {", ".join(RATINGS)}
        FROM ({stacking_sql.MERGED_SCORES}) scores LEFT JOIN {APPLICATIONS} USING (sk_id_curr, test)
        ORDER BY sk_id_curr""",
        small_tables,
    ).to_pandas()
    return merged_pdf[merged_pdf.test == 0], merged_pdf[merged_pdf.test == 1]


def scores(spark, *rows):
    df = spark.createDataFrame(
        list(rows), "model_name string, sk_id_curr long, target int"
    )
    return df.selectExpr("*", "'v' AS feature_version", "sk_id_curr / 10 AS score")


@pytest.mark.parametrize(
    ("query", "features"),
    [
        (stacking.stack_models, COLUMNS),
        (stacking.stack_with_applicant_features, COLUMNS + RATINGS),
    ],
)
def test_stacked_scores_match_reference_model(
    spark, small_tables, merged, query, features
):
    model = direct_models.with_zero_imputation(direct_models.predict_logistic)
    result_pdf = query(spark, small_tables).orderBy("test", "sk_id_curr").toPandas()
    expected = direct_models.cross_val_predict(model, *merged, features)
    np.testing.assert_allclose(result_pdf.score, expected, rtol=0, atol=1e-6)


def test_stacker_weights_match_reference_model(spark, small_tables, merged):
    train_pdf = merged[0]
    fold_ids = direct_models.assign_fold_ids(len(merged[0]))
    weights_pdf = stacking.stacker_weights(spark, small_tables).toPandas()
    weights_pdf = weights_pdf.pivot(index="fold", columns="term", values="weight")
    for fold in range(5):
        fit_pdf = train_pdf[fold_ids != fold]
        expected = direct_models.fit_logistic_weights(
            fit_pdf[COLUMNS].values, fit_pdf.target.values
        )
        actual = weights_pdf.loc[fold, ["intercept", *stacking.BASE_MODELS]]
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-5)
