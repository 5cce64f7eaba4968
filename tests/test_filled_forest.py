"""Tests for a forest that imputes missing values with training set means."""

from riskweave.models.catalog import Forest
from riskweave.models.classifiers import predict
from riskweave.models.inputs import MeanImputer
from tests.support import with_read_counter, collect_sorted_rows


def test_scans_input_once_to_compute_means_and_once_to_impute(spark):
    df = spark.range(0, 60, 1, 2).selectExpr(
        "id", "int(id % 3 = 0) AS label", "array(nullif(id % 6, 1), sin(id)) AS values"
    )
    instrumented_df, rows_read = with_read_counter(df)
    model = Forest(trees=3, max_depth=2, fill_means=True).fit(instrumented_df)
    assert rows_read.value == 2 * 60
    imputed_df = MeanImputer().fit(df).transform(df)
    expected_df = predict(Forest(trees=3, max_depth=2).fit(imputed_df), imputed_df)
    assert collect_sorted_rows(
        predict(model, df), "id", "score"
    ) == collect_sorted_rows(expected_df, "id", "score")
