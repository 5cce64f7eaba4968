"""Tests that both imputation strategies for a feature set share their training data."""

import pytest

from riskweave.models.validation import lay_out
from riskweave.plans import repair
from riskweave.sources.feature_sets import FeatureSet
from tests.support import with_read_counter


def test_training_rows_are_shuffled_and_sorted_once(spark, tmp_path, monkeypatch):
    counters = []

    def lay_out_with_counter(*args):
        instrumented_df, counter = with_read_counter(lay_out(*args))
        counters.append(counter)
        return instrumented_df

    monkeypatch.setattr(repair, "lay_out", lay_out_with_counter)
    df = spark.range(0, 50, 1, 2).selectExpr(
        "id AS sk_id_curr",
        "int(id >= 40) AS test",
        "int(id % 4 = 0) target",
        "nullif(id % 6, 1) x",
    )
    feature_set = FeatureSet(df.where("test = 0"), df.where("test = 1").drop("target"))
    train_pdf = (
        repair.impute_and_score(feature_set, str(tmp_path)).where("test = 0").toPandas()
    )
    assert [counter.value for counter in counters] == [40]
    assert list(train_pdf.filter(like="score").mean()) == pytest.approx([0.25, 0.25])
