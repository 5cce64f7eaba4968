"""Tests for nulling invalid values, dropping sparse columns and imputing missing values."""

from math import inf, nan

import pytest

from riskweave.operators import cleaning, missing
from riskweave.queries import preparation
from riskweave.sources.schemas import RAW_TABLES, SCHEMAS
from riskweave.sources.tables import read_table
from tests.support import collect_sorted_rows


def column(spark, values, name="x"):
    return spark.createDataFrame(list(enumerate(values)), f"id int, {name} double")


def collect_column(df, name="x"):
    return [value for _, value in collect_sorted_rows(df, "id", name)]


def test_sentinels_match_exactly(spark):
    df = spark.createDataFrame(
        [(0, "XNA"), (1, "xna"), (2, "XNA ")], "id int, x string"
    )
    assert collect_column(cleaning.sentinel_to_null(df, {"x": "XNA"})) == [
        None,
        "xna",
        "XNA ",
    ]


def test_lower_bound_is_inclusive(spark):
    cleaned_df = cleaning.below_bound_to_null(
        column(spark, [-1.0, 0.0, 5.0, nan, -inf]), {"x": 0}
    )
    assert collect_column(cleaned_df) == [None, 0.0, 5.0, None, None]


def test_global_sentinel_skips_id_and_string_columns(spark):
    df = spark.createDataFrame([(365243, 365243, "365243")], "id long, n int, t string")
    cleaned_df = cleaning.global_sentinel_to_null(df, 365243, identifiers=["id"])
    assert cleaned_df.dtypes == df.dtypes
    assert collect_sorted_rows(cleaned_df) == [(365243, None, "365243")]


def test_rejects_rule_for_unknown_column(spark):
    with pytest.raises(ValueError, match="typo"):
        cleaning.sentinel_to_null(column(spark, [1.0]), {"typo": 0})


def test_cleaning_is_idempotent(spark, awkward_tables, tmp_path):
    first_run_df = preparation.clean_raw_tables(spark, awkward_tables, str(tmp_path))
    second_run_df = preparation.clean_raw_tables(spark, str(tmp_path))
    keys = ["table_name", "column_name", "n_rows"]
    assert collect_sorted_rows(
        second_run_df, *keys, "n_missing_before"
    ) == collect_sorted_rows(first_run_df, *keys, "n_missing_after")
    assert second_run_df.filter("n_blanked > 0").count() == 0
    for name in RAW_TABLES:
        assert read_table(spark, str(tmp_path), name).schema == SCHEMAS[name]


def test_keeps_column_with_exactly_ninety_percent_missing(spark):
    sparse_exprs = [f"IF(id >= {n}, 1D, NULL) AS gaps{n}" for n in (18, 19, 20)]
    df = spark.range(20).selectExpr(*sparse_exprs)
    assert missing.drop_sparse_columns(df).columns == ["gaps18"]
    assert missing.drop_sparse_columns(df, protect=["gaps20"]).columns == [
        "gaps18",
        "gaps20",
    ]


def test_column_sparse_in_either_split_is_dropped_from_both(spark):
    train_df = spark.range(5).selectExpr(
        "id", "1D AS a", "double('nan') AS b", "int(NULL) AS y"
    )
    test_df = spark.range(5).selectExpr("id", "double(NULL) AS a", "1D AS b")
    train_df, test_df = missing.drop_sparse_in_either(train_df, test_df)
    assert (train_df.columns, test_df.columns) == (["id", "y"], ["id"])


def test_pruned_splits_are_written_with_same_features(spark, tiny_tables, tmp_path):
    report_df = preparation.drop_sparse_in_either(spark, tiny_tables, str(tmp_path))
    retained_columns = {
        row.column_name for row in report_df.collect() if not row.dropped
    }
    assert (
        set(read_table(spark, str(tmp_path), "application_test").columns)
        == retained_columns
    )
    assert set(
        read_table(spark, str(tmp_path), "application_train").columns
    ) == retained_columns | {"target"}


def test_fills_nulls_and_infinities_with_constants(spark):
    df = column(spark, [1.0, None, inf, -inf])
    assert collect_column(missing.fill_constant(df, exclude=["id"])) == [
        1.0,
        0.0,
        inf,
        -inf,
    ]
    assert collect_column(missing.replace_infinite(df, exclude=["id"])) == [
        1.0,
        None,
        0.0,
        0.0,
    ]
    assert collect_column(missing.fill_non_finite(df, -9.0, exclude=["id"])) == [
        1.0,
        -9.0,
        -9.0,
        -9.0,
    ]


def test_train_means_ignore_test_values_and_infinities(spark, tmp_path):
    train_df = column(spark, [1.0, None, 3.0, inf]).selectExpr(
        "*", "double('inf') AS hopeless"
    )
    test_df = column(spark, [nan, 100.0]).selectExpr("*", "1D AS hopeless")
    missing.MeanImputer.fit(train_df, exclude=["id"]).save(
        spark, str(tmp_path / "means.json")
    )
    imputer = missing.MeanImputer.load(spark, str(tmp_path / "means.json"))
    assert imputer.dropped == ["hopeless"]
    assert collect_column(imputer.apply(train_df)) == [1.0, 2.0, 3.0, 2.0]
    assert collect_sorted_rows(imputer.apply(test_df)) == [(0, 2.0), (1, 100.0)]


def test_fill_column_mean_preserves_infinities(spark):
    imputed_df = missing.fill_column_mean(
        column(spark, [1.0, nan, 2.0, inf, None]), exclude=["id"]
    )
    assert collect_column(imputed_df) == [1.0, 1.5, 2.0, inf, 1.5]
