"""Tests for label encoding and one-hot encoding."""

import pytest

from riskweave.operators.encoding import (
    fit_label_codes,
    fit_one_hot_codes,
    sparse_one_hot_encode,
    label_encode,
    one_hot_encode,
)
from tests.support import assert_same_table, collect_sorted_rows


def make_text_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "id int, t string")


def test_label_codes_follow_code_point_order_with_nulls_last(spark):
    encoded_df = label_encode(
        make_text_df(spark, ["b", "B", "a", None, "", "\U0001f600", "Ａ", "b"])
    )
    assert [code for _, code in collect_sorted_rows(encoded_df)] == [
        3,
        1,
        2,
        6,
        0,
        5,
        4,
        3,
    ]


def test_all_null_column_is_encoded_as_zero(spark):
    assert collect_sorted_rows(label_encode(make_text_df(spark, [None]))) == [(0, 0)]


@pytest.mark.parametrize("max_inline", [1, 10])
def test_unseen_categories_get_same_code_as_null(spark, max_inline):
    encoder = fit_label_codes(make_text_df(spark, ["a", "b"]), max_inline=max_inline)
    assert collect_sorted_rows(
        encoder.apply(make_text_df(spark, ["b", "new", None]))
    ) == [(0, 1), (1, 2), (2, 2)]


def test_large_vocabulary_lookup_join_matches_inline_encoding(spark):
    df = spark.range(600).selectExpr(
        "id", "IF(id % 7 = 0, NULL, string(id % 200)) AS many", "string(id % 3) AS few"
    )
    encoder = fit_label_codes(df, max_inline=5)
    assert (list(encoder.inline), list(encoder.tables)) == (["few"], ["many"])
    assert_same_table(encoder.apply(df), label_encode(df))


def test_one_hot_encodes_null_as_all_zeros(spark):
    encoded_df = one_hot_encode(make_text_df(spark, ["x", "y", None]))
    assert encoded_df.columns == ["id", "t_x", "t_y"]
    assert collect_sorted_rows(encoded_df) == [(0, 1, 0), (1, 0, 1), (2, 0, 0)]


def test_one_hot_avoids_column_name_collisions(spark):
    df = make_text_df(spark, ["A", "a", "a ", "b"]).selectExpr("*", "9 AS T_B")
    encoder = fit_one_hot_codes(df)
    assert [indicator.title for indicator in encoder.indicators] == [
        "t_A",
        "t_a",
        "t_a ",
        "t_b",
    ]
    encoded_df = encoder.apply(df)
    assert len({name.lower().strip() for name in encoded_df.columns}) == 6
    assert [row[2:].index(1) for row in collect_sorted_rows(encoded_df)] == [0, 1, 2, 3]


def test_one_hot_indexes_every_category_in_large_vocabulary(spark):
    df = spark.range(30_000).selectExpr(
        "id", "string(10000 + id % 12000) AS t", "'x' AS a"
    )
    assert len(fit_one_hot_codes(df).indicators) == 12_001
    encoded_df = sparse_one_hot_encode(df, ["id"])
    assert encoded_df.count() == 60_000
    assert encoded_df.filter(
        "indicator_index != IF(column_name = 'a', 0, 1 + id % 12000)"
    ).isEmpty()
