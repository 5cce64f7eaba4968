"""Tests for projections, filters, train/test splits and packed tables."""

from math import nan

import pytest

from riskweave.operators import columns, rows
from riskweave.operators.packed import PackedTable
from tests.support import assert_same_table, collect_sorted_rows


@pytest.fixture
def mixed(spark):
    return spark.createDataFrame(
        [(1, 5, 0.5, "x"), (2**60 + 1, None, nan, None)],
        "id long, `a.b` int, c double, t string",
    )


def test_projection_selects_drops_and_renames_columns(mixed):
    projected_df = columns.project_columns(
        mixed, ["t", "a.b", "c"], drop=["c"], rename={"a.b": "n"}
    )
    assert projected_df.columns == ["t", "n"]
    with pytest.raises(ValueError, match="nope"):
        columns.project_columns(mixed, drop=["nope"])


def test_selects_columns_by_type(mixed):
    assert columns.select_by_type(mixed, columns.TEXT, keep=["id"]).columns == [
        "id",
        "t",
    ]
    assert columns.numeric_columns(mixed, exclude=["id"]) == ["a.b", "c"]


def test_unpivot_without_numeric_columns_returns_no_rows(mixed):
    assert columns.unpivot_numeric(mixed.select("id", "t"), ["id"]).count() == 0


def test_casts_ids_from_strings_and_floats(spark):
    ids_df = spark.createDataFrame(
        [("100002.0", 5e8), (None, nan)], "a string, b double"
    )
    cast_df = columns.cast_ids(ids_df, ["a", "b"], "int")
    assert cast_df.dtypes == [("a", "int"), ("b", "int")]
    assert collect_sorted_rows(cast_df) == [(None, None), (100002, 500_000_000)]


def test_cast_ids_raises_on_overflow(mixed):
    with pytest.raises(Exception, match="id is not a whole number of type int"):
        columns.cast_ids(mixed, ["id"], "int").collect()


def test_null_and_nan_keys_are_dropped(mixed):
    assert collect_sorted_rows(rows.drop_null_keys(mixed, ["c"]), "id") == [(1,)]
    assert collect_sorted_rows(rows.drop_null_keys(mixed, ["id", "a.b"]), "id") == [
        (1,)
    ]


def test_train_test_union_and_split_round_trip(spark):
    train_df = spark.createDataFrame(
        [(1, 0, "a"), (1, 0, "a")], "id int, y int, t string"
    )
    test_df = spark.createDataFrame([("b", 2)], "t string, id int")
    union_df = rows.union_train_test(train_df, test_df)
    assert collect_sorted_rows(union_df) == [
        (1, 0, "a", 0),
        (1, 0, "a", 0),
        (2, None, "b", 1),
    ]
    split_train_df, split_test_df = rows.split_train_test(union_df, label="y")
    assert_same_table(split_train_df.drop("test"), train_df)
    assert collect_sorted_rows(split_test_df) == [(2, "b", 1)]


def test_packed_join_matches_left_join(spark, mixed):
    features_df = spark.createDataFrame(
        [(1, 7, None), (99, 8, 1.0)], "id long, n long, m double"
    )
    packed = PackedTable.of(mixed, ["id"]).attach(
        [PackedTable.of(features_df, ["id"])], "id"
    )
    assert_same_table(packed.stored().unpack(), mixed.join(features_df, "id", "left"))
    assert packed.null_counts() == (
        2,
        {"id": 0, "a.b": 1, "c": 0, "t": 1, "n": 1, "m": 2},
    )
    assert packed.cells(["id"]).count() == 8
