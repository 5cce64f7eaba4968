"""Tests for broadcast and salted joins, row numbering, top-k and fold assignment."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskweave.operators.folds import assign_folds
from riskweave.operators.joins import LookupTable, join_features, restrict_to_cohort
from riskweave.operators.ordering import (
    MAX_SINGLE_PARTITION_ROWS,
    head_rows,
    sort_rows,
    top_k,
)
from tests.support import assert_same_table, max_partition_fraction, collect_sorted_rows


@pytest.fixture
def skewed(unmerged_spark):
    """Return 24,000 skewed rows: half have key 0 and some have a null key."""
    return unmerged_spark.range(0, 24_000, 1, 16).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 997 END AS key", "id"
    )


def test_join_features_keeps_entities_without_history(spark):
    entities_df = spark.createDataFrame([(1,), (2,)], "id int")
    features_df = spark.createDataFrame([(1, 4), (3, 5)], "id int, h_count int")
    assert collect_sorted_rows(join_features(entities_df, [features_df], "id")) == [
        (1, 4),
        (2, None),
    ]


def test_restrict_to_cohort_does_not_fan_out_or_deduplicate(spark):
    history_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    cohort_df = spark.createDataFrame([(1,), (1,), (1,), (None,)], "id int")
    assert collect_sorted_rows(restrict_to_cohort(history_df, cohort_df, "id")) == [
        (1,),
        (1,),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(skewed, how):
    lookup_df = (
        skewed.filter("id < 700")
        .selectExpr("key", "string(key) || '!' AS name")
        .distinct()
    )
    broadcast = LookupTable.of(lookup_df, ["key"])
    salted = LookupTable.of(lookup_df, ["key"], max_broadcast_bytes=100)
    assert broadcast.fits_broadcast and not salted.fits_broadcast
    assert_same_table(salted.join(skewed, how), broadcast.join(skewed, how))


def test_salting_reduces_partition_skew(skewed):
    lookup_df = skewed.selectExpr("key", "key + 1 AS next").distinct()
    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        max_partition_fraction(
            LookupTable.of(lookup_df, ["key"], max_broadcast_bytes=0).join(skewed)
        )
        < 0.2
    )


@pytest.mark.parametrize("ascending", [True, False])
def test_sort_rows_matches_global_row_number_without_skew(skewed, ascending):
    order = [
        (F.asc_nulls_last if ascending else F.desc_nulls_last)(c) for c in ("key", "id")
    ]
    expected = skewed.withColumn(
        "place", F.row_number().over(Window.orderBy(*order)).cast("long")
    )
    numbered_df = sort_rows(skewed, ["key", "id"], ascending)
    assert_same_table(numbered_df, expected)
    assert max_partition_fraction(numbered_df) < 0.2


def test_sort_rows_distributes_tied_keys_across_partitions(skewed):
    numbered_df = sort_rows(skewed.dropna(), ["key"])
    row_numbers, keys = zip(
        *collect_sorted_rows(numbered_df, "place", "key"), strict=True
    )
    assert row_numbers == tuple(range(1, len(row_numbers) + 1)) and list(
        keys
    ) == sorted(keys)
    assert max_partition_fraction(numbered_df) < 0.25


def test_head_rows_without_limit_returns_all_rows(spark):
    df = spark.createDataFrame([(None,), (10,), (20,)], "line int")
    assert collect_sorted_rows(head_rows(df, ["line"], 2)) == [(10, 1), (20, 2)]
    for limit in (3, 4, None):
        assert collect_sorted_rows(head_rows(df, ["line"], limit)) == [
            (None, 3),
            (10, 1),
            (20, 2),
        ]


def test_top_k_breaks_ties_by_name_and_excludes_null_and_nan(spark):
    rows = [("b", 2.0), ("a", 2.0), ("c", None), ("d", float("nan")), ("e", 1.0)]
    ranked_df = top_k(
        spark.createDataFrame(rows, "name string, x double"), "x", 4, "name"
    )
    assert collect_sorted_rows(ranked_df, "rank", "name") == [
        (1, "a"),
        (2, "b"),
        (3, "e"),
    ]


@pytest.mark.parametrize(
    "head",
    [
        lambda df, n: head_rows(df, ["x", "id"], n),
        lambda df, n: top_k(df, "-x", n, "id", "place"),
    ],
    ids=["head_rows", "top_k"],
)
def test_large_limit_preserves_prefix_and_stays_distributed(unmerged_spark, head):
    df = unmerged_spark.range(2 * MAX_SINGLE_PARTITION_ROWS).selectExpr(
        "id", "nullif(id % 9, 4) AS x"
    )
    small_df = head(df, MAX_SINGLE_PARTITION_ROWS)
    large_df = head(df, MAX_SINGLE_PARTITION_ROWS + 1)
    assert large_df.count() == MAX_SINGLE_PARTITION_ROWS + 1
    assert_same_table(
        large_df.filter(F.col("place") <= MAX_SINGLE_PARTITION_ROWS), small_df
    )
    assert max_partition_fraction(large_df) < 0.5


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [(0, ""), (3, "012"), (5, "01234"), (12, "000111223344"), (14, "00011122233344")],
)
def test_remainder_rows_are_assigned_to_first_folds(spark, n_rows, expected):
    df = spark.range(n_rows).selectExpr("id * id - 20 AS id").repartition(3)
    assert (
        "".join(str(fold) for _, fold in collect_sorted_rows(assign_folds(df, "id")))
        == expected
    )


def test_folds_within_groups_match_ntile(skewed):
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.withColumn("fold", F.ntile(7).over(window) - 1)
    assert_same_table(assign_folds(skewed, "id", 7, within=["key"]), expected)
