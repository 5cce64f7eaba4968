"""Tests for full-history, windowed, two-level, incremental and custom aggregations."""

from dataclasses import replace
from itertools import product
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import aggregate, series
from riskweave.operators.history import (
    LATEST,
    SliceSpec,
    history_slice,
    slice_statistics,
)
from riskweave.operators.incremental import merge_summaries, summarise
from riskweave.operators.rollup import HistoryBlock, aggregate_block
from tests.support import (
    approx_rows,
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
)

BALANCES = [10.0, 20.0, None, 40.0, 50.0, 60.0, 70.0, 80.0]
PIECEWISE = [series.min_max_diff, series.last_minus_first, series.largest_rise]
BLOCK = HistoryBlock("history", "id", "h", exclude=["month"], count_rows=True)


def make_history_df(spark, *values_per_key):
    rows = [
        (key, month, value)
        for key, values in enumerate(values_per_key)
        for month, value in enumerate(values)
    ]
    return spark.createDataFrame(rows[::-1], "id int, month int, x double")


def test_full_history_statistics(spark):
    df = make_history_df(spark, BALANCES, [5.0], [None, nan], [1.0, inf], [inf, -inf])
    spec = {"x": ["min", "max", "mean", "var", "sum", "nunique"]}
    assert collect_sorted_rows(
        aggregate.aggregate_by_spec(df, "id", spec, "h", count_rows=True)
    ) == approx_rows(
        (0, 10, 80, 47.142857, 657.142857, 330, 7, 8),
        (1, 5, 5, 5, None, 5, 1, 1),
        (2, None, None, None, None, 0, 0, 2),
        (3, 1, inf, inf, None, inf, 2, 2),
        (4, -inf, inf, None, None, None, 2, 2),
    )


def test_null_values_count_towards_slice_length(spark):
    df = make_history_df(spark, BALANCES, [5.0], [inf, inf])
    earliest_spec = SliceSpec(["month"], ["x"], lengths=[6])
    short_history_stats = [(1, 5, 0, 0), (2, inf, None, None)]
    assert collect_sorted_rows(
        slice_statistics(df, "id", earliest_spec, "h")
    ) == approx_rows((0, 36, 18.547237, 50), *short_history_stats)
    assert collect_sorted_rows(
        slice_statistics(df, "id", replace(earliest_spec, end=LATEST), "h")
    ) == approx_rows((0, 60, 14.142136, 40), *short_history_stats)


@pytest.mark.parametrize(
    ("end", "expected"), [("earliest", [2, 3, 4, 1]), ("latest", [4, 3, 2, 1])]
)
def test_history_slice_sorts_nulls_last_and_breaks_ties_by_next_column(
    spark, end, expected
):
    df = spark.createDataFrame(
        [(0, None, 1), (0, -2, 2), (0, -2, 3), (0, -1, 4)],
        "id int, month int, line int",
    )
    sliced_df = history_slice(df, "id", ["month", "line"], 9, end)
    assert [
        line for _, line in collect_sorted_rows(sliced_df, "place", "line")
    ] == expected


def test_long_slice_of_hot_key_is_complete(spark):
    df = spark.range(20_000).selectExpr("int(id < 10) AS key", "id")
    sliced_df = history_slice(df, "key", ["id"], 1500)
    assert [row_id for (row_id,) in collect_sorted_rows(sliced_df, "id")] == list(
        range(1510)
    )


def test_detail_rows_roll_up_to_parent_through_child_table(spark):
    tables = {
        "credits": spark.createDataFrame(
            [(1, 2), (1, 7), (2, 9)], "owner int, credit int"
        ),
        "reports": spark.createDataFrame(
            [(2, 1), (2, 3), (7, 6), (1, 99)], "credit int, x int"
        ),
    }
    detail = HistoryBlock("reports", "credit", "report", statistics=["mean"])
    block = HistoryBlock("credits", "owner", "c", exclude=["credit"], detail=detail)
    assert collect_sorted_rows(aggregate_block(block, tables)) == [(1, 4.0), (2, None)]


def test_merged_summaries_match_full_recompute(spark):
    batches = [
        [],
        [None],
        [3.0],
        [1.0, 4.0, nan],
        [2e8, 2e8 + 1],
        [inf],
        [-inf, 1.0],
        [inf, -inf],
    ]
    old, new = zip(*product(batches, batches[1:]), strict=True)
    old = make_history_df(spark, *old)
    new = make_history_df(spark, *new)
    merged_df = merge_summaries(BLOCK, summarise(BLOCK, old), summarise(BLOCK, new))
    assert_same_table(merged_df, summarise(BLOCK, old.union(new)))


def test_summarise_rejects_non_mergeable_features(spark):
    with pytest.raises(ValueError, match="cannot be updated"):
        summarise(
            BLOCK, make_history_df(spark, [1.0]).selectExpr("*", "'open' AS status")
        )


def second_value(values):
    return values.iloc[1] if len(values) > 1 else None


def test_custom_aggregates_receive_full_ordered_series(spark):
    df = make_history_df(spark, [5.0, 3.0, None, inf, 2.0], [7.0], [None, nan])
    agg_funcs = [*PIECEWISE, second_value, len]
    result = series.custom_aggregate(df, "id", ["month"], {"x": agg_funcs}, "h")
    assert result.columns[-2:] == ["h_x_second_value", "h_x_len"]
    assert collect_sorted_rows(result) == [
        (0, 3.0, -3.0, -1.0, 3.0, 5.0),
        (1, 0.0, 0.0, None, None, 1.0),
        (2, None, None, None, None, 2.0),
    ]


def test_custom_aggregate_handles_groups_spanning_partitions_and_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    values = [np.random.default_rng(size).normal(size=size) for size in (3, 900, 2, 15)]
    agg_funcs = [*PIECEWISE, second_value]
    df = make_history_df(session, *(x.tolist() for x in values))
    result = series.custom_aggregate(df, "id", ["month"], {"x": agg_funcs}, "h")
    assert collect_sorted_rows(result) == approx_rows(
        *(
            (key, np.ptp(x), x[-1] - x[0], np.diff(x).max(), x[1])
            for key, x in enumerate(values)
        )
    )


def test_native_aggregates_avoid_udfs_and_combine_with_python_aggregates(spark):
    df = make_history_df(spark, [5.0, 3.0, 4.0], [7.0])
    latest = series.NativeAggregate("latest", F.max_by)
    native_df = series.custom_aggregate(df, "id", ["month"], {"x": [latest]}, "h")
    assert "Arrow" not in get_physical_plan(
        native_df
    ) and "partial_max_by" in get_physical_plan(native_df)
    mixed_df = series.custom_aggregate(
        df, "id", ["month"], {"x": [len, latest, max]}, "h"
    )
    assert collect_sorted_rows(mixed_df) == [(0, 3.0, 4.0, 5.0), (1, 1.0, 7.0, 7.0)]


def test_custom_aggregate_rejects_anonymous_functions(spark):
    with pytest.raises(ValueError, match="needs a name"):
        series.custom_aggregate(
            make_history_df(spark, [1.0]), "id", ["month"], {"x": [lambda x: 0]}, "h"
        )
