"""Tests for curriculum mixing: token targets, sampling and training order."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import queries
from riskweave.llm.mixing import (
    allocate_token_budget,
    assign_schedules_round_robin,
    build_schedule_table,
    build_training_order,
)
from riskweave.sources.tables import read_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def reference_allocate_budget(sizes, weights, budget, max_epochs):
    targets = {}
    while unallocated := [source for source in sizes if source not in targets]:
        rate = (budget - sum(targets.values())) / sum(weights[s] for s in unallocated)
        capped = [s for s in unallocated if rate * weights[s] > max_epochs * sizes[s]]
        targets |= {
            s: min(rate * weights[s], max_epochs * sizes[s])
            for s in capped or unallocated
        }
    return targets


def test_positions_follow_inverse_cdf_of_schedule(spark):
    sources = {"rising": (0, 2), "steady": (1, 1), "paused": (3, 0, 0, 3)}
    rows = [
        (3 * i + n, "a b", source)
        for i in range(50)
        for n, source in enumerate(sources)
    ]
    allocated_df = allocate_token_budget(
        spark.createDataFrame(rows, DOCS_WITH_SOURCE_SCHEMA),
        build_schedule_table(spark, sources),
    )
    ordered_df = build_training_order(allocated_df)
    samples = ordered_df.collect()
    assert "rangepartitioning(position" in get_physical_plan(ordered_df)
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )

    quantiles = (np.arange(50) + 0.5) / 50
    first_half = (1 - np.sqrt(1 - 2 * quantiles[:25])) / 3
    expected = {
        "rising": np.sqrt(quantiles),
        "steady": quantiles,
        "paused": [*first_half, *(1 - first_half[::-1])],
    }
    for source, positions in expected.items():
        assert [s.position for s in samples if s.source == source] == pytest.approx(
            list(positions)
        )


def test_result_is_independent_of_partitioning(spark, tiny_tables):
    other_spark = spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", 3)
    first_df, second_df = (
        queries.curriculum_mix(session, tiny_tables) for session in (spark, other_spark)
    )
    assert collect_sorted_rows(first_df, "doc_id", "taken") == collect_sorted_rows(
        second_df, "doc_id", "taken"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b c", None),
        (1, "a b c", None),
        (None, "d\te", None),
        (2, None, "empty"),
    ]
    rows += [
        (3, "", ""),
        (4, generate_text(1, 100_000), ""),
        (5, "not wanted", "unscheduled"),
    ]
    docs = spark.createDataFrame(rows, DOCS_WITH_SOURCE_SCHEMA)
    docs = with_conflicting_columns(docs, "size", "lot", "doc", "epoch")
    schedules = build_schedule_table(
        spark, dict.fromkeys([None, "", "empty", "absent"], (1, 1))
    )
    allocated_df = allocate_token_budget(docs, schedules, budget=5, max_epochs=2)
    assert collect_sorted_rows(
        allocated_df, "doc_id", "size", "target", "taken", "lot"
    ) == [
        (None, 2, 16, 4, "lot"),
        (1, 3, 16, 6, "lot"),
        (1, 3, 16, 6, "lot"),
        (2, 0, 0, 0, "lot"),
        (3, 0, 200_000, 0, "lot"),
        (4, 100_000, 200_000, 200_000, "lot"),
        (5, 2, 0, 0, "lot"),
    ]
    assert (
        collect_sorted_rows(build_training_order(allocated_df), "epoch")
        == [(0,)] * 4 + [(1,)] * 4
    )


def test_accepts_custom_size_column(spark):
    docs = spark.createDataFrame(
        [(1, "a", "s"), (3, "b", "s"), (-2, "c", "s")], DOCS_WITH_SOURCE_SCHEMA
    )
    allocated_df = allocate_token_budget(
        docs, build_schedule_table(spark, {"s": (1, 1)}), size=F.col("doc_id")
    )
    assert collect_sorted_rows(allocated_df, "taken") == [(0,), (1,), (3,)]


def test_handles_empty_input_and_rejects_invalid_schedules(spark):
    empty_df = spark.createDataFrame([], DOCS_WITH_SOURCE_SCHEMA)
    assert (
        build_training_order(
            allocate_token_budget(
                empty_df, assign_schedules_round_robin(empty_df, [(1, 1)])
            )
        ).collect()
        == []
    )
    docs = spark.createDataFrame([(1, "a", "s")], DOCS_WITH_SOURCE_SCHEMA)
    with pytest.raises(ValueError, match="schedule"):
        allocate_token_budget(docs, build_schedule_table(spark, {"s": (1, -1)}))


def test_assigns_schedules_round_robin_in_code_point_order_nulls_last(spark):
    docs = spark.createDataFrame(
        [(0, "", name) for name in ("é", None, "b", "Z", "b")], DOCS_WITH_SOURCE_SCHEMA
    )
    assignments = dict(
        assign_schedules_round_robin(docs, [(5, 5), (2, 2), (1, 1)]).collect()
    )
    assert assignments == {"Z": [5, 5], "b": [2, 2], "é": [1, 1], None: [5, 5]}


def test_query_meets_token_target_for_each_source(spark, small_tables):
    docs = read_table(spark, small_tables, "documents").toPandas().set_index("doc_id")
    docs["size"] = [len(text.encode().split()) for text in docs.text]
    sizes = docs.groupby("source")["size"].sum().to_dict()
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = reference_allocate_budget(sizes, weights, 1.5 * sum(sizes.values()), 2)

    mix = queries.curriculum_mix(spark, small_tables).toPandas().set_index("doc_id")
    assert mix["size"].to_dict() == docs["size"].to_dict()
    assert (mix.taken <= 2 * mix["size"]).all()
    assert mix.first_position.dropna().is_monotonic_increasing
    for source, rows in mix.groupby("source"):
        assert set(rows.source_size) == {sizes[source]}
        assert list(rows.target) == pytest.approx([targets[source]] * len(rows))
        assert math.isclose(rows.taken.sum(), targets[source], abs_tol=0.5)
        assert (rows.taken % rows["size"] > 0).sum() <= 1
