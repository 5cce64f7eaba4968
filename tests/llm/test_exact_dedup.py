"""Tests for exact deduplication with an extendible hash index."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from riskweave.llm import queries, queries_sql
from riskweave.llm.exact_dedup import HashDirectory, HashIndex
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def test_directory_doubles_only_when_split_bucket_is_at_global_depth():
    two_buckets = HashDirectory().split(np.array([1]))
    three_buckets = two_buckets.split(np.array([0, 1]))
    assert (three_buckets.global_depth, list(three_buckets.buckets)) == (
        2,
        [0, 0, 2, 3],
    )
    four_buckets = three_buckets.split(np.array([1, 1, 0, 0]))
    assert (four_buckets.global_depth, list(four_buckets.buckets)) == (2, [0, 1, 2, 3])


def test_splits_only_buckets_over_capacity(spark):
    keys = [0, 1 << 60, 2 << 60, 3 << 60, 7 << 60]
    loads = spark.createDataFrame([(key, 10) for key in keys], "key long, load long")
    assert list(HashDirectory().grown_for(loads, capacity=25).local_depths) == [
        2,
        2,
        1,
        1,
    ]


@pytest.mark.parametrize("index", [HashIndex(bucket_bytes=1000), HashIndex(key_bits=2)])
def test_duplicate_groups_are_exact_with_small_buckets_and_hash_collisions(
    spark, index
):
    texts = [generate_text(i % 40, 8) if i % 3 else "Hot Text" for i in range(150)]
    texts += [
        "hot text",
        "ÉTÉ",
        "été",
        "ÉtÉ",
        "hot text ",
        None,
        "",
        *[generate_text(1, 50_000)] * 2,
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(normalised).hexdigest(),
        )
        for normalised, ids in groups.items()
        for doc_id in ids
    ]
    assert collect_sorted_rows(
        index.mark_copies(make_documents_df(spark, texts, 5)).drop("text")
    ) == sorted(expected)


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    rows = [
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (1, "c"),
        (None, "b"),
        (-5, "a"),
        (1, "a"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "key", "row", "doc", "kept", "entry"
    )
    marked_df = HashIndex().mark_copies(docs)
    assert marked_df.count() == len(rows)
    assert collect_sorted_rows(
        marked_df.filter("kept"), "text", "doc_id", "keep_id", "group_size", "doc"
    ) == [
        ("a", 1, 1, 4, "doc"),
        ("b", None, None, 2, "doc"),
        ("c", 1, 1, 1, "doc"),
    ]


def test_deduplicates_incrementally_against_persisted_index(spark, tmp_path):
    index = HashIndex(bucket_bytes=400)
    first_path = f"{tmp_path}/first"
    second_path = f"{tmp_path}/second"
    index.mark_copies(make_documents_df(spark, ["old", "old"]), first_path)
    new_docs = make_documents_df(
        spark, [(7, "OLD"), *((10 + i, generate_text(i, 9)) for i in range(30))]
    )
    rows_by_id = collect_by_id(
        index.mark_copies(new_docs, second_path, earlier=first_path)
    )
    assert (rows_by_id[7].keep_id, rows_by_id[7].group_size, rows_by_id[7].kept) == (
        1,
        3,
        False,
    )
    assert all(rows_by_id[10 + i].kept for i in range(30))
    assert spark.read.parquet(f"{second_path}/buckets").count() == 31
    assert spark.read.parquet(f"{second_path}/directory").count() >= 8


def test_handles_empty_input(spark):
    assert HashIndex().mark_copies(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_sql(queries_sql.EXACT_COPIES, small_tables)
    assert_same_table(queries.exact_copies(spark, small_tables), expected)
