"""Tests for duplicate substring removal against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm import queries
from riskweave.llm.suffix_dedup import group_equal_windows, remove_duplicate_substrings
from riskweave.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_suffix_dedup(texts, threshold):
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - threshold + 1):
            if (window := data[start : start + threshold]) in seen:
                removed[start : start + threshold] = True
            seen.add(window)
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        results.append(
            ([*map(tuple, spans)], np.frombuffer(data, np.uint8)[~removed].tobytes())
        )
    return results


def run_suffix_dedup(docs_df, **options):
    rows = (
        remove_duplicate_substrings(docs_df, **options)
        .orderBy("doc_id", "text")
        .collect()
    )
    return [([*map(tuple, row.removed_spans)], bytes(row.kept_bytes)) for row in rows]


@settings(deadline=None)
@given(st.text("abé", min_size=12, max_size=80), st.integers(1, 12))
def test_radix_sort_groups_equal_windows_in_sorted_order(text, threshold):
    data = text.encode()
    positions = np.arange(len(data) - threshold + 1)
    order, is_group_start = group_equal_windows(
        np.frombuffer(data, np.uint8), positions, positions == 0, threshold
    )

    def get_window(start):
        return data[start : start + threshold]

    groups = [
        set(members)
        for _, members in groupby(sorted(positions, key=get_window), get_window)
    ]
    actual = [
        set(group) for group in np.split(order, np.flatnonzero(is_group_start))[1:]
    ]
    assert actual == [group for group in groups if len(group) > 1]


def test_removes_only_later_occurrences_of_full_windows(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    texts = [
        f"{generate_text(3, 40)} {passage}",
        f"{passage} {generate_text(4, 40)} {passage}!",
        None,
        "",
        "x" * 100,
        "y" * 101,
        "ab" * 2000,
        passage.encode()[:99].decode(errors="ignore"),
        passage.encode()[99:190].decode(errors="ignore"),
        long_text,
        f"é{long_text[70_000:140_000]}è",
        f"Ω{passage}",
        f"é{passage}",
    ]
    assert run_suffix_dedup(make_documents_df(spark, texts)) == reference_suffix_dedup(
        texts, 100
    )


def test_skewed_buckets_match_reference(spark):
    rng = random.Random(5)
    noise = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    texts = [
        *noise,
        *[generate_text(6, 8)] * 25,
        *(f"{i} a very common line {i}" for i in range(40)),
    ]
    rng.shuffle(texts)
    assert run_suffix_dedup(
        make_documents_df(spark, texts), threshold=11, bucket_size=6
    ) == reference_suffix_dedup(texts, 11)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(7, 30)
    other_text = generate_text(8, 30)
    docs_df = make_documents_df(
        spark, [(None, text), (1, text), (1, text), (2, text), (2, other_text)]
    )
    docs_df = with_conflicting_columns(
        docs_df, "start", "bytes", "variant", "removed_spans", "kept_bytes"
    )
    rows = remove_duplicate_substrings(docs_df).collect()
    actual = sorted(
        (row.doc_id or 0, row.text == text, len(row.removed_spans)) for row in rows
    )
    assert actual == [
        (0, True, 0),
        (1, True, 0),
        (1, True, 0),
        (2, False, 0),
        (2, True, 1),
    ]
    assert {(row.start, row.variant) for row in rows} == {("start", "variant")}


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert run_suffix_dedup(make_documents_df(spark, [])) == []
    with pytest.raises(ValueError, match="threshold"):
        remove_duplicate_substrings(make_documents_df(spark, []), threshold=0)


def test_query_returns_hash_of_deduplicated_bytes(spark, tiny_tables):
    docs = sorted(read_table(spark, tiny_tables, "documents").collect())
    actual = collect_by_id(queries.repeated_passages(spark, tiny_tables))
    for doc, (spans, kept_bytes) in zip(
        docs, reference_suffix_dedup([d.text for d in docs], 100), strict=True
    ):
        size = len(doc.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert actual[doc.doc_id] == (
            doc.doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        )
