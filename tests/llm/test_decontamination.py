"""Tests for WAND retrieval against brute-force scoring, and for detecting injected test items."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from riskweave.llm import queries
from riskweave.llm.decontamination import (
    ContaminationDetector,
    build_continuation_items,
)
from riskweave.llm.wand import BlockMaxIndex
from riskweave.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.7, 1.0])
def test_wand_search_matches_brute_force(threshold):
    rng = np.random.default_rng(1)
    frequency = 0.9 / np.arange(1, 61) ** 0.7
    impacts = rng.random((101, 60)) * (rng.random((101, 60)) < frequency)
    impacts /= impacts.sum(axis=1, keepdims=True)
    query_term_mask = rng.random((3000, 70)) < np.append(2 * frequency, [0.5] * 10)
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex.of(terms, entries, impacts[entries, terms])

    query_ids, entry_ids, scores = index.search(*np.nonzero(query_term_mask), threshold)
    expected = query_term_mask[:, :60] @ impacts.T
    assert sorted(zip(query_ids, entry_ids)) == [
        *zip(*np.nonzero(expected >= threshold - 1e-9))
    ]
    np.testing.assert_allclose(scores, expected[query_ids, entry_ids])


def test_bm25_score_is_normalised_by_entry_self_score(spark):
    questions = ["a b c d e f g h a z", "a b q r s t u v", "z y x w a k l m n o p j"]
    items = spark.createDataFrame(
        [(i, q, None) for i, q in enumerate(questions)], ITEMS_SCHEMA
    )
    (leak,) = (
        ContaminationDetector()
        .find_leaks(make_documents_df(spark, ["a b c d e f g h a"]), items)
        .collect()
    )
    doc_freq = Counter(term for question in questions for term in set(question.split()))
    weights = {
        term: math.log(1 + (3.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
        * 2.2
        * tf
        / (tf + 1.2)
        for term, tf in Counter(questions[0].split()).items()
    }
    assert leak.bm25_score == pytest.approx(1 - weights["z"] / sum(weights.values()))
    assert (leak.question_overlap, leak.answer_overlap) == (pytest.approx(6 / 7), None)


@pytest.mark.parametrize("shard_bytes", [2**20, 1000])
def test_detects_items_at_any_offset_and_after_perturbation(spark, shard_bytes):
    question = generate_text(1, 32)
    long_question = generate_text(2, 200)
    long_answer = generate_text(3, 30)
    items = [
        (1, question, "yes"),
        (2, long_question, long_answer),
        (3, "too short", "to tell"),
    ]
    items += [
        (4, generate_text(4, 5), generate_text(5, 3)),
        (1, question, "yes"),
        (None, None, None),
    ]
    offset_texts = [
        f"{generate_text(100 + n, n)} {question} {generate_text(300 + n, 70)}"
        for n in range(130)
    ]
    item_id_by_text = {
        question.upper().replace(" ", ",\n“"): 1,
        f"{generate_text(6, 60_000)} {question}": 1,
        long_question.replace(long_question.split()[90], "changed"): 2,
        long_answer: 2,
        f"{generate_text(4, 5)}? {generate_text(7, 300)} {generate_text(5, 3)}": 4,
        generate_text(4, 5): None,
        " ".join(sorted(question.split())): None,
        "yes too short to tell": None,
    }
    marked_df = ContaminationDetector(shard_bytes=shard_bytes).mark_leaks(
        make_documents_df(spark, [*offset_texts, *item_id_by_text]),
        spark.createDataFrame(items, ITEMS_SCHEMA),
    )
    expected = [*[1] * len(offset_texts), *item_id_by_text.values()]
    assert collect_sorted_rows(
        marked_df, "doc_id", "item_id", "contaminated", "n_items"
    ) == [
        (doc_id, item_id, item_id is not None, int(item_id is not None))
        for doc_id, item_id in enumerate(expected)
    ]


def test_detects_excerpts_from_any_position_in_item(spark):
    texts = [generate_text(1, 59), generate_text(2, 400), generate_text(3, 16)]
    items = spark.createDataFrame([*enumerate(texts)], "item_id long, text string")
    leaked = [
        (0, 11, 37),
        (1, 79, 242),
        (2, 2, 12),
        *((1, start, 13) for start in range(388)),
    ]
    clean = [(0, 24, 12), (1, 194, 12), (2, 4, 8)]
    excerpts = [
        " ".join(texts[item_id].split()[start:][:n])
        for item_id, start, n in leaked + clean
    ]
    docs = make_documents_df(
        spark,
        [f"{generate_text(4, 40)} {text} {generate_text(5, 40)}" for text in excerpts],
    )
    leaks_df = ContaminationDetector().find_leaks(docs, build_continuation_items(items))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (i, item_id) for i, (item_id, *_) in enumerate(leaked)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    question = generate_text(1, 20)
    items = spark.createDataFrame(
        [(1, question, ""), (2, question, None)], ITEMS_SCHEMA
    )
    rows = [
        (1, question),
        (1, question),
        (1, "clean"),
        (None, question),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "item_id", "contaminated", "variant"
    )
    marked_df = ContaminationDetector().mark_leaks(
        docs, with_conflicting_columns(items, "item", "text")
    )
    assert marked_df.count() == len(rows)
    leaks_df = marked_df.filter("contaminated")
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "n_items", "item_id", "variant")
        == [(1, 2, 2, "variant")] * 2
    )


def test_handles_empty_inputs(spark):
    items = spark.createDataFrame([(1, generate_text(1, 20), None)], ITEMS_SCHEMA)
    assert (
        ContaminationDetector()
        .mark_leaks(make_documents_df(spark, []), items)
        .collect()
        == []
    )
    marked_df = ContaminationDetector().mark_leaks(
        make_documents_df(spark, ["text"]), items.limit(0)
    )
    assert collect_sorted_rows(marked_df, "contaminated") == [(False,)]


def test_query_flags_documents_containing_benchmark_items(spark, small_tables):
    def normalise_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', row.text.casefold()))} "

    items = [
        normalise_text(item)
        for item in read_table(spark, small_tables, "benchmark").collect()
    ]
    docs = {
        d.doc_id: normalise_text(d)
        for d in read_table(spark, small_tables, "documents").collect()
    }
    expected_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    rows_by_id = collect_by_id(queries.benchmark_leaks(spark, small_tables))
    assert set(rows_by_id) == set(docs)
    assert (
        expected_ids
        == {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
        != set()
    )
