"""Tests for boilerplate line removal, checked against a pure Python reference implementation."""

import re
from collections import Counter, defaultdict

import pytest

from riskweave.llm import queries
from riskweave.llm.line_templates import (
    WILDCARD,
    drop_template_lines,
    find_template_lines,
)
from riskweave.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def reference_drop_template_lines(texts, min_documents=10, depth=2, similarity=0.7):
    def tokenize(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        return tuple(
            WILDCARD if re.search("[0-9]", token) else token for token in tokens
        )

    def get_fields(tokens):
        return [(len(tokens), tokens[:depth], *field) for field in enumerate(tokens)]

    doc_lines = {
        (doc_id, tokenize(line))
        for doc_id, text in texts.items()
        for line in text.split("\n")
    }
    support = Counter(field for _, tokens in doc_lines for field in get_fields(tokens))

    def extract_template(tokens):
        template = tuple(
            f[-1] if support[f] >= min_documents else WILDCARD
            for f in get_fields(tokens)
        )
        n_constant, n_words = (
            len(tokens) - seq.count(WILDCARD) for seq in (template, tokens)
        )
        return template if n_constant >= max(similarity * n_words, 1) else None

    doc_ids_by_template = defaultdict(set)
    for doc_id, tokens in doc_lines:
        doc_ids_by_template[extract_template(tokens)].add(doc_id)
    frequent_templates = {
        template
        for template, ids in doc_ids_by_template.items()
        if template and len(ids) >= min_documents
    }
    return {
        i: "\n".join(
            line
            for line in text.split("\n")
            if extract_template(tokenize(line)) not in frequent_templates
        )
        for i, text in texts.items()
    }


def test_replaces_variable_fields_with_wildcards(spark):
    bodies = [
        f"{generate_text(i, 12)}\n\nIt was {generate_text(100 + i, 4)}\n{i} {i + 1}"
        for i in range(12)
    ]
    footers = [
        f"This was written by {generate_text(i, 1)} for the site {generate_text(i + 50, 1)}"
        for i in range(12)
    ]
    texts = [f"Page {i} of  40\r\n{bodies[i]}\n{footers[i]}" for i in range(12)]
    docs = make_documents_df(spark, texts)
    matches_df = find_template_lines(docs, min_documents=12)
    assert collect_sorted_rows(
        matches_df.select("line_number", "template", "n_documents").distinct()
    ) == [
        (0, "Page <*> of <*>", 12),
        (5, "This was written by <*> for the site <*>", 12),
    ]
    assert collect_sorted_rows(
        drop_template_lines(docs, matches_df), "doc_id", "kept_text"
    ) == [*enumerate(bodies)]


@pytest.mark.parametrize("n_documents", [1000, 50_000])
def test_variable_fields_remain_wildcards_when_values_repeat(spark, n_documents):
    line = "This was written by {} for the site {}"
    texts = [
        line.format(*generate_text(i, 2, vocabulary=1000).split())
        for i in range(n_documents)
    ]
    matches_df = find_template_lines(make_documents_df(spark, texts))
    assert collect_sorted_rows(
        matches_df.groupBy("template", "n_documents").count()
    ) == [(line.format(WILDCARD, WILDCARD), n_documents, n_documents)]


def test_detects_rare_templates_sharing_leaf_with_frequent_template(spark):
    counts = {
        "This was written by {} for the site {}": 3000,
        "This was posted under {} on a blog {}": 12,
        "This was left here just as it once was": 10,
    }
    lines = [line for line, n in counts.items() for _ in range(n)]
    texts = [
        line.format(*generate_text(i, 2, vocabulary=50).split())
        for i, line in enumerate(lines)
    ]
    texts += [f"This was {generate_text(i, 7, vocabulary=50)}" for i in range(1000)]
    matches_df = find_template_lines(make_documents_df(spark, texts))
    assert dict(matches_df.groupBy("template").count().collect()) == {
        line.format(WILDCARD, WILDCARD): n for line, n in counts.items()
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    unique_body = "\n".join(["only here"] * 20_000 + [generate_text(1, 50_000)])
    rows = [
        *[(1, "menu\ntwice")] * 2,
        (2, f"menu\n{unique_body}"),
        (3, "menu"),
        (None, "menu"),
    ]
    docs = make_documents_df(spark, [*rows, (4, None), (5, ""), (3, "another text")])
    docs = with_conflicting_columns(
        docs, "line", "lines", "doc", "dropped_lines", "kept_text"
    )
    cleaned_df = drop_template_lines(docs, find_template_lines(docs, min_documents=2))
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept_text", "dropped_lines", "lines"
    ) == [
        (None, "menu", [], "lines"),
        (1, "twice", [0], "lines"),
        (1, "twice", [0], "lines"),
        (2, unique_body, [0], "lines"),
        (3, "", [0], "lines"),
        (3, "another text", [], "lines"),
        (4, "", [], "lines"),
        (5, "", [], "lines"),
    ]


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert drop_template_lines(docs, find_template_lines(docs)).collect() == []


def test_query_matches_python_reference(spark, small_tables):
    texts = dict(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    rows_by_id = collect_by_id(queries.boilerplate_lines(spark, small_tables))
    assert {
        doc_id: row.text for doc_id, row in rows_by_id.items()
    } == reference_drop_template_lines(texts)
    assert sum(row.n_dropped for row in rows_by_id.values()) > 100
