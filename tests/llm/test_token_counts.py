"""Tests for token counting against the Hugging Face tokenizers library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskweave.llm import queries
from riskweave.llm.token_counts import BytePairCounter, count_tokens
from riskweave.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
COUNTER = BytePairCounter.load(TOKENIZER_DIR / queries.TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / queries.TOKENIZER_FILE))

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    "S",
    " ",
    "\n",
    " ",
    "　",
    "\x1c",
    "\x85",
    "\0",
    "aaa",
    "7",
]
EDGE_CASE_FRAGMENTS += [
    "²",
    "é",
    "é",
    "漢",
    "😀",
    "!",
    ".",
    "<|endoftext|>",
    "<|endoftext",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


def reference_token_count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=600)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_counts_match_reference_tokenizer(texts):
    assert list(COUNTER.count(pa.array(texts))) == [*map(reference_token_count, texts)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_word = generate_text(1, 800).replace(" ", "")
    rows = [
        (None, "it's"),
        (1, None),
        (1, None),
        (2, ""),
        (3, generate_text(2, 100_000)),
        (4, long_word),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (5, "a" * 50_001)]), "n_tokens", "a.b"
    )
    counts_df = count_tokens(docs_df, COUNTER)
    assert counts_df.columns == ["doc_id", "text", "a.b", "n_tokens"]
    actual = counts_df.collect()
    assert len(actual) == 7
    assert [row.n_tokens for row in actual] == [
        reference_token_count(row.text) for row in actual
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents_df(spark, []), COUNTER).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCounter.load(TOKENIZER_DIR / "word_bpe_49k.json")


def test_query_counts_tokens_for_every_document(spark, tiny_tables):
    actual = collect_by_id(queries.token_counts(spark, tiny_tables))
    for doc in read_table(spark, tiny_tables, "documents").collect():
        n_tokens = reference_token_count(doc.text)
        assert actual[doc.doc_id] == (
            doc.doc_id,
            len(doc.text.encode()),
            n_tokens,
            n_tokens > 1024,
        )
