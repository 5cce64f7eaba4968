"""Predefined queries over a folder of corpus tables. Each applies one operator to a full table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.corpus import read_texts, sanitize_text
from riskweave.llm.decontamination import (
    ContaminationDetector,
    build_continuation_items,
)
from riskweave.llm.exact_dedup import HashIndex
from riskweave.llm.line_templates import drop_template_lines, find_template_lines
from riskweave.llm.mixing import allocate_token_budget, assign_schedules_round_robin
from riskweave.llm.near_dedup import LshForest
from riskweave.llm.suffix_dedup import remove_duplicate_substrings
from riskweave.llm.token_counts import BytePairCounter, count_tokens
from riskweave.llm.toxicity import ToxicityModel
from riskweave.llm.warc import WarcWriter, read_archives, resolve_revisits
from riskweave.sources.tables import read_table
from riskweave.storage import join_path, create_session_folder

# Weights at the start, middle and end of training for decaying, constant and late ramp-up
# schedules. Their mean weights over the run are 5, 2 and 1.
CURRICULUM = ((7, 5, 3), (2, 2, 2), (0, 0.5, 3))
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"


def allocate_curriculum(docs: DataFrame) -> DataFrame:
    """Allocate 150% of the word count with round-robin `CURRICULUM` schedules and a 2-epoch cap."""
    return allocate_token_budget(
        docs, assign_schedules_round_robin(docs, CURRICULUM), budget=1.5, max_epochs=2
    )


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation and training positions, sorted by first position."""
    allocated_docs = allocate_curriculum(read_texts(spark, folder))
    return allocated_docs.selectExpr(
        *("doc_id", "size", "source_size", "target", "taken", "source"),
        "get(draws, 0).position AS first_position",
        "get(draws, 1).position AS second_position",
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated by `benchmark` items and report the item with the most overlap."""
    items = build_continuation_items(read_table(spark, folder, "benchmark"))
    return (
        ContaminationDetector()
        .mark_leaks(read_texts(spark, folder), items)
        .select(
            *("doc_id", "contaminated", "n_items", "item_id"),
            *("bm25_score", "question_overlap", "answer_overlap"),
        )
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the highest id per group as kept."""
    annotated_docs = HashIndex().mark_copies(
        read_texts(spark, folder).select("doc_id", "text")
    )
    return annotated_docs.drop("text")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template occurs in ten or more documents."""
    docs = read_texts(spark, folder)
    return drop_template_lines(docs, find_template_lines(docs)).select(
        "doc_id",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
        F.col("kept_text").alias("text"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_path: str | None = None,
    max_tokens: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the model's context length.

    Args:
        tokenizer_path: Path to a tokenizer file. Defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`.
    """
    counter = BytePairCounter.load(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(read_texts(spark, folder), counter).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report per-document stats."""
    return remove_duplicate_substrings(read_texts(spark, folder), threshold=100).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by word 3-gram Jaccard similarity >= 0.85, marking the lowest id as kept."""
    annotated_docs = LshForest(shingle_words=3, threshold=0.85).mark_copies(
        read_texts(spark, folder)
    )
    return annotated_docs.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return toxicity scores and spans, holding out a third of the labels from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_texts(spark, folder)
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def archived_pages(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write `pages` to WARC files with deduplicated payloads, then read the records back."""
    output_path = output_path or join_path(
        create_session_folder(spark, "warc"), "pages"
    )
    WarcWriter().write(read_texts(spark, folder, "pages"), output_path)
    return resolve_revisits(read_archives(spark, output_path)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def _n_bytes() -> Column:
    return F.octet_length(sanitize_text()).cast("long").alias("n_bytes")
