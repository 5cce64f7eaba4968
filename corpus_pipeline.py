"""Corpus pipeline: filter, deduplicate, decontaminate and mix raw documents into a training order.

`sf_dir` is a directory with the `documents`, `labels` and `benchmark` tables. Each stage consumes
the previous stage's output. All but the last only filter rows and preserve the schema.

Null text is treated as empty, and empty input yields empty output. The second stage removes
duplicate rows. A row with a null id is dropped only if it is toxic or an exact duplicate. Extra
columns pass through regardless of name, except that the last stage overwrites any that collide
with its output columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.corpus import filter_documents, read_texts
from riskweave.llm.decontamination import (
    ContaminationDetector,
    build_continuation_items,
)
from riskweave.llm.exact_dedup import HashIndex
from riskweave.llm.mixing import build_training_order
from riskweave.llm.near_dedup import LshForest
from riskweave.llm.queries import TOXICITY_THRESHOLD, allocate_curriculum
from riskweave.llm.toxicity import ToxicityModel
from riskweave.sources.tables import read_table
from riskweave.storage import checkpoint_columnar


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on `labels` and drop documents that score 0.7 or higher."""
    model = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return filter_documents(docs, model.score, F.col("score") < TOXICITY_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest id."""
    return filter_documents(docs, HashIndex().mark_copies, F.col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id."""
    forest = LshForest(shingle_words=5, threshold=0.8)
    return filter_documents(docs, forest.mark_copies, F.col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from `benchmark`."""
    items = build_continuation_items(read_table(spark, sf_dir, "benchmark"))
    mark_contaminated = partial(ContaminationDetector().mark_leaks, items=items)
    return filter_documents(docs, mark_contaminated, ~F.col("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time the curriculum samples a document, in training order."""
    return build_training_order(allocate_curriculum(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_columnar(stage(spark, docs, sf_dir))
    return docs
