"""Queries that export, merge and stack predicted probabilities from external base models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.columns import union_all
from riskweave.operators.metrics import SCORE
from riskweave.operators.rows import SPLIT, union_train_test
from riskweave.plans import stacking
from riskweave.plans.recipes import EXTERNAL_SOURCES
from riskweave.sources.feature_sets import FeatureSet
from riskweave.sources.predictions import (
    PredictionFiles,
    export_out_of_fold,
    export_test,
)
from riskweave.sources.schemas import (
    APPLICANT_ID,
    MODEL,
    TARGET,
    TEST_SCORES,
    TRAIN_SCORES,
    VERSION,
)
from riskweave.sources.tables import read_applications, read_table, read_tables
from riskweave.storage import new_shared_path

# Feature version and external base models used for stacking.
BASE_FEATURE_VERSION = "1.3"
BASE_MODELS = ("base-a", "base-b", "base-c", "base-d", "base-e", "base-f")


def merge_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stacker input: applicants scored by all base models, with one column per model."""
    merged = _load_base_scores(spark, folder).merged
    predictions = union_train_test(merged.train, merged.test)
    return predictions.select(APPLICANT_ID, SPLIT, TARGET, *merged.features)


def stack_models(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    version: str = BASE_FEATURE_VERSION,
    models: Sequence[str] = BASE_MODELS,
) -> DataFrame:
    """Return cross-validated stacked scores and write the test scores as CSV."""
    output = output or new_shared_path(spark, "stack")
    return stacking.stack_models(
        _load_base_scores(spark, folder, version, models), output
    ).scores


def stack_with_applicant_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return stacked scores using the applicants' external credit scores as extra features."""
    applications = read_applications(spark, folder)
    external_scores = (
        split.select(APPLICANT_ID, *EXTERNAL_SOURCES) for split in applications
    )
    output = output or new_shared_path(spark, "stack")
    return stacking.stack_models(
        _load_base_scores(spark, folder), output, FeatureSet(*external_scores)
    ).scores


def stacker_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stacker's weight for each base model, per fold."""
    scores = read_table(spark, folder, TRAIN_SCORES)
    return stacking.stacker_weights(scores, BASE_FEATURE_VERSION, BASE_MODELS)


def prediction_files_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export prediction files for every feature version and model, then read them back."""
    output = output or new_shared_path(spark, "predictions")
    train, test = read_tables(spark, folder, [TRAIN_SCORES, TEST_SCORES]).values()
    predictions = union_train_test(
        _read_exported_predictions(
            train, export_out_of_fold(train, output), PredictionFiles.read_out_of_fold
        ),
        _read_exported_predictions(
            test, export_test(test, output), PredictionFiles.read_test
        ),
    )
    return predictions.select(VERSION, MODEL, SPLIT, APPLICANT_ID, TARGET, SCORE)


def _read_exported_predictions(
    source_df: DataFrame,
    prediction_files: Sequence[PredictionFiles],
    reader: Callable[[PredictionFiles, SparkSession], DataFrame],
) -> DataFrame:
    dfs = [
        reader(files, source_df.sparkSession).withColumns(
            {VERSION: F.lit(files.version), MODEL: F.lit(files.model)}
        )
        for files in prediction_files
    ]
    return union_all(dfs) if dfs else source_df.limit(0)


def _load_base_scores(
    spark: SparkSession,
    folder: str,
    version: str = BASE_FEATURE_VERSION,
    models: Sequence[str] = BASE_MODELS,
) -> stacking.BaseScores:
    train, test = read_tables(spark, folder, [TRAIN_SCORES, TEST_SCORES]).values()
    return stacking.BaseScores.from_tables(train, test, version, models)
