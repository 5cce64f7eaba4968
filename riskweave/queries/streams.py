"""Streaming jobs that process all available files and return their persisted output.

Rerunning a job with the same output folder processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.models.catalog import NaiveBayes
from riskweave.models.scorer import Scorer
from riskweave.operators.cleaning import clean
from riskweave.plans.recipes import CASH_BLOCK, EXTERNAL_SOURCES, INSTALLMENT_BLOCK
from riskweave.queries.stacking import BASE_FEATURE_VERSION, BASE_MODELS
from riskweave.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    PREVIOUS_APPLICATIONS,
    TARGET,
    TEST_SCORES,
)
from riskweave.sources.tables import read_table, stream_table
from riskweave.storage import join_path, new_shared_path
from riskweave.streaming import features, profile, scoring
from riskweave.streaming.running import read_appended


def stream_installment_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each applicant's payment features from a stream of payments."""
    output = output or new_shared_path(spark, "payment-stream")
    payments = stream_table(spark, folder, INSTALLMENT_BLOCK.table)
    features.stream_history_features(
        payments, INSTALLMENT_BLOCK, output
    ).awaitTermination()
    return features.read_streamed_features(spark, output, INSTALLMENT_BLOCK.key)


def stream_cash_history_slices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate days past due over each applicant's first 6 to 24 loan statements.

    Statements may arrive out of order.
    """
    output = output or new_shared_path(spark, "statement-stream")
    block = CASH_BLOCK
    statements = clean(
        stream_table(spark, folder, block.table), block.preparation.cleaning
    )
    features.stream_slice_features(
        statements, block.key, block.slices, block.prefix, output
    ).awaitTermination()
    return features.read_streamed_features(spark, output, block.key)


def stream_missing_profile(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute each column's missing rate over the previous applications processed so far."""
    output = output or new_shared_path(spark, "profile-stream")
    previous_applications = stream_table(spark, folder, PREVIOUS_APPLICATIONS)
    profile.stream_missing_profile(previous_applications, output).awaitTermination()
    return profile.read_missing_profile(spark, output)


def stream_merge_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge streamed predictions for test applicants scored by all six external base models."""
    output = output or new_shared_path(spark, "prediction-stream")
    scores = stream_table(spark, folder, TEST_SCORES)
    scoring.stream_merged_predictions(
        scores, BASE_FEATURE_VERSION, BASE_MODELS, output
    ).awaitTermination()
    return read_appended(spark, output)


def stream_score_applications(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score incoming applications with saved naive Bayes models fit on external credit scores."""
    output = output or new_shared_path(spark, "scoring-stream")
    scorer_path = join_path(output, "scorer")
    if not Scorer.is_saved(spark, scorer_path):
        train = read_table(spark, folder, APPLICATION_TRAIN)
        classifier = NaiveBayes(fill_means=True)
        Scorer.fit(classifier, train, APPLICANT_ID, TARGET, EXTERNAL_SOURCES).save(
            spark, scorer_path
        )
    applications = stream_table(spark, folder, APPLICATION_TEST)
    scoring.stream_scores(
        applications, Scorer.load(spark, scorer_path), output
    ).awaitTermination()
    return read_appended(spark, output)
