"""Correlation queries for finding features that predict default and features that are redundant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import correlation
from riskweave.operators.columns import numeric_columns
from riskweave.operators.histogram import class_histograms
from riskweave.operators.history import SliceSpec, slice_statistics
from riskweave.operators.joins import join_features
from riskweave.operators.ordering import ranked_head
from riskweave.operators.rows import split_train_test
from riskweave.plans.recipes import STATEMENT_ORDER
from riskweave.queries.features import matrix_table
from riskweave.sources.feature_sets import NON_FEATURE_COLUMNS
from riskweave.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TRAIN,
    CARD_BALANCES,
    TARGET,
)
from riskweave.sources.tables import read_table, read_tables


def target_correlation(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Return the k raw application columns most correlated with the target."""
    return correlation.top_correlated_columns(
        read_table(spark, folder, APPLICATION_TRAIN), TARGET, k
    )


def correlation_matrix(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return pairwise correlations of the k columns most correlated with the target."""
    train = read_table(spark, folder, APPLICATION_TRAIN)
    top_columns = correlation.top_correlated_names(train, TARGET, k)
    return correlation.correlation_matrix(train, top_columns)


def top_feature_histograms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return per-class density histograms of the k columns most correlated with the target."""
    train = read_table(spark, folder, APPLICATION_TRAIN)
    return class_histograms(
        train, TARGET, correlation.top_correlated_names(train, TARGET, k)
    )


def redundant_feature_pairs(
    spark: SparkSession, folder: str, threshold: float = 0.9
) -> DataFrame:
    """Return pairs of application columns whose absolute correlation exceeds `threshold`."""
    train = read_table(spark, folder, APPLICATION_TRAIN)
    return correlation.redundant_pairs(
        train, numeric_columns(train, NON_FEATURE_COLUMNS), threshold
    )


def feature_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each engineered feature's coverage and target correlation on the train split."""
    train, _ = split_train_test(matrix_table(spark, folder))
    feature_columns = numeric_columns(train, NON_FEATURE_COLUMNS)
    return correlation.target_correlation(train, TARGET, feature_columns, min_span=1e-9)


def history_slice_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank mean balances over the first N card statements alongside the application columns.

    Columns are ranked by signed correlation with the target, most negative first.
    """
    train, statements = read_tables(
        spark, folder, [APPLICATION_TRAIN, CARD_BALANCES]
    ).values()
    slice_spec = SliceSpec(STATEMENT_ORDER, ["amt_balance"], statistics=["mean"])
    mean_balances = slice_statistics(statements, APPLICANT_ID, slice_spec, "cc").toDF(
        APPLICANT_ID,
        *(f"cc_amt_balance_last_{length}_mean" for length in slice_spec.lengths),
    )
    applicants = join_features(train, [mean_balances], APPLICANT_ID)
    columns = numeric_columns(applicants)
    correlations = correlation.target_correlation(applicants, TARGET, columns)
    order_by = [F.expr(correlation.ROUNDED_R).asc_nulls_last(), F.col("column_name")]
    ranked = ranked_head(correlations, order_by, len(columns), "r_rank")
    return ranked.select("column_name", "n_pairs", "r", "r_rank")
