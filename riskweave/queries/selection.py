"""Queries that sort, filter and sample history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.concurrency import map_concurrently
from riskweave.operators import joins, ordering, sampling
from riskweave.operators.aggregate import group_size
from riskweave.operators.columns import union_with_source
from riskweave.operators.rows import filter_equals
from riskweave.plans import trial
from riskweave.plans.recipes import STATEMENT_ORDER
from riskweave.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TRAIN,
    BUREAU_BALANCES,
    CARD_BALANCES,
    CASH_BALANCES,
    CREDIT_ID,
    INSTALLMENTS,
    PREVIOUS_APPLICATIONS,
    RAW_TABLES,
    ROW_ID,
    TARGET,
)
from riskweave.sources.tables import read_table, read_tables, write_table
from riskweave.storage import new_shared_path


def sort_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sort loan statements by applicant and month, adding a global row number."""
    columns = [APPLICANT_ID, "months_balance", "sk_dpd"]
    statements = read_table(spark, folder, CASH_BALANCES).select(ROW_ID, *columns)
    sorted_df = ordering.sort_rows(statements, [APPLICANT_ID, *STATEMENT_ORDER])
    return sorted_df.select(ROW_ID, ordering.ROW_NUMBER, *columns)


def head_rows(spark: SparkSession, folder: str, limit: int | None = 1000) -> DataFrame:
    """Return the first `limit` loan statements in file order, for a trial run."""
    return ordering.head_rows(read_table(spark, folder, CASH_BALANCES), [ROW_ID], limit)


def restrict_to_cohort(
    spark: SparkSession, folder: str, status: str = "Declined"
) -> DataFrame:
    """Filter payments to applicants who have a previous application with the given status."""
    payments, previous_applications = read_tables(
        spark, folder, [INSTALLMENTS, PREVIOUS_APPLICATIONS]
    ).values()
    cohort = filter_equals(previous_applications, "contract_status", status)
    return joins.restrict_to_cohort(payments, cohort, APPLICANT_ID)


def sample_cohort_tables(
    spark: SparkSession,
    folder: str,
    sample_size: int = 1000,
    seed: int = sampling.DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return a random sample of train applications and all their credit card statements."""
    train, statements = read_tables(
        spark, folder, [APPLICATION_TRAIN, CARD_BALANCES]
    ).values()
    cohort, (statements,) = sampling.sample_cohort(
        train, [statements], APPLICANT_ID, sample_size, seed
    )
    return cohort, statements


def sample_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and card statement count of each applicant in `sample_cohort_tables`."""
    cohort, statements = sample_cohort_tables(spark, folder)
    row_counts = group_size(statements, APPLICANT_ID, "card")
    return joins.join_features(cohort, [row_counts], APPLICANT_ID).selectExpr(
        APPLICANT_ID, TARGET, "coalesce(card_count, 0) AS n_card_rows"
    )


def sample_raw_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    sample_size: int = 1000,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Write all raw tables filtered to a random sample of applicants and return row counts."""
    output = output or new_shared_path(spark, "sample")
    samples = trial.sample_raw_tables(
        read_tables(spark, folder, RAW_TABLES), sample_size, seed
    )
    written_dfs = map_concurrently(
        spark, lambda name: write_table(samples[name], output, name), samples
    )
    row_counts = (df.selectExpr("count(*) AS n_rows") for df in written_dfs)
    return union_with_source(dict(zip(samples, row_counts, strict=True)), "table_name")


def sample_one_history(
    spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Return all monthly balance records of one random bureau credit, for a spot check."""
    return sampling.sample_one_history(
        read_table(spark, folder, BUREAU_BALANCES), CREDIT_ID, seed
    )
