"""Feature pipeline steps run in isolation, for inspecting their effect on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import aggregate, cleaning, columns, missing, profile, rows
from riskweave.operators.history import SliceSpec, slice_statistics
from riskweave.operators.joins import join_features
from riskweave.operators.ordering import top_k
from riskweave.plans import recipes
from riskweave.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TRAIN,
    BUREAU,
    CARD_BALANCES,
    CASH_BALANCES,
    CREDIT_ID,
    IDENTIFIERS,
    INSTALLMENTS,
    PREVIOUS_APPLICATIONS,
    TARGET,
)
from riskweave.sources.tables import read_applications, read_table, read_tables


def all_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Union the train and test applications, adding a `test` flag to identify the split."""
    return rows.union_train_test(*read_applications(spark, folder))


def defaulted_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train applications whose loan defaulted."""
    return rows.filter_equals(read_table(spark, folder, APPLICATION_TRAIN), TARGET, 1)


def applicant_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Select the train applications' ID and the string columns that need encoding."""
    train = read_table(spark, folder, APPLICATION_TRAIN)
    return columns.select_by_type(train, columns.TEXT, keep=[APPLICANT_ID])


def applications_without_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Replace column-specific sentinel values with null in the train applications."""
    train = read_table(spark, folder, APPLICATION_TRAIN)
    return cleaning.sentinel_to_null(train, recipes.APPLICATION_CLEANING.sentinels)


def credits_without_invalid_days(spark: SparkSession, folder: str) -> DataFrame:
    """Replace dates more than a century old with null in the bureau credits."""
    credits = read_table(spark, folder, BUREAU)
    return cleaning.below_bound_to_null(credits, recipes.BUREAU_CLEANING.lower_bounds)


def requests_without_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the global numeric sentinel with null in the previous applications."""
    previous_applications = read_table(spark, folder, PREVIOUS_APPLICATIONS)
    rules = recipes.COMMON_CLEANING
    return cleaning.global_sentinel_to_null(
        previous_applications, rules.global_sentinel, rules.identifiers
    )


def derived_applicant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the 25 ratios, differences, row statistics and flags for each cleaned application."""
    applications = cleaning.clean(
        all_applications(spark, folder), recipes.APPLICATION_CLEANING
    )
    features = columns.with_expressions(applications, recipes.APPLICANT_COLUMNS)
    return columns.project_columns(
        features, [APPLICANT_ID, rows.SPLIT, *recipes.APPLICANT_COLUMNS]
    )


def credit_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Divide bureau credit and overdue amounts by the credit limit. A 0 limit gives infinity."""
    credits = columns.with_expressions(
        read_table(spark, folder, BUREAU), recipes.BUREAU_RATIOS
    )
    return credits.select(CREDIT_ID, *recipes.BUREAU_RATIOS)


def credit_ratios_without_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls in `credit_ratios` with 0, leaving infinite values unchanged."""
    return missing.fill_constant(credit_ratios(spark, folder), exclude=IDENTIFIERS)


def credit_ratios_without_infinities(spark: SparkSession, folder: str) -> DataFrame:
    """Replace infinite values in `credit_ratios` with 0, leaving nulls unchanged."""
    return missing.replace_infinite(credit_ratios(spark, folder), exclude=IDENTIFIERS)


def raw_bureau_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the min, max, mean and variance of raw numeric bureau columns per applicant."""
    credits = read_table(spark, folder, BUREAU)
    return aggregate.aggregate_all_columns(
        credits, APPLICANT_ID, "bureau", exclude=IDENTIFIERS
    )


def payment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the payment rows per applicant."""
    return aggregate.group_size(
        read_table(spark, folder, INSTALLMENTS), APPLICANT_ID, "install"
    )


def longest_payment_histories(
    spark: SparkSession, folder: str, k: int = 20
) -> DataFrame:
    """Return the top k applicants by payment row count, to help identify pooled accounts."""
    return top_k(
        payment_counts(spark, folder), "install_count", k, tie_break=APPLICANT_ID
    )


def distinct_statement_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct loans, months and statuses in each applicant's loan statements."""
    selected_columns = [APPLICANT_ID, "sk_id_prev", "months_balance", "contract_status"]
    statements = read_table(spark, folder, CASH_BALANCES).select(*selected_columns)
    return aggregate.group_distinct_count(statements, APPLICANT_ID, "cash")


def history_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count each applicant's rows in each history table, returning null where there are none."""
    blocks = recipes.FULL_RECIPE.blocks
    tables = read_tables(spark, folder, [block.table for block in blocks])
    row_counts = [
        aggregate.group_size(tables[b.table], APPLICANT_ID, b.prefix) for b in blocks
    ]
    applicants = all_applications(spark, folder).select(APPLICANT_ID, rows.SPLIT)
    return join_features(applicants, row_counts, APPLICANT_ID)


def early_balance_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean raw balance over each applicant's first 6 to 24 card statements."""
    return _aggregate_early_balances(spark, folder, "mean")


def early_balance_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population stddev of each applicant's first 6 to 24 raw card balances."""
    return _aggregate_early_balances(spark, folder, "std")


def early_balance_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range (max - min) of each applicant's first 6 to 24 raw card balances."""
    return _aggregate_early_balances(spark, folder, "mmd")


def missing_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values in each application column, separately for train and test."""
    return profile.profile_missing(all_applications(spark, folder), by=[rows.SPLIT])


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cardinality of each application string column across train and test."""
    return profile.profile_cardinality(all_applications(spark, folder))


def _aggregate_early_balances(
    spark: SparkSession, folder: str, statistic: str
) -> DataFrame:
    slice_spec = SliceSpec(
        recipes.STATEMENT_ORDER, ["amt_balance"], statistics=[statistic]
    )
    return slice_statistics(
        read_table(spark, folder, CARD_BALANCES), APPLICANT_ID, slice_spec, "cc"
    )
