"""Queries for cleaning, pruning, imputing and encoding the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.concurrency import map_concurrently
from riskweave.functions.statistics import SUMMARY_STATISTICS
from riskweave.operators import encoding, missing, profile
from riskweave.operators.aggregate import aggregate_by_spec
from riskweave.operators.columns import (
    TEXT,
    select_by_type,
    unpivot_numeric,
    unpivot_mixed,
    with_expressions,
)
from riskweave.operators.joins import join_features
from riskweave.operators.rows import SPLIT, union_train_test
from riskweave.plans.maintenance import clean_tables
from riskweave.plans.recipes import BUREAU_RATIOS
from riskweave.sources.feature_sets import FeatureSet
from riskweave.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    BUREAU,
    CREDIT_ID,
    LOAN_ID,
    PREVIOUS_APPLICATIONS,
    RAW_TABLES,
    TARGET,
)
from riskweave.sources.tables import (
    read_applications,
    read_table,
    read_tables,
    write_table,
)
from riskweave.storage import checkpoint, join_path, new_shared_path, write_report


def clean_raw_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the raw tables with sentinel and invalid values nulled, and count the replacements."""
    tables = read_tables(spark, folder, RAW_TABLES)
    return clean_tables(tables, output or new_shared_path(spark, "cleaned"))


def drop_sparse_columns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all applications without sparse columns and return a per-column sparsity report."""
    applications = union_train_test(*read_applications(spark, folder))
    sparsity_report = checkpoint(
        missing.sparse_columns(applications.drop(SPLIT), protect=[APPLICANT_ID, TARGET])
    )
    pruned = applications.drop(*missing.get_dropped_columns(sparsity_report))
    write_table(pruned, output or new_shared_path(spark, "pruned"), "applications")
    return sparsity_report


def drop_sparse_in_either(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write both splits without columns that are sparse in either, and return a sparsity report."""
    output = output or new_shared_path(spark, "pruned")
    splits = read_tables(spark, folder, [APPLICATION_TRAIN, APPLICATION_TEST])
    sparsity_report = checkpoint(missing.sparse_in_either(*splits.values()))
    dropped = missing.get_dropped_columns(sparsity_report)
    map_concurrently(
        spark,
        lambda name: write_table(splits[name].drop(*dropped), output, name),
        splits,
    )
    return sparsity_report


def make_features_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant's bureau ratio statistics, replacing nulls and infinities with 0."""
    applicants = union_train_test(*read_applications(spark, folder)).select(
        APPLICANT_ID, SPLIT
    )
    spec = dict.fromkeys(BUREAU_RATIOS, SUMMARY_STATISTICS)
    bureau_stats = aggregate_by_spec(
        _credits_with_ratios(spark, folder), APPLICANT_ID, spec, "bureau"
    )
    features = join_features(applicants, [bureau_stats], APPLICANT_ID)
    return missing.fill_non_finite(features, exclude=applicants.columns)


def locate_non_finite(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find missing or infinite values in bureau credits and their ratios, and write a report."""
    non_finite = profile.locate_non_finite(
        _credits_with_ratios(spark, folder), [CREDIT_ID]
    )
    output = output or new_shared_path(spark, "finiteness")
    write_report(spark, output, "non_finite", {"all_finite": non_finite.isEmpty()})
    return non_finite


def imputed_tables(
    spark: SparkSession, folder: str
) -> tuple[FeatureSet, missing.MeanImputer]:
    """Return both splits imputed with the train means, plus the fitted imputer for new data."""
    train, test = read_applications(spark, folder)
    imputer = missing.MeanImputer.fit(train, exclude=[APPLICANT_ID, TARGET])
    return FeatureSet(imputer.apply(train), imputer.apply(test)), imputer


def impute_train_mean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the train means and return the numeric columns of `imputed_tables` in long format.

    Columns dropped by the imputer are returned as null.
    """
    imputed, imputer = imputed_tables(spark, folder)
    output = output or new_shared_path(spark, "imputer")
    imputer.save(spark, join_path(output, "means.json"))
    write_report(spark, output, "imputation", {"without_mean": list(imputer.dropped)})
    applications = union_train_test(imputed.train, imputed.test)
    with_dropped = with_expressions(
        applications, dict.fromkeys(imputer.dropped, "double(NULL)")
    )
    return unpivot_numeric(with_dropped, [APPLICANT_ID, SPLIT], list(imputer.means))


def mean_filled_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train applications with missing numeric values filled with the column mean."""
    train = read_table(spark, folder, APPLICATION_TRAIN)
    return missing.fill_column_mean(train, exclude=[APPLICANT_ID, TARGET])


def fill_own_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return `mean_filled_table` in long format."""
    return unpivot_mixed(mean_filled_table(spark, folder), [APPLICANT_ID])


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the categorical columns of previous applications as stable integer codes."""
    previous_applications = read_table(spark, folder, PREVIOUS_APPLICATIONS)
    return encoding.label_encode(
        select_by_type(previous_applications, TEXT, keep=[LOAN_ID])
    )


def one_hot_encode(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all applications one-hot encoded and return the non-zero indicators."""
    applications = union_train_test(*read_applications(spark, folder))
    output = output or new_shared_path(spark, "one-hot")
    write_table(encoding.one_hot_encode(applications), output, "applications")
    return encoding.sparse_one_hot_encode(applications, [APPLICANT_ID, SPLIT])


def _credits_with_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return with_expressions(read_table(spark, folder, BUREAU), BUREAU_RATIOS)
