"""Queries for feature blocks, the feature matrix and stored feature sets.

Very wide results are returned in long format, `(key, column_name, value)`. Use
`applicant_table`, `block_table` and `matrix_table` to get the underlying wide tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.sql import literal_array
from riskweave.operators.columns import (
    unpivot_numeric,
    union_with_source,
    with_expressions,
)
from riskweave.operators.drift import distribution_drift
from riskweave.operators.missing import sparse_in_either
from riskweave.operators.profile import profile_values
from riskweave.operators.rollup import HistoryBlock, aggregate_block
from riskweave.operators.rows import SPLIT, create_small_dataframe
from riskweave.plans import features, recipes
from riskweave.sources.feature_sets import NON_FEATURE_COLUMNS, load_feature_set
from riskweave.sources.schemas import APPLICANT_ID, RAW_TABLES, TARGET, VERSION
from riskweave.sources.tables import read_applications, read_tables
from riskweave.storage import new_shared_path


def applicant_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned, encoded train and test rows with 25 ratios, row statistics and flags."""
    return features.application_features(*read_applications(spark, folder))


def block_table(spark: SparkSession, folder: str, block: HistoryBlock) -> DataFrame:
    """Aggregate a history block into one row of features per key."""
    return aggregate_block(block, read_tables(spark, folder, block.table_names))


def matrix_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the applicants joined with all five history blocks, before any pruning."""
    return features.feature_matrix(read_tables(spark, folder, RAW_TABLES)).unpack()


def application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return `applicant_table` in long format."""
    return unpivot_numeric(applicant_table(spark, folder), [APPLICANT_ID, SPLIT])


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payment amounts, shortfalls and lateness per applicant."""
    return block_table(spark, folder, recipes.INSTALLMENT_BLOCK)


def card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant's card usage features in long format.

    Features are aggregated over all statements and over the first 6 to 24.
    """
    return unpivot_numeric(
        block_table(spark, folder, recipes.CARD_BLOCK), [APPLICANT_ID]
    )


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant's bureau credit and monthly balance features in long format."""
    return unpivot_numeric(
        block_table(spark, folder, recipes.BUREAU_BLOCK), [APPLICANT_ID]
    )


def bureau_balance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly balance records per bureau credit, with exact distinct counts."""
    return block_table(spark, folder, recipes.BUREAU_BALANCE_BLOCK)


def cash_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate loan statements per applicant, including days past due over the first 6 to 24."""
    return block_table(spark, folder, recipes.CASH_BLOCK)


def previous_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return features of each applicant's previous applications to this lender in long format."""
    return unpivot_numeric(
        block_table(spark, folder, recipes.PREVIOUS_BLOCK), [APPLICANT_ID]
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return `matrix_table` in long format."""
    matrix = features.feature_matrix(read_tables(spark, folder, RAW_TABLES))
    return matrix.cells([APPLICANT_ID, SPLIT])


def build_features_full(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and profile feature set 1.4, which includes all features."""
    return _build_and_profile(spark, folder, output, ["1.4"])["1.4"]


def build_features_one_hot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and profile feature set 1.3, which one-hot encodes categorical applicant columns."""
    return _build_and_profile(spark, folder, output, ["1.3"])["1.3"]


def build_features_cleaned(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and profile feature set 1.2, which uses full-history statistics only."""
    return _build_and_profile(spark, folder, output, ["1.2"])["1.2"]


def build_features_uncleaned(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and profile the unpruned baseline sets 1.0 and 1.1, built from the same matrix."""
    return union_with_source(
        _build_and_profile(spark, folder, output, ["1.0", "1.1"]), VERSION
    )


def sparse_features_by_split(
    spark: SparkSession, folder: str, version: str = "1.1"
) -> DataFrame:
    """Return each feature's train and test missing rates, flagging those too sparse in either."""
    tables = read_tables(spark, folder, RAW_TABLES)
    feature_set, _ = features.compute_feature_sets(tables, [version])[version]
    return sparse_in_either(
        *(split.drop(*NON_FEATURE_COLUMNS) for split in feature_set.splits.values())
    )


def feature_build_report(
    spark: SparkSession, folder: str, output: str | None = None, version: str = "1.4"
) -> DataFrame:
    """Write a feature set and its report, and summarise added, dropped and kept columns per block."""
    report = features.build_features(
        spark, folder, output or new_shared_path(spark, "features"), version
    )
    rows, n_columns = [], 0
    for step_no, block in enumerate(report.blocks, start=1):
        n_columns += (n_added := len(block.dropped) + len(block.kept))
        dropped_stats = (len(block.dropped), ",".join(block.dropped))
        kept_stats = (len(block.kept), block.n_integer, block.n_float, block.n_text)
        rows.append(
            (
                step_no,
                block.name,
                report.n_rows,
                n_added,
                n_columns,
                *dropped_stats,
                *kept_stats,
            )
        )
    schema = """step_no int, block string, n_rows bigint, n_added int, n_columns int, n_dropped int,
        dropped_columns string, n_kept int, n_integer int, n_float int, n_text int"""
    return create_small_dataframe(spark, rows, schema)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift between train and test for each feature in the matrix."""
    matrix = features.feature_matrix(read_tables(spark, folder, RAW_TABLES))
    drift = distribution_drift(matrix.rows, [field.name for field in matrix.packed])
    return drift.filter(drift.column_name != TARGET)


def _build_and_profile(
    spark: SparkSession, folder: str, output: str | None, versions: Sequence[str]
) -> dict[str, DataFrame]:
    output = output or new_shared_path(spark, "features")
    reports = features.build_feature_sets(spark, folder, output, versions)
    return {
        version: _profile_files(spark, output, reports[version]) for version in versions
    }


def _profile_files(
    spark: SparkSession, output: str, report: features.BuildReport
) -> DataFrame:
    splits = load_feature_set(spark, output, report.version).splits
    profile = union_with_source(
        {name: profile_values(df) for name, df in splits.items()}, "split"
    )
    columns = report.indicator_titles.keys()
    titles = report.indicator_titles.values()
    title_expr = f"map_from_arrays({literal_array(columns)}, {literal_array(titles)})[column_name]"
    return with_expressions(
        profile, {"column_name": f"coalesce({title_expr}, column_name)"}
    )
