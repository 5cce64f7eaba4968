"""Raw table profiling: shape, missing values, cardinality and join key coverage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.concurrency import map_concurrently
from riskweave.operators import profile
from riskweave.operators.columns import TEXT, select_by_type, union_with_source
from riskweave.operators.ordering import top_k
from riskweave.operators.sampling import DEFAULT_SEED, sample_entities
from riskweave.plans.recipes import FULL_RECIPE
from riskweave.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    COLUMN_DICTIONARY,
    RAW_TABLES,
    TARGET,
)
from riskweave.sources.tables import read_applications, read_table, read_tables

# Skip the test applications: their columns are a subset of the train schema.
PROFILED_TABLES = [name for name in RAW_TABLES if name != APPLICATION_TEST]


def explore_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Profile column types, missing values and cardinality, ranked by missing count per table."""
    rank_window = Window.partitionBy("table_name").orderBy(
        F.desc("n_missing"), "column_name"
    )
    return _profile_tables(
        spark, folder, PROFILED_TABLES, profile.profile_columns
    ).select(
        "table_name",
        "column_name",
        "kind",
        "n_rows",
        "n_missing",
        "missing_percent",
        F.row_number().over(rank_window).alias("missing_rank"),
        "n_distinct",
    )


def profile_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, columns and columns per type of each raw table."""
    return _profile_tables(spark, folder, RAW_TABLES, profile.profile_structure)


def top_missing_columns(spark: SparkSession, folder: str, k: int = 40) -> DataFrame:
    """Return train and test missing rates for the k train columns with the most missing values."""
    train, test = read_applications(spark, folder)
    train_profile = profile.profile_missing(train.drop(TARGET)).selectExpr(
        "column_name", "n_missing", "missing_percent AS train_percent"
    )
    test_profile = profile.profile_missing(test).selectExpr(
        "column_name", "missing_percent AS test_percent"
    )
    joined = train_profile.join(test_profile, "column_name", "left")
    return top_k(
        joined, "n_missing", k, tie_break="column_name", rank="missing_rank"
    ).select(
        "column_name", "missing_rank", "n_missing", "train_percent", "test_percent"
    )


def sampled_missing_profile(
    spark: SparkSession, folder: str, sample_size: int = 5000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each train application column's missing rate from a random sample of rows."""
    sample = sample_entities(
        read_table(spark, folder, APPLICATION_TRAIN), APPLICANT_ID, sample_size, seed
    )
    return profile.profile_missing(sample).selectExpr(
        "column_name", "n_rows AS n_sampled", "missing_percent"
    )


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw column's missing rate and its descriptions from the column dictionary."""
    missing_profile = _profile_tables(
        spark, folder, PROFILED_TABLES, profile.profile_missing
    )
    described = profile.describe_columns(
        missing_profile, read_table(spark, folder, COLUMN_DICTIONARY)
    )
    return described.select(
        "table_name", "column_name", "description", "missing_percent"
    )


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of categorical and ID columns to help choose encodings."""

    def estimate_cardinality(df: DataFrame) -> DataFrame:
        id_columns = [column for column in df.columns if column.startswith("sk_id_")]
        return profile.approx_cardinality(select_by_type(df, TEXT, keep=id_columns))

    return _profile_tables(spark, folder, PROFILED_TABLES, estimate_cardinality)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count the defaulted and non-defaulted loans in the train set."""
    return profile.class_balance(read_table(spark, folder, APPLICATION_TRAIN), TARGET)


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report applicant coverage, orphan row count and key skew for each history table."""
    train, test = read_applications(spark, folder)
    history_tables = read_tables(
        spark, folder, [block.table for block in FULL_RECIPE.blocks]
    )
    return profile.key_coverage(
        history_tables, {"train": train, "test": test}, APPLICANT_ID
    )


def _profile_tables(
    spark: SparkSession,
    folder: str,
    table_names: Sequence[str],
    profiler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    profiles = map_concurrently(
        spark, lambda name: profiler(read_table(spark, folder, name)), table_names
    )
    return union_with_source(
        dict(zip(table_names, profiles, strict=True)), "table_name"
    )
