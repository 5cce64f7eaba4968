"""Versioned train and test feature matrices, stored as folders of gzip CSV files with headers.

Each partition is a separate file, so reads and writes are parallel although gzip is not splittable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskweave.concurrency import map_concurrently
from riskweave.operators.columns import with_expressions
from riskweave.operators.rows import SPLIT, drop_null_keys
from riskweave.sources.csv_files import scan_numbers, write_csv
from riskweave.sources.schemas import APPLICANT_ID, TARGET
from riskweave.storage import archive_existing_output, join_path, encode_file_name

TRAIN, TEST = "train", "test"
NON_FEATURE_COLUMNS = (APPLICANT_ID, TARGET, SPLIT)


@dataclass(frozen=True)
class FeatureSet:
    """The train and test splits of a feature matrix, with one row per applicant."""

    train: DataFrame
    test: DataFrame

    @property
    def splits(self) -> dict[str, DataFrame]:
        """The train and test DataFrames, keyed by split name."""
        return {TRAIN: self.train, TEST: self.test}

    @property
    def features(self) -> list[str]:
        """The feature columns of both splits, excluding the ID, label and split flag."""
        return [
            column for column in self.train.columns if column not in NON_FEATURE_COLUMNS
        ]


def build_versioned_name(version: str, name: str) -> str:
    """Build the file name `<version>-<name>`, escaping version hyphens to avoid ambiguity."""
    return f"{encode_file_name(version).replace('-', '~2d')}-{encode_file_name(name)}"


def get_split_path(folder: str, version: str, split: str) -> str:
    """Return the storage path for one split of a feature version."""
    return join_path(folder, build_versioned_name(version, f"features-{split}"))


def write_feature_set(feature_set: FeatureSet, folder: str, version: str) -> None:
    """Write both splits, archiving any existing output for this version."""
    spark = feature_set.train.sparkSession

    def write_split(split: str) -> None:
        path = get_split_path(folder, version, split)
        archive_existing_output(spark, path)
        write_csv(feature_set.splits[split], path, "gzip")

    map_concurrently(spark, write_split, (TRAIN, TEST))


def load_feature_set(spark: SparkSession, folder: str, version: str) -> FeatureSet:
    """Read both splits, with the features as doubles.

    IDs may be written as `7.0` and infinities as `inf`. Train rows with a null ID are dropped.
    The label column is optional in the test split.

    Raises:
        ValueError: If the splits do not have the same features.
    """
    paths = [get_split_path(folder, version, split) for split in (TRAIN, TEST)]
    train_df, test_df = map_concurrently(
        spark, lambda path: _read_split(spark, path), paths
    )
    mismatched_columns = (
        set(train_df.columns)
        .symmetric_difference(test_df.columns)
        .difference(NON_FEATURE_COLUMNS)
    )
    if mismatched_columns:
        raise ValueError(
            f"only one split of version {version} has {sorted(mismatched_columns)}"
        )
    return FeatureSet(drop_null_keys(train_df, [APPLICANT_ID]), test_df)


def _read_split(spark: SparkSession, path: str) -> DataFrame:
    df = scan_numbers(spark, path, APPLICANT_ID)
    flag_casts = {
        column: f"int({column})" for column in (TARGET, SPLIT) if column in df.columns
    }
    return with_expressions(df, flag_casts)
