"""Row filters and helpers to union and split train and test data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.functions.sql import quote_identifier
from riskweave.operators.columns import nan_to_null

SPLIT = "test"


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where the column equals the value exactly. Nulls never match."""
    return df.filter(F.col(quote_identifier(column)) == F.lit(value))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN key. Unlike `dropna`, the filter is pushed down to the scan."""
    return df.filter(
        " AND ".join(f"{nan_to_null(df.schema[key])} IS NOT NULL" for key in keys)
    )


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both splits, adding a 0/1 `test` flag. Missing columns are filled with nulls."""
    return train.selectExpr("*", f"0 AS {SPLIT}").unionByName(
        test.selectExpr("*", f"1 AS {SPLIT}"), allowMissingColumns=True
    )


def split_train_test(
    df: DataFrame, label: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a table on its `test` flag. If `label` is given, drop it from the test split."""
    train = filter_equals(df, SPLIT, 0)
    test = filter_equals(df, SPLIT, 1)
    return train, test if label is None else test.drop(label)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    columns = [pa.array(column) for column in zip(*rows, strict=True)]
    return spark.createDataFrame(
        pa.table(columns, names=StructType.fromDDL(schema).names), schema
    )
