"""Per-key aggregations over the full history.

Each operator is a single `groupBy` of built-in aggregates. Spark applies map-side partial
aggregation, so even a heavily skewed key shuffles only one row per task. Distinct counts are first
partitioned by key and value, so they never collect all of a key's values in one task.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sql import alias_expressions, quote_identifier
from riskweave.functions.statistics import SUMMARY_STATISTICS, statistic_expression
from riskweave.operators.columns import numeric_columns, nan_to_null


def aggregate(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by the keys and compute named aggregate expressions."""
    return df.groupBy(*map(quote_identifier, keys)).agg(
        *map(F.expr, alias_expressions(expressions))
    )


def feature_expressions(
    df: DataFrame,
    spec: Mapping[str, Sequence[str]],
    prefix: str,
    count_rows: bool = False,
) -> dict[str, str]:
    """Build aggregates named `<prefix>_<column>_<statistic>` and, optionally, `<prefix>_count`."""
    expressions = {
        f"{prefix}_{column}_{stat}": statistic_expression(
            stat, nan_to_null(df.schema[column])
        )
        for column, statistics in spec.items()
        for stat in statistics
    }
    if count_rows:
        expressions[f"{prefix}_count"] = "count(*)"
    return expressions


def aggregate_by_spec(
    df: DataFrame,
    key: str,
    spec: Mapping[str, Sequence[str]],
    prefix: str,
    count_rows: bool = False,
) -> DataFrame:
    """Compute the statistics in `spec` per key, plus `<prefix>_count` if `count_rows` is set."""
    return aggregate(df, [key], feature_expressions(df, spec, prefix, count_rows))


def aggregate_all_columns(
    df: DataFrame,
    key: str,
    prefix: str,
    statistics: Sequence[str] = SUMMARY_STATISTICS,
    exclude: Collection[str] = (),
    count_rows: bool = False,
) -> DataFrame:
    """Compute `statistics` per key for every numeric column except `key` and those in `exclude`."""
    spec = dict.fromkeys(numeric_columns(df, exclude={key, *exclude}), statistics)
    return aggregate_by_spec(df, key, spec, prefix, count_rows)


def aggregate_with_sum(
    df: DataFrame, key: str, prefix: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Compute the min, max, mean, variance and sum of every numeric column per key."""
    return aggregate_all_columns(df, key, prefix, (*SUMMARY_STATISTICS, "sum"), exclude)


def group_size(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Count the rows per key as `<prefix>_count`."""
    return aggregate_by_spec(df, key, {}, prefix, count_rows=True)


def group_distinct_count(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Compute exact distinct counts per key for every non-key column, including string columns."""
    spec = {column: ["nunique"] for column in df.columns if column != key}
    return aggregate_by_spec(df, key, spec, prefix)


def two_hop_rollup(
    child_df: DataFrame,
    child_features: DataFrame,
    parent_key: str,
    child_key: str,
    child_aggregations: Mapping[str, str],
) -> DataFrame:
    """Roll up child-level features to the parent key.

    `child_features` has one row per `child_key`, usually an aggregate of a grandchild table. Each
    feature is averaged over the parent's children, ignoring nulls, so every child has equal weight.
    `child_aggregations` aggregate the columns of `child_df` in the same shuffle.
    """
    averages = {
        column: statistic_expression("mean", quote_identifier(column))
        for column in child_features.columns
        if column != child_key
    }
    joined = child_df.join(child_features, child_key, "left")
    return aggregate(joined, [parent_key], {**child_aggregations, **averages})
