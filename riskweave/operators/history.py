"""Select and aggregate the earliest or latest k rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.sql import quote_identifier
from riskweave.functions.statistics import statistic_expression
from riskweave.operators.aggregate import aggregate
from riskweave.operators.columns import nan_to_null
from riskweave.operators.ordering import ROW_NUMBER, sort_order

EARLIEST, LATEST = "earliest", "latest"


@dataclass(frozen=True)
class SliceSpec:
    """Configuration for statistics over the earliest or latest rows of each key.

    Attributes:
        order: Sort columns that define a total order per key. Nulls sort last in both directions.
        columns: The columns to aggregate.
        lengths: Slice lengths, in rows. Rows with null values count towards the length.
        statistics: Names of the statistics to compute.
        end: Whether a slice contains the `earliest` or the `latest` rows.
    """

    order: Sequence[str]
    columns: Sequence[str]
    lengths: Sequence[int] = (6, 12, 18, 24)
    statistics: Sequence[str] = ("mean", "std", "mmd")
    end: str = EARLIEST


def history_slice(
    df: DataFrame, key: str, order_by: Sequence[str], length: int, end: str = EARLIEST
) -> DataFrame:
    """Return up to `length` earliest or latest rows per key, with a 1-based `ROW_NUMBER` column.

    Hot keys are truncated before their rows are shuffled to a single task. For short slices,
    Spark's window group limit does this in each map task. Longer slices are first limited by a
    salted key.
    """
    if end not in (EARLIEST, LATEST):
        raise ValueError(f"end must be {EARLIEST!r} or {LATEST!r}, not {end!r}")
    sort_exprs = sort_order(order_by, ascending=end == EARLIEST)
    if length > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = df.withColumn("_salt", F.spark_partition_id())
        df = _limit_per_key(salted_df, [key, "_salt"], sort_exprs, length).drop(
            "_salt", ROW_NUMBER
        )
    return _limit_per_key(df, [key], sort_exprs, length)


def slice_expressions(df: DataFrame, spec: SliceSpec, prefix: str) -> dict[str, str]:
    """Build aggregates over numbered rows, named `<prefix>_<column>_<statistic>_over_<length>`."""
    return {
        f"{prefix}_{column}_{statistic}_over_{length}": statistic_expression(
            statistic,
            f"IF({ROW_NUMBER} <= {length}, {nan_to_null(df.schema[column])}, NULL)",
        )
        for column in spec.columns
        for statistic in spec.statistics
        for length in spec.lengths
    }


def slice_statistics(
    df: DataFrame, key: str, spec: SliceSpec, prefix: str
) -> DataFrame:
    """Compute all slice statistics, with one row per key. All slice lengths share one shuffle."""
    longest_slice_df = history_slice(df, key, spec.order, max(spec.lengths), spec.end)
    return aggregate(longest_slice_df, [key], slice_expressions(df, spec, prefix))


def _limit_per_key(
    df: DataFrame, keys: Sequence[str], sort_exprs: Sequence[Column], limit: int
) -> DataFrame:
    window = Window.partitionBy(*map(quote_identifier, keys)).orderBy(*sort_exprs)
    return df.withColumn(ROW_NUMBER, F.row_number().over(window)).filter(
        f"{ROW_NUMBER} <= {limit}"
    )
