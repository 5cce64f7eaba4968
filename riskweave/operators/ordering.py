"""Sorting, top-k and row numbering without shuffling a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.sql import json_literal, quote_identifier
from riskweave.storage import checkpoint_columnar

ROW_NUMBER = "place"
# The largest top-N result that may be collected into a single partition.
MAX_SINGLE_PARTITION_ROWS = 100_000

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_INDEX_BITS = 33


def sort_order(columns: Sequence[str], ascending: bool = True) -> list[Column]:
    """Build sort keys that put nulls last in either direction."""
    direction = F.asc_nulls_last if ascending else F.desc_nulls_last
    return [direction(quote_identifier(column)) for column in columns]


def sort_rows(
    df: DataFrame, columns: Sequence[str], ascending: bool = True
) -> DataFrame:
    """Sort all rows and add a 1-based global row number in `place`."""
    return add_row_numbers(df, sort_order(columns, ascending), ROW_NUMBER)


def add_row_numbers(
    df: DataFrame, sort_keys: Sequence[Column], output_column: str
) -> DataFrame:
    """Sort by arbitrary sort keys and add a 1-based global row number in `output_column`.

    Rows are range-partitioned by the full sort key and then the input partition id, so skewed
    values and even duplicate rows are spread over many tasks. The row number is the index within
    the partition plus the total size of the preceding partitions. The partitioned data is
    checkpointed because Spark resamples the range boundaries on every action.
    """
    partitioned_df = checkpoint_columnar(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "_source")
        .drop("_source")
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {2**_INDEX_BITS - 1} AS _index",
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_number_expr = f"{json_literal(list(offsets), 'array<bigint>')}[_range] + _index"
    return partitioned_df.withColumn(output_column, F.expr(row_number_expr)).drop(
        "_range", "_index"
    )


def head_rows(df: DataFrame, order_by: Sequence[str], limit: int | None) -> DataFrame:
    """Return the first `limit` rows (all if None) in ascending order, numbered in `place`.

    A first pass over only the leading sort column finds the cutoff value. Pushing that down as a
    filter lets the scan of the other columns skip every file block beyond the cutoff.
    """
    if limit is None:
        return sort_rows(df, order_by)
    leading_key = F.col(quote_identifier(order_by[0]))
    smallest_keys = first_rows(
        df.select(leading_key), [leading_key.asc_nulls_last()], limit
    )
    n_values, cutoff = smallest_keys.agg(
        F.count(leading_key), F.max(leading_key)
    ).first()
    if n_values == limit:
        df = df.filter(leading_key <= cutoff)
    return ranked_head(df, sort_order(order_by), limit, ROW_NUMBER)


def top_k(
    df: DataFrame, metric: str, k: int, tie_break: str, rank: str = "rank"
) -> DataFrame:
    """Return the k rows with the largest value of the `metric` expression, ranked from 1.

    Rows where the metric is null or NaN are excluded. Ties go to the smaller `tie_break`.
    """
    valid_df = df.filter(f"({metric}) IS NOT NULL AND NOT isnan({metric})")
    return ranked_head(
        valid_df, [F.expr(metric).desc(), *sort_order([tie_break])], k, rank
    )


def ranked_head(
    df: DataFrame, sort_keys: Sequence[Column], limit: int, rank: str
) -> DataFrame:
    """Return the first `limit` rows by `sort_keys`, numbered from 1 in the column `rank`.

    Each task keeps only its local top rows, so the window sees at most `limit` rows. If the limit
    is too large for one task, a range-partitioned sort is used instead, with the same result.
    """
    if limit > MAX_SINGLE_PARTITION_ROWS:
        row_number = F.col(quote_identifier(rank))
        top_df = add_row_numbers(df, sort_keys, rank).filter(row_number <= limit)
        return top_df.withColumn(rank, row_number.cast("int"))
    top_df = df.orderBy(*sort_keys).limit(limit)
    return top_df.withColumn(rank, F.row_number().over(Window.orderBy(*sort_keys)))


def first_rows(df: DataFrame, sort_keys: Sequence[Column], limit: int) -> DataFrame:
    """Return the rows of `ranked_head` without the rank column."""
    return ranked_head(df, sort_keys, limit, "_rank").drop("_rank")
