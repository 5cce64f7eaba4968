"""Contiguous, 0-based cross-validation folds, without shuffling or stratification.

The n rows are ordered by a unique id, ascending, and split into k folds. The first n mod k folds
get one extra row. This is equivalent to `ntile(k) - 1` but avoids a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sql import quote_identifier
from riskweave.operators.aggregate import aggregate
from riskweave.operators.joins import join_lookup
from riskweave.operators.ordering import ROW_NUMBER, sort_rows

FOLD = "fold"
N_FOLDS = 5


def fold_by_id(df: DataFrame, key: str, k: int = N_FOLDS) -> Column:
    """Build an expression that maps each id in `df` to its fold.

    Only the ids are sorted, to find the k - 1 fold boundaries. The full rows are not shuffled.
    """
    _check_fold_count(k)
    ids_df = sort_rows(df.select(F.col(quote_identifier(key)).alias("id")), ["id"])
    fold_size, remainder = divmod(ids_df.count(), k)
    boundary_row_numbers = [
        fold * fold_size + min(fold, remainder) + 1 for fold in range(1, k)
    ]
    boundary_ids = [
        row.id
        for row in ids_df.filter(F.col(ROW_NUMBER).isin(boundary_row_numbers)).collect()
    ]
    return sum(
        (
            (F.col(quote_identifier(key)) >= boundary).cast("int")
            for boundary in boundary_ids
        ),
        F.lit(0),
    )


def assign_folds(
    df: DataFrame, key: str, k: int = N_FOLDS, within: Sequence[str] = ()
) -> DataFrame:
    """Add a `fold` column. If `within` is given, assign folds independently in each group."""
    if not within:
        return df.withColumn(FOLD, fold_by_id(df, key, k))
    _check_fold_count(k)
    numbered_df = sort_rows(df, [*within, key])
    group_stats_df = aggregate(
        numbered_df, within, {"_first": f"min({ROW_NUMBER})", "_rows": "count(*)"}
    )
    fold_expr = " + ".join(
        f"int({ROW_NUMBER} - _first >= {fold} * (_rows DIV {k}) + least({fold}, _rows % {k}))"
        for fold in range(1, k)
    )
    joined_df = join_lookup(numbered_df, group_stats_df, within)
    return joined_df.selectExpr(
        *map(quote_identifier, df.columns), f"{fold_expr} AS {FOLD}"
    )


def _check_fold_count(k: int) -> None:
    if k < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {k}")
