"""Full-history statistics that can be updated incrementally from new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskweave.functions.scalar import finite_or, nan_to_null
from riskweave.functions.sql import alias_expressions, quote_identifier
from riskweave.functions.statistics import SUMMARY_STATISTICS
from riskweave.operators.aggregate import aggregate
from riskweave.operators.columns import text_columns
from riskweave.operators.rollup import HistoryBlock

# Prefix of the columns that store the non-null count of each aggregated column.
_VALUE_COUNT_PREFIX = "_n_"


def summarise(block: HistoryBlock, history_df: DataFrame) -> DataFrame:
    """Compute a block's features, along with the non-null counts required by `merge_summaries`.

    Raises:
        ValueError: If the block's features cannot be merged. Slices, detail features and extra
            statistics are unsupported, as are label codes, which a new category would shift.
    """
    has_label_codes = block.preparation.code_text and text_columns(
        history_df, exclude=[block.key]
    )
    if (
        block.slices
        or block.detail
        or has_label_codes
        or set(block.statistics) != set(SUMMARY_STATISTICS)
    ):
        raise ValueError(
            f"the {block.prefix} features cannot be updated from new rows alone"
        )
    prepared_df = block.prepare(history_df)
    count_exprs = {
        f"{_VALUE_COUNT_PREFIX}{block.prefix}_{column}": f"count({quote_identifier(column)})"
        for column in block.measured_columns(prepared_df)
    }
    return aggregate(
        prepared_df, [block.key], block.aggregates(prepared_df) | count_exprs
    )


def merge_summaries(
    block: HistoryBlock, stored_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Merge the stored and new summaries, returning only the keys present in `new_df`."""
    merge_exprs = {}
    for count_column in _count_column_names(new_df):
        merge_exprs |= _merged_statistics(count_column)
    if block.count_rows:
        row_count = quote_identifier(f"{block.prefix}_count")
        merge_exprs[f"{block.prefix}_count"] = (
            f"coalesce(old.{row_count}, 0) + new.{row_count}"
        )
    joined_df = new_df.alias("new").join(stored_df.alias("old"), block.key, "left")
    return joined_df.selectExpr(
        *alias_expressions(
            {c: merge_exprs.get(c, quote_identifier(c)) for c in new_df.columns}
        )
    )


def drop_count_columns(summary_df: DataFrame) -> DataFrame:
    """Drop the internal non-null count columns from a summary."""
    return summary_df.drop(*_count_column_names(summary_df))


def _count_column_names(summary_df: DataFrame) -> list[str]:
    return [
        column
        for column in summary_df.columns
        if column.startswith(_VALUE_COUNT_PREFIX)
    ]


def _merged_statistics(count_column: str) -> dict[str, str]:
    """Build expressions that merge one column's statistics (Chan, Golub and LeVeque, 1979)."""
    base_name = count_column.removeprefix(_VALUE_COUNT_PREFIX)
    old, new = (
        {
            s: f"{side}.{quote_identifier(f'{base_name}_{s}')}"
            for s in SUMMARY_STATISTICS
        }
        for side in ("old", "new")
    )
    n_old = f"coalesce(old.{quote_identifier(count_column)}, 0)"
    n_new = f"new.{quote_identifier(count_column)}"
    n = f"({n_old} + {n_new})"

    def handle_empty_side(statistic: str, pooled_expr: str) -> str:
        return f"IF({n_old} = 0, {new[statistic]}, IF({n_new} = 0, {old[statistic]}, {pooled_expr}))"

    mean = f"try_divide({n_old} * {old['mean']} + {n_new} * {new['mean']}, {n})"
    sum_squares = (
        f"IF({n_old} = 1, 0, ({n_old} - 1) * {old['var']})"
        f" + IF({n_new} = 1, 0, ({n_new} - 1) * {new['var']})"
        f" + try_divide(pow({new['mean']} - {old['mean']}, 2) * {n_old} * {n_new}, {n})"
    )
    return {
        f"{base_name}_min": f"least({old['min']}, {new['min']})",
        f"{base_name}_max": f"greatest({old['max']}, {new['max']})",
        f"{base_name}_mean": handle_empty_side("mean", nan_to_null(mean)),
        f"{base_name}_var": handle_empty_side(
            "var", finite_or(f"try_divide({sum_squares}, {n} - 1)")
        ),
        count_column: n,
    }
