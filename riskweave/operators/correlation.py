"""Pearson correlation using pairwise complete observations.

Each column pair uses only the rows where both values are finite, counted in `n_pairs`. `r` is null
if there are fewer than two such rows, or if either column is constant across them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.functions.scalar import finite_or, is_infinite
from riskweave.functions.sql import (
    alias_expressions,
    literal,
    literal_array,
    quote_identifier,
)
from riskweave.operators.aggregate import aggregate
from riskweave.operators.columns import (
    map_positions_to_names,
    unpivot_by_position,
    numeric_columns,
)
from riskweave.operators.ordering import top_k
from riskweave.shipping import register_module_by_value

register_module_by_value(__name__)

# Round r to nine decimals for rankings and thresholds, so floating-point noise cannot break ties.
ROUNDED_R = "round(r, 9)"

_MOMENTS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy")
# A centred-to-uncentred sum of squares ratio below this limit indicates catastrophic cancellation.
_CANCELLATION_LIMIT = 1e-4


def target_correlation(
    df: DataFrame,
    label: str,
    columns: Sequence[str] | None = None,
    min_span: float = 0.0,
) -> DataFrame:
    """Compute each column's `r` with the label, along with `n_null`, `n_infinite` and `n_pairs`.

    Args:
        columns: Defaults to all numeric columns except the label.
        min_span: Columns with a smaller value range are treated as constant, so rounding noise
            in derived features is not mistaken for signal.
    """
    columns = numeric_columns(df, exclude=[label]) if columns is None else columns
    labelled_df = df.selectExpr("*", f"{finite_or(quote_identifier(label))} AS _y")
    unpivoted_df = unpivot_by_position(labelled_df, ["_y"], columns).selectExpr(
        "position",
        "value",
        f"IF(_y IS NULL, NULL, {finite_or('value')}) AS x",
        f"IF({finite_or('value')} IS NULL, NULL, _y) AS y",
    )
    has_variance = f"max(y) > min(y) AND max(x) > min(x) AND max(x) - min(x) >= {literal(min_span)}"
    corr_expr = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    agg_exprs = {
        "n_null": "count_if(value IS NULL OR isnan(value))",
        "n_infinite": f"count_if({is_infinite('value')})",
        "n_pairs": "count(x)",
        "r": f"IF({has_variance}, {_clamp_correlation(corr_expr)}, NULL)",
    }
    return map_positions_to_names(
        aggregate(unpivoted_df, ["position"], agg_exprs), columns
    )


def top_correlated_columns(df: DataFrame, label: str, k: int) -> DataFrame:
    """Return the top k numeric columns by absolute r, with a 1-based `r_rank`."""
    correlations_df = target_correlation(df, label)
    ranked_df = top_k(
        correlations_df, f"abs({ROUNDED_R})", k, tie_break="column_name", rank="r_rank"
    )
    return ranked_df.select("column_name", "r_rank", "r", "n_pairs")


def top_correlated_names(df: DataFrame, label: str, k: int) -> list[str]:
    """Return the column names from `top_correlated_columns`, strongest correlation first."""
    rows = sorted(
        top_correlated_columns(df, label, k).collect(), key=lambda row: row.r_rank
    )
    return [row.column_name for row in rows]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_a`, `column_b`, `r` and `n_pairs` per ordered pair, including the diagonal."""
    symmetric_pairs_expr = """array_distinct(array(
        struct(column_a AS column_a, column_b AS column_b),
        struct(column_b AS column_a, column_a AS column_b)))"""
    return _upper_triangle(df, columns).selectExpr(
        f"inline({symmetric_pairs_expr})", "r", "n_pairs"
    )


def redundant_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.9
) -> DataFrame:
    """Return the unique pairs of distinct columns whose absolute r exceeds the threshold."""
    return _upper_triangle(df, columns).filter(
        f"column_a != column_b AND abs({ROUNDED_R}) > {literal(threshold)}"
    )


def _upper_triangle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute correlations for all pairs where `column_a <= column_b`.

    MLlib's correlation does not support pairwise null deletion, and query planning with one
    aggregate expression per pair does not scale beyond a few hundred pairs. Instead, each task
    reduces its rows to co-moments with a few matrix products, and Spark merges them per pair.
    """
    columns = sorted(columns)
    values_df = df.selectExpr(
        *alias_expressions(
            {f"_{i}": finite_or(quote_identifier(c)) for i, c in enumerate(columns)}
        )
    )
    schema = ", ".join(["a int", "b int", *(f"{name} double" for name in _MOMENTS)])
    # Shift the partition means to a common origin so they cancel exactly for a constant column.
    origin_template = "min(IF(n > 0, mean_{0}, NULL)) OVER (PARTITION BY a, b)"
    partial_moments_df = values_df.mapInArrow(_partition_moments, schema).selectExpr(
        "*",
        *(
            f"IF(n > 0, mean_{axis} - {origin_template.format(axis)}, 0) AS d{axis}"
            for axis in "xy"
        ),
    )
    pooled_exprs = {
        f"s{u}{v}": f"sum(s{u}{v} + n * d{u} * d{v})"
        f" - try_divide(sum(n * d{u}) * sum(n * d{v}), sum(n))"
        for u, v in ("xx", "yy", "xy")
    }
    corr_expr = _clamp_correlation("try_divide(sxy, sqrt(sxx) * sqrt(syy))")
    return aggregate(
        partial_moments_df, ["a", "b"], {"n_pairs": "bigint(sum(n))", **pooled_exprs}
    ).selectExpr(
        f"{literal_array(columns)}[a] AS column_a",
        f"{literal_array(columns)}[b] AS column_b",
        f"IF(sxx > 0 AND syy > 0, IF(a = b, 1D, {corr_expr}), NULL) AS r",
        "n_pairs",
    )


def _clamp_correlation(r: str) -> str:
    return f"IF(abs(nanvl({r}, NULL)) > 1, signum({r}), nanvl({r}, NULL))"


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows and batch.num_columns:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch]
            )
            moments = _co_moments(values)
            total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        a, b = np.triu_indices_from(total[0])
        columns = [
            a.astype(np.int32),
            b.astype(np.int32),
            *(moment[a, b] for moment in total),
        ]
        yield pa.record_batch(columns, names=["a", "b", *_MOMENTS])


def _co_moments(values: np.ndarray) -> np.ndarray:
    """Compute `_MOMENTS` for all column pairs as square matrices, treating NaN as missing."""
    is_present = ~np.isnan(values)
    median_indices = np.maximum(is_present.sum(axis=0) - 1, 0) // 2
    medians = np.nan_to_num(
        np.sort(values, axis=0)[median_indices, np.arange(values.shape[1])]
    )
    shifted = np.where(is_present, values - medians, 0.0)
    weights = is_present.astype(float)

    n = weights.T @ weights
    sums = shifted.T @ weights
    sum_squares = (shifted**2).T @ weights
    offsets = sums / np.maximum(n, 1)
    means = medians[:, None] + offsets
    sxx = sum_squares - sums * offsets
    sxy = shifted.T @ shifted - sums * offsets.T

    for a, b in zip(*np.nonzero(sxx < _CANCELLATION_LIMIT * sum_squares), strict=True):
        is_complete = is_present[:, a] & is_present[:, b]
        x = values[is_complete, a]
        y = values[is_complete, b]
        means[a, b] = x[0] + np.mean(x - x[0])
        deviations = x - means[a, b]
        sxx[a, b] = deviations @ deviations
        sxy[a, b] = sxy[b, a] = deviations @ (y - y.mean())
    return np.stack([n, means, means.T, sxx, sxx.T, sxy])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    means = np.where(left[0] > 0, left[1:3], right[1:3])
    dx, dy = deltas = right[1:3] - means
    correction = left[0] * right_weight * np.stack([dx * dx, dy * dy, dx * dy])
    return np.concatenate(
        [[n], means + right_weight * deltas, left[3:] + right[3:] + correction]
    )
