"""Density histograms for comparing distributions across label classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskweave.functions.scalar import finite_or
from riskweave.functions.sql import array_of, literal_array, quote_identifier
from riskweave.operators.aggregate import aggregate
from riskweave.operators.columns import unpivot_by_position
from riskweave.operators.joins import join_lookup
from riskweave.operators.missing import finite_means


def class_histograms(
    df: DataFrame, label: str, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute histograms with one row per column, class and bin, including empty bins.

    Non-finite values are first imputed with the column mean. Equal-width bins span each class's
    own range, which is padded by 0.5 on both sides if the values are constant. The last bin
    includes its upper edge. `density` times the bin width sums to 1 per column and class.
    """
    group_keys = ["position", label]
    means_expr = literal_array(finite_means(df, columns).values(), "double")
    imputed_df = (
        unpivot_by_position(df, [label], columns)
        .selectExpr(
            *map(quote_identifier, group_keys),
            f"{finite_or('value', f'{means_expr}[position]')} AS x",
        )
        .filter("x IS NOT NULL")
    )
    padding = "IF(min(x) = max(x), 0.5D, 0D)"
    ranges_df = aggregate(
        imputed_df,
        group_keys,
        {"lo": f"min(x) - {padding}", "hi": f"max(x) + {padding}"},
    )

    bin_expr = f"least({bins - 1}, floor(try_divide({bins} * (x - lo), hi - lo)))"
    binned_df = join_lookup(imputed_df, ranges_df, group_keys).selectExpr(
        "*", f"{bin_expr} AS bin"
    )
    counts_expr = array_of(f"count_if(bin = {bin_index})" for bin_index in range(bins))
    histograms_df = aggregate(
        binned_df,
        [*group_keys, "lo", "hi"],
        {"total": "count(*)", "counts": counts_expr},
    )
    return histograms_df.selectExpr(
        "*", f"(hi - lo) / {bins} AS width", "posexplode(counts) AS (bin, n_rows)"
    ).selectExpr(
        f"{literal_array(columns)}[position] AS column_name",
        quote_identifier(label),
        "bin",
        "lo + bin * width AS bin_low",
        f"IF(bin = {bins - 1}, hi, lo + (bin + 1) * width) AS bin_high",
        "n_rows",
        "try_divide(n_rows, total * width) AS density",
    )
