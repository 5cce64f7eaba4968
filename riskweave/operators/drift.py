"""Per-column distribution drift between the train and test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.aggregate import aggregate
from riskweave.operators.columns import explode_values, map_positions_to_names
from riskweave.operators.joins import join_lookup
from riskweave.operators.rows import SPLIT
from riskweave.storage import checkpoint_columnar

# Treat values within this relative tolerance as equal, as they may differ only by summation order.
_EQUALITY_TOLERANCE = 1e-9
_SPLITS = ("train", "test")


def distribution_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the splits for all columns at once.

    Value counts are pre-aggregated before the shuffle. The distinct values are range-partitioned,
    and each range's cumulative counts are offset by the totals of the preceding ranges. This
    avoids processing an entire column in a single task.

    Args:
        df: Rows with the `test` flag and the given columns packed into `values`.

    Returns:
        One row per `column_name` with the non-null counts `n_train` and `n_test`,
        `train_null_share`, `test_null_share`, and `distance` (null if either split has no values).
    """
    exploded_df = explode_values(df, [SPLIT]).withColumn(
        "value", F.expr("nanvl(value, NULL)")
    )
    count_exprs = {
        split: f"count_if({SPLIT} = {flag})" for flag, split in enumerate(_SPLITS)
    }
    value_counts_df = checkpoint_columnar(
        aggregate(exploded_df, ["position", "value"], count_exprs)
        .repartitionByRange("position", "value")
        .withColumn("range", F.spark_partition_id())
    )
    non_null_df = value_counts_df.filter("value IS NOT NULL")

    column_window = Window.partitionBy("position")
    ordered_column_window = column_window.orderBy("range")
    ranges_df = aggregate(
        non_null_df,
        ["position", "range"],
        {"lowest": "min(value)"} | {s: f"sum({s})" for s in _SPLITS},
    ).select(
        "position",
        "range",
        F.lead("lowest").over(ordered_column_window).alias("after_range"),
        *(F.sum(s).over(column_window).alias(f"all_{s}") for s in _SPLITS),
        *(
            (F.sum(s).over(ordered_column_window) - F.col(s)).alias(f"prior_{s}")
            for s in _SPLITS
        ),
    )
    range_window = Window.partitionBy("position", "range").orderBy("value")
    train_cdf, test_cdf = (
        F.try_divide(F.col(f"prior_{s}") + F.sum(s).over(range_window), f"all_{s}")
        for s in _SPLITS
    )
    cdf_diffs_df = join_lookup(non_null_df, ranges_df, ["position", "range"]).select(
        "position",
        "value",
        F.coalesce(F.lead("value").over(range_window), "after_range").alias("next"),
        F.abs(train_cdf - test_cdf).alias("gap"),
    )
    differs_from_next = f"next - value >= {_EQUALITY_TOLERANCE}D * greatest(1, least(abs(value), abs(next)))"
    distances_df = aggregate(
        cdf_diffs_df.filter(f"next IS NULL OR {differs_from_next}"),
        ["position"],
        {"distance": "max(gap)"},
    )

    size_exprs = {f"n_{s}": f"sum(IF(value IS NULL, 0, {s}))" for s in _SPLITS}
    null_rate_exprs = {
        f"{s}_null_share": f"try_divide(sum(IF(value IS NULL, {s}, 0)), sum({s}))"
        for s in _SPLITS
    }
    positions_df = df.sparkSession.range(len(columns)).selectExpr("int(id) AS position")
    stats_df = positions_df.join(
        aggregate(value_counts_df, ["position"], size_exprs | null_rate_exprs),
        "position",
        "left",
    )
    return map_positions_to_names(
        stats_df.join(distances_df, "position", "left").fillna(0, [*size_exprs]),
        columns,
    )
