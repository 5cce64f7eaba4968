"""ROC AUC: the fraction of concordant (positive, negative) pairs, with ties counted as half.

A pair is concordant if the positive has the higher score. Label 1 is positive and all other labels
are negative. Missing scores are treated as 0. AUC is null for groups missing either class. Pairs
are counted without being materialised.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.scalar import nan_to_null
from riskweave.functions.sql import quote_identifier
from riskweave.operators.aggregate import aggregate
from riskweave.operators.joins import join_lookup
from riskweave.shipping import register_module_by_value
from riskweave.storage import checkpoint

register_module_by_value(__name__)

SCORE = "score"

# Bins per unit of asinh(log odds). Scores between 0 and 1 span about 12,000 bins.
_BIN_RESOLUTION = 1024

_CLASS_COUNTS = {
    "n_positive": "count_if(_positive)",
    "n_negative": "count_if(NOT _positive)",
}

ROWS_PER_RANGE = 2**19
_SAMPLES_PER_RANGE = 64
_RANGE_KEYS = "position int, _range int"
_SCORE_COUNT_COLUMNS = ("_scores", *_CLASS_COUNTS)


def score_or_zero(score: str) -> str:
    """Build an expression that replaces null and NaN scores with 0."""
    return f"coalesce({nan_to_null(quote_identifier(score))}, 0D)"


def roc_auc(
    df: DataFrame, label: str, score: str = SCORE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact `auc`, `n_positive` and `n_negative` for each group.

    Rows are first aggregated by score, so ties cannot cause skew. The distinct scores are then
    range-partitioned. Concordant pairs are counted locally within each sorted range, and across
    ranges from the per-range totals.
    """
    score_counts_df = aggregate(
        _labelled_scores(df, label, score, by), [*by, "_score"], _CLASS_COUNTS
    )
    sort_columns = [*map(quote_identifier, by), "_score"]
    sorted_df = (
        score_counts_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            *map(quote_identifier, by),
            "monotonically_increasing_id() AS _range",
            *_CLASS_COUNTS,
        )
    )
    output_schema = sorted_df.selectExpr("*", "0D AS _wins").schema.toNullable()
    range_totals_df = sorted_df.mapInArrow(partial(_reduce_sorted, by), output_schema)
    return _with_auc(_merge_score_ranges(range_totals_df, by, "_range"), by)


def roc_auc_by_position(
    df: DataFrame,
    label: str,
    scores: Column,
    n_rows: int,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Compute `roc_auc` for each `position` of a fixed-length score array.

    The arrays are never exploded. Each batch counts its distinct scores and shuffles one block of
    counts per position and score range.

    Args:
        n_rows: Approximate row count. Determines the number of ranges without affecting the result.
    """
    boundaries = _range_boundaries(
        df, scores, n_rows, math.ceil(n_rows / rows_per_range)
    )
    scores_df = df.select(
        F.expr(f"{quote_identifier(label)} <=> 1 AS _positive"), scores.alias("_scores")
    )
    counts_schema = ", ".join(f"{column} binary" for column in _SCORE_COUNT_COLUMNS)
    blocks_df = scores_df.mapInArrow(
        partial(_count_scores_by_range, boundaries), f"{_RANGE_KEYS}, {counts_schema}"
    )
    range_totals_df = blocks_df.groupBy("position", "_range").applyInArrow(
        lambda group: _reduce_blocks(group),
        f"{_RANGE_KEYS}, n_positive bigint, n_negative bigint, _wins double",
    )
    return _with_auc(
        _merge_score_ranges(range_totals_df, ["position"], "_range"), ["position"]
    )


def approx_roc_auc(
    df: DataFrame,
    label: str,
    score: str = SCORE,
    by: Sequence[str] = (),
    tolerance: float = 0.005,
) -> DataFrame:
    """Approximate `roc_auc` to within `tolerance` in one pass that shuffles only a histogram.

    Bins narrow towards 0 and 1. Only pairs within a bin of unequal scores have an unknown order,
    which bounds the error. Groups whose error bound exceeds `tolerance` fall back to exact AUC.
    """
    bin_expr = f"""CASE WHEN _score <= 0 THEN {-8 * _BIN_RESOLUTION}
        WHEN _score >= 1 THEN {8 * _BIN_RESOLUTION}
        ELSE floor({_BIN_RESOLUTION} * asinh(ln(_score) - log1p(-_score))) END"""
    binned_df = _labelled_scores(df, label, score, by).selectExpr(
        "*", f"{bin_expr} AS _bin"
    )
    agg_exprs = {**_CLASS_COUNTS, "_is_mixed": "min(_score) < max(_score)"}
    histogram_df = aggregate(binned_df, [*by, "_bin"], agg_exprs).selectExpr(
        "*", "0.5D * n_positive * n_negative AS _wins"
    )
    error_bound_expr = "sum(IF(_is_mixed, _wins, 0))"
    totals_df = checkpoint(
        _merge_score_ranges(histogram_df, by, "_bin", _doubt=error_bound_expr)
    )

    exceeds_tolerance = F.expr(
        f"coalesce(_doubt, 0) > {tolerance}D * n_positive * n_negative"
    )
    if totals_df.filter(exceeds_tolerance).isEmpty():
        return _with_auc(totals_df, by)
    fallback_df = (
        join_lookup(df, totals_df.filter(exceeds_tolerance), by, "left_semi")
        if by
        else df
    )
    return _with_auc(totals_df.filter(~exceeds_tolerance), by).unionByName(
        roc_auc(fallback_df, label, score, by)
    )


def _labelled_scores(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *map(quote_identifier, by),
        f"{quote_identifier(label)} <=> 1 AS _positive",
        f"{score_or_zero(score)} AS _score",
    )


def _reduce_sorted(
    by: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of sorted score counts to per-group class and concordant pair counts."""
    for batch in batches:
        is_group_start = np.arange(len(batch)) == 0
        for column in by:
            codes = (
                batch[column]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            is_group_start[1:] |= codes[1:] != codes[:-1]
        group_starts = np.flatnonzero(is_group_start)
        n_positive, n_negative = (
            batch[count_column].to_numpy() for count_column in _CLASS_COUNTS
        )
        prior_negatives = np.cumsum(n_negative) - n_negative
        n_concordant = n_positive * (
            prior_negatives
            - prior_negatives[group_starts][np.cumsum(is_group_start) - 1]
            + n_negative / 2
        )
        totals = batch.select([*by, "_range"]).take(group_starts)
        for name, values in zip(
            [*_CLASS_COUNTS, "_wins"],
            (n_positive, n_negative, n_concordant),
            strict=True,
        ):
            totals = totals.append_column(
                name, pa.array(np.add.reduceat(values, group_starts))
            )
        yield totals


def _range_boundaries(
    df: DataFrame, scores: Column, n_rows: int, n_ranges: int
) -> dict[int, np.ndarray]:
    """Estimate equal-frequency score range boundaries for each position from a sample."""
    if n_ranges <= 1:
        return {}
    sample_df = df.sample(min(_SAMPLES_PER_RANGE * n_ranges / n_rows, 1.0), seed=0)
    sample = sample_df.select(scores).toArrow().column(0)
    if not len(sample):
        return {}
    sorted_scores = np.sort(_to_score_matrix(sample.combine_chunks()))
    return dict(
        enumerate(sorted_scores[:, np.arange(1, n_ranges) * len(sample) // n_ranges])
    )


def _to_score_matrix(arrays: pa.ListArray) -> np.ndarray:
    scores = arrays.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.where(np.isnan(scores), 0, scores).reshape(len(arrays), -1).T


def _count_scores_by_range(
    borders: dict[int, np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct scores and their per-class counts for each batch, position and range."""
    for batch in batches:
        is_positive, blocks = batch["_positive"].to_numpy(zero_copy_only=False), []
        for position, scores in enumerate(_to_score_matrix(batch["_scores"])):
            distinct_scores, counts = np.unique(scores, return_counts=True)
            score_indices = np.searchsorted(
                distinct_scores, np.sort(scores[is_positive])
            )
            n_positive = np.bincount(score_indices, minlength=len(distinct_scores))
            score_counts = (
                distinct_scores,
                n_positive.astype(np.int32),
                (counts - n_positive).astype(np.int32),
            )
            offsets = [
                0,
                *np.searchsorted(distinct_scores, borders.get(position, [])),
                len(distinct_scores),
            ]
            for range_index, (start, end) in enumerate(pairwise(offsets)):
                if start < end:
                    buffers = (array[start:end].tobytes() for array in score_counts)
                    blocks.append((np.int32(position), np.int32(range_index), *buffers))
        columns = [pa.array(column) for column in zip(*blocks, strict=True)]
        yield pa.record_batch(
            columns, names=["position", "_range", *_SCORE_COUNT_COLUMNS]
        )


def _reduce_blocks(blocks: pa.Table) -> pa.Table:
    """Reduce the blocks of one score range to its class and concordant pair counts."""
    score_buffer, *count_buffers = (
        b"".join(blocks[column].to_pylist()) for column in _SCORE_COUNT_COLUMNS
    )
    score_indices = np.unique(np.frombuffer(score_buffer), return_inverse=True)[1]
    n_positive, n_negative = (
        np.bincount(score_indices, np.frombuffer(buffer, np.int32))
        for buffer in count_buffers
    )
    totals = {
        "n_positive": [int(n_positive.sum())],
        "n_negative": [int(n_negative.sum())],
        "_wins": [(n_positive * (np.cumsum(n_negative) - n_negative / 2)).sum()],
    }
    return pa.table({key: blocks[key][:1] for key in ("position", "_range")} | totals)


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], order_by: str, **extra_exprs: str
) -> DataFrame:
    """Merge disjoint score ranges, counting positives as concordant with lower-range negatives."""
    preceding_window = (
        Window.partitionBy(*map(quote_identifier, keys))
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs = {
        "n_positive": "coalesce(sum(n_positive), 0)",
        "n_negative": "coalesce(sum(n_negative), 0)",
        "_wins": "sum(_wins + double(n_positive) * coalesce(_beaten, 0))",
    }
    cumulative_df = ranges_df.withColumn(
        "_beaten", F.sum("n_negative").over(preceding_window)
    )
    return aggregate(cumulative_df, keys, agg_exprs | extra_exprs)


def _with_auc(totals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    auc_expr = "try_divide(_wins, double(n_positive) * n_negative) AS auc"
    return totals_df.selectExpr(
        *map(quote_identifier, by), "n_positive", "n_negative", auc_expr
    )
