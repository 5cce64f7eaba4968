"""Data mixing: interleave sources into one training order using time-varying mixture weights.

A source's schedule gives its weight at evenly spaced points from the start to the end of training,
with linear interpolation in between. The integral of the whole schedule determines the source's
token allocation, and the integral up to a point is its cumulative demand. Each source's documents
are read in a seeded shuffle order, once per epoch, and each document is positioned where cumulative
demand reaches its middle token.

The shuffled order is split into hash-range slices, with offsets from a prefix sum of slice sizes.
This avoids processing a large source in a single task, and per-source state stays in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.sql import json_literal
from riskweave.llm.corpus import restore_columns, stash_columns, sanitize_text
from riskweave.operators.ordering import ROW_NUMBER, sort_rows
from riskweave.storage import checkpoint_columnar, scratch_tables

_SLICES_PER_PARTITION = 4
_INVALID_SCHEDULE_CONDITION = """
    n_schedules > 1 OR size(weights) < 2
    OR exists(weights, w -> w IS NULL OR NOT (w >= 0 AND w < double('inf')))
"""


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(sanitize_text(), F.lit(r"[^\x20\x09-\x0D]+"))


def build_schedule_table(
    spark: SparkSession, weights: Mapping[str | None, Sequence[float]]
) -> DataFrame:
    """Convert per-source schedules to the DataFrame expected by `allocate_token_budget`."""
    rows = [
        (source, [float(w) for w in schedule]) for source, schedule in weights.items()
    ]
    return spark.createDataFrame(rows, "source string, weights array<double>")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    schedules_sql = json_literal(
        [list(schedule) for schedule in schedules], "array<array<double>>"
    )
    sources = sort_rows(docs.select("source").distinct(), ["source"])
    return sources.selectExpr(
        "source", f"{schedules_sql}[({ROW_NUMBER} - 1) % {len(schedules)}] AS weights"
    )


def allocate_token_budget(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Allocate the token budget across documents and assign their positions in the training run.

    Each source meets its target to the nearest token, so the last document sampled from a source
    may be truncated. All other samples are whole documents.

    Every row is treated as a separate document, even with a null or duplicate id. Null is a valid
    source. Sources without a schedule and rows without a positive size, such as null or empty
    texts, are never sampled. See `corpus` for other edge cases.

    Args:
        schedules: One row per `source`, with two or more non-negative `weights`.
        budget: Token budget for the run, as a multiple of the total corpus size.
        max_epochs: Maximum number of passes over a source. Any shortfall is redistributed by weight.
        size: Token count of each document. Defaults to the word count.

    Returns:
        The documents with `size`, `source_size`, the source's `target`, the tokens `taken`, and
        `draws`: the `epoch`, `tokens` and `position` (0 to 1) for each time a document is sampled.
    """
    spark = docs.sparkSession
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    n_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    slice_id = F.shiftright(sort_key, 64 - n_slices.bit_length())
    keyed_docs = stash_columns(
        docs, source=_source_key(), size=size, lot=sort_key, slice=slice_id
    )

    with scratch_tables(spark) as materialize:
        slices = materialize(
            keyed_docs.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
        )
        sources = materialize(_integrate_schedules(slices, schedules))
        if not sources.filter(_INVALID_SCHEDULE_CONDITION).isEmpty():
            raise ValueError(
                "a source needs one schedule of two or more finite weights from 0 up"
            )
        token_cap = F.col("source_size") * float(max_epochs)
        target = F.least(
            F.col("weight") * _solve_tokens_per_weight(sources, budget, token_cap),
            token_cap,
        )
        source_window = Window.partitionBy("source").orderBy("slice")
        slice_offsets = checkpoint_columnar(
            slices.withColumn("slice_end", F.sum("slice_size").over(source_window))
            .join(sources, "source")
            .withColumn("target", target)
        )

    slice_window = (
        Window.partitionBy("source", "slice")
        .orderBy("lot", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    token_offset = F.expr("slice_end - slice_size - size") + F.sum("size").over(
        slice_window
    )
    allocated_docs = (
        keyed_docs.join(slice_offsets, ["source", "slice"])
        .withColumn("queued_before", token_offset)
        .withColumn("draws", _epoch_draws(math.ceil(max_epochs)))
    )
    return restore_columns(
        allocated_docs,
        **{name: F.col(name) for name in ("size", "source_size", "target")},
        taken=F.expr("aggregate(draws, 0L, (total, draw) -> total + draw.tokens)"),
        draws=F.col("draws"),
    )


def build_training_order(allocated_docs: DataFrame) -> DataFrame:
    """Explode `allocate_token_budget` draws into rows with `epoch`, `tokens` and `position`.

    The result is sorted by position, so output file names and their rows follow training order.
    """
    draws = allocated_docs.drop("epoch", "tokens", "position").select(
        "*", F.inline("draws")
    )
    return draws.drop("draws").orderBy("position", "doc_id", "epoch")


def _source_key() -> Column:
    """Encode the source as a non-null key so that a join and a window can share a shuffle."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _integrate_schedules(slices: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, schedule, cumulative integrals (`areas`) and mean `weight`."""
    source_schedules = schedules.groupBy(_source_key().alias("source")).agg(
        F.first(F.col("weights").cast("array<double>")).alias("weights"),
        F.count("*").alias("n_schedules"),
    )
    areas_sql = """transform(weights, (w, i) ->
        aggregate(slice(weights, 1, i + 1), 0D, (total, x) -> total + x) - (weights[0] + w) / 2)"""
    mean_weight_sql = "coalesce(try_divide(array_max(areas), size(areas) - 1), 0D)"
    return (
        slices.groupBy("source")
        .agg(F.sum("slice_size").alias("source_size"))
        .join(source_schedules, "source", "left")
        .withColumn("areas", F.expr(areas_sql))
        .withColumn("weight", F.expr(mean_weight_sql))
    )


def _solve_tokens_per_weight(
    sources: DataFrame, budget: float, token_cap: Column
) -> float:
    """Solve for the tokens per unit weight that fill the budget, subject to each source's cap."""
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * rate > token_cap
        n_capped, remaining_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(
                F.col("source_size") * float(budget)
                - F.when(is_capped, token_cap).otherwise(0)
            ),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return rate
        rate = remaining_tokens / uncapped_weight
        prev_n_capped = n_capped


def _epoch_draws(n_epochs: int) -> Column:
    target_tokens = F.round("target").cast("long")

    def start_offset(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("queued_before")

    def token_count(epoch: Column) -> Column:
        return F.least("size", target_tokens - start_offset(epoch))

    def build_draw(epoch: Column) -> Column:
        position = _invert_schedule_cdf(
            (start_offset(epoch) + token_count(epoch) / 2) / target_tokens
        )
        fields = {"epoch": epoch, "tokens": token_count(epoch), "position": position}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    epochs = F.sequence(F.lit(0), F.lit(max(n_epochs - 1, 0)))
    return F.transform(
        F.filter(epochs, lambda epoch: token_count(epoch) > 0), build_draw
    )


def _invert_schedule_cdf(fraction: Column) -> Column:
    """Return the training position where a source has supplied `fraction` (> 0) of its tokens."""
    weights, areas = F.col("weights"), F.col("areas")
    target_area = fraction * F.array_max(areas)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remainder = target_area - areas[segment]
    height = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve height * x + slope * x ** 2 / 2 = remainder in a form that also handles a zero slope.
    root = F.sqrt(F.greatest(height * height + 2 * slope * remainder, F.lit(0.0)))
    return (segment + 2 * remainder / (height + root)) / (F.size(weights) - 1)
