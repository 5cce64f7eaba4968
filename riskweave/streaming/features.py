"""Incrementally update a feature table from a stream of history rows.

There is no watermark because late data is always accepted and keys never expire. The state is
one row of bounded size per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskweave.functions.sql import quote_identifier
from riskweave.operators.aggregate import aggregate
from riskweave.operators.history import SliceSpec, history_slice, slice_expressions
from riskweave.operators.incremental import drop_count_columns, summarise
from riskweave.operators.ordering import ROW_NUMBER
from riskweave.operators.rollup import HistoryBlock
from riskweave.storage import checkpoint
from riskweave.streaming.running import (
    batch_name,
    get_results_table,
    start,
    make_upsert_writer,
)

_STATE_ROWS = "_kept_rows"


def stream_history_features(
    history_df: DataFrame, block: HistoryBlock, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains a block's full-history aggregates.

    Spark partially aggregates each micro-batch map-side and merges the result into its state.
    Only updated keys are written.
    """
    writer = drop_count_columns(summarise(block, history_df)).writeStream.outputMode(
        "update"
    )
    return start(
        writer.foreachBatch(make_upsert_writer(folder, block.key)), folder, interval
    )


def stream_slice_features(
    history_df: DataFrame,
    key: str,
    spec: SliceSpec,
    prefix: str,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains slice aggregates over out-of-order data.

    Each key stores the rows of its longest slice as state alongside its features. Each micro-batch
    is merged with that state and re-ranked, so a late, older row can evict a newer one. Unlike a
    stateful Python function, this prunes a hot key's rows before the shuffle.
    """
    columns = list(map(quote_identifier, dict.fromkeys([*spec.order, *spec.columns])))

    def get_longest_slice(df: DataFrame) -> DataFrame:
        return history_slice(df, key, spec.order, max(spec.lengths), spec.end)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = get_results_table(batch_df.sparkSession, folder, key)
        if table.has_applied(batch_name(batch_id)):
            return
        if table.exists():
            batch_df = checkpoint(get_longest_slice(batch_df))
            existing_df = table.read(
                only=batch_df.filter(f"{ROW_NUMBER} = 1").select(quote_identifier(key))
            )
            state_df = existing_df.selectExpr(
                quote_identifier(key), f"inline({_STATE_ROWS})"
            )
            batch_df = batch_df.drop(ROW_NUMBER).unionByName(state_df)
        expressions = slice_expressions(batch_df, spec, prefix)
        expressions[_STATE_ROWS] = f"collect_list(struct({', '.join(columns)}))"
        table.upsert(
            aggregate(get_longest_slice(batch_df), [key], expressions),
            batch_name(batch_id),
        )

    input_df = history_df.select(quote_identifier(key), *columns)
    return start(input_df.writeStream.foreachBatch(upsert_batch), folder, interval)


def read_streamed_features(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Read the current features written to `folder` by either streaming query, one row per key."""
    return get_results_table(spark, folder, key).read().drop(_STATE_ROWS)
