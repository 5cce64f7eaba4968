"""Helpers for checkpointed streaming queries that can be stopped and restarted at any time.

A job directory holds the output (`results`) and the checkpoint (`progress`). Neither is valid
without the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskweave.sources.keyed_table import KeyedTable
from riskweave.storage import archive_existing_output, exists, join_path

_BATCH = "stream_batch"


def start(
    writer: DataStreamWriter, job_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    Args:
        interval: The trigger interval, such as `"1 minute"`. If None, the query processes all
            available data and then stops.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=join_path(job_dir, "progress")
    )


def start_append_stream(
    stream_df: DataFrame, job_dir: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to the job's results with exactly-once semantics."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", join_path(job_dir, "results")
    )
    return start(writer, job_dir, interval)


def read_appended(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the rows committed by `start_append_stream` or `make_append_writer`."""
    return spark.read.parquet(join_path(job_dir, "results")).drop(_BATCH)


def get_results_table(spark: SparkSession, job_dir: str, key: str) -> KeyedTable:
    """Return the results table of a job that upserts by key."""
    return KeyedTable(spark, join_path(job_dir, "results"), key)


def batch_name(batch_id: int) -> str:
    """Return the idempotency key for a micro-batch upsert, so that a replay is a no-op."""
    return f"batch-{batch_id}"


def make_upsert_writer(job_dir: str, key: str) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that upserts the output of a streaming aggregation."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = get_results_table(batch_df.sparkSession, job_dir, key)
        if table.has_applied(batch_name(batch_id)):
            _force_evaluation(batch_df)
        else:
            table.upsert(batch_df, batch_name(batch_id))

    return upsert_batch


def make_append_writer(job_dir: str) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that appends streaming aggregation output exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = join_path(job_dir, "results", f"{_BATCH}={batch_id}")
        if exists(batch_df.sparkSession, join_path(path, "_SUCCESS")):
            _force_evaluation(batch_df)
        else:
            archive_existing_output(batch_df.sparkSession, path)
            batch_df.write.parquet(path)

    return append_batch


def _force_evaluation(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch, since Spark commits its state only after computing every row."""
    batch_df.write.format("noop").mode("append").save()
