"""Streaming missing-value profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskweave.operators.profile import profile_missing
from riskweave.streaming.running import get_results_table, start, make_upsert_writer


def stream_missing_profile(
    stream_df: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of cumulative missing-value counts. The state is one counter per column."""
    writer = profile_missing(stream_df).writeStream.outputMode("complete")
    return start(
        writer.foreachBatch(make_upsert_writer(job_dir, "column_name")),
        job_dir,
        interval,
    )


def read_missing_profile(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the current `n_rows`, `n_missing` and `missing_percent` for each column."""
    return get_results_table(spark, job_dir, "column_name").read()
