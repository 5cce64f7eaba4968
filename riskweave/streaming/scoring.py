"""Streaming jobs that score applications and merge base model predictions for stacking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskweave.functions.sql import quote_identifier
from riskweave.models.scorer import Scorer
from riskweave.operators.aggregate import aggregate
from riskweave.operators.rows import drop_null_keys
from riskweave.plans.stacking import score_aggregates, scores_of
from riskweave.sources.schemas import APPLICANT_ID, MODEL
from riskweave.streaming.running import make_append_writer, start, start_append_stream


def stream_scores(
    applications: DataFrame, scorer: Scorer, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming applicant's fold-averaged score. Stateless, with no shuffle."""
    return start_append_stream(
        scorer.score(applications, APPLICANT_ID), job_dir, interval
    )


def stream_merged_predictions(
    scores: DataFrame,
    version: str,
    models: Sequence[str],
    job_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit each applicant once, in the micro-batch in which the last model's score arrives.

    There is no watermark or timeout: incomplete applicants stay in the aggregation state
    indefinitely. Redelivered scores are deduplicated before the aggregation, so a completed
    applicant's row is never updated again.
    """
    deduplicated_df = scores_of(scores, version, models).dropDuplicates(
        [APPLICANT_ID, MODEL]
    )
    agg_exprs = score_aggregates(models)
    merged_df = aggregate(deduplicated_df, [APPLICANT_ID], agg_exprs)
    complete_df = drop_null_keys(merged_df, list(agg_exprs)).select(
        APPLICANT_ID, *map(quote_identifier, agg_exprs)
    )
    writer = complete_df.writeStream.outputMode("update")
    return start(writer.foreachBatch(make_append_writer(job_dir)), job_dir, interval)
