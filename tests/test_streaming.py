"""Tests that streaming results match batch results across arrival orders, restarts and replays."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskweave.queries import (
    features_sql,
    rollups_sql,
    stacking_sql,
    streams,
    streams_sql,
)
from riskweave.sources.tables import stream_table
from riskweave.streaming.profile import read_missing_profile, stream_missing_profile
from tests.awkward import FILES_PER_TABLE
from tests.support import assert_same_table, run_sql

STREAM_CASES = {
    streams.stream_installment_features: (
        "installments_payments",
        features_sql.INSTALLMENT_FEATURES,
    ),
    streams.stream_cash_history_slices: (
        "pos_cash_balance",
        rollups_sql.EARLIEST_ARREARS,
    ),
    streams.stream_missing_profile: (
        "previous_application",
        streams_sql.PREVIOUS_APPLICATION_MISSING_PROFILE,
    ),
    streams.stream_merge_predictions: (
        "base_scores_test",
        stacking_sql.MERGED_TEST_SCORES,
    ),
    streams.stream_score_applications: (
        "application_test",
        streams_sql.NAIVE_BAYES_SCORES,
    ),
}


def remove_last_commit(out_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    latest = max(
        (out_dir / "progress" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    latest.unlink()
    latest.with_name(f".{latest.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAM_CASES)
def test_stream_matches_batch_with_out_of_order_rows_and_replay(
    spark, awkward_tables, tmp_path, job
):
    name, reference_sql = STREAM_CASES[job]
    in_dir = tmp_path / "inbox"
    out_dir = tmp_path / "output"
    (in_dir / f"{name}.parquet").mkdir(parents=True)
    train_table = pq.read_table(Path(awkward_tables) / "application_train.parquet")
    pq.write_table(train_table, in_dir / "application_train.parquet")

    table = pq.read_table(Path(awkward_tables) / f"{name}.parquet")
    shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
    for part, indices in enumerate(np.array_split(shuffled_indices, 3)):
        pq.write_table(
            table.take(indices), in_dir / f"{name}.parquet" / f"{part}.parquet"
        )
        if part == 2:
            remove_last_commit(out_dir)
        result_df = job(spark, str(in_dir), str(out_dir))
    assert_same_table(result_df, run_sql(reference_sql, awkward_tables))


def test_running_stream_processes_one_file_per_batch(spark, awkward_tables, tmp_path):
    stream_df = stream_table(
        spark, awkward_tables, "previous_application", files_per_batch=1
    )
    query = stream_missing_profile(
        stream_df, str(tmp_path), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(list((tmp_path / "results").iterdir())) == FILES_PER_TABLE
    expected = run_sql(streams_sql.PREVIOUS_APPLICATION_MISSING_PROFILE, awkward_tables)
    assert_same_table(read_missing_profile(spark, str(tmp_path)), expected)


def test_redelivered_scores_do_not_emit_duplicates(spark, tiny_tables, tmp_path):
    scores_table = pq.read_table(Path(tiny_tables) / "base_scores_test.parquet")
    (tmp_path / "base_scores_test.parquet").mkdir()
    for part in range(2):
        pq.write_table(
            scores_table, tmp_path / "base_scores_test.parquet" / f"{part}.parquet"
        )
        merged_df = streams.stream_merge_predictions(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    output_files = (tmp_path / "output" / "results").glob("*/*.parquet")
    assert (
        sum(pq.read_metadata(path).num_rows for path in output_files)
        == merged_df.count()
        > 0
    )
