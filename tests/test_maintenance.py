"""Tests that incremental loads are idempotent and order-independent."""

from riskweave.plans.maintenance import BureauStore, IncrementalFeatureStore
from riskweave.plans.recipes import INSTALLMENT_BLOCK
from riskweave.queries import deliveries, deliveries_sql, features_sql
from riskweave.sources.tables import read_table
from tests.support import assert_same_table, run_sql


def test_upsert_keeps_highest_line_id_regardless_of_batch_order(
    spark, small_tables, tmp_path
):
    lines_df = read_table(spark, small_tables, "bureau_csv_lines")
    store = BureauStore(spark, str(tmp_path))
    store.apply(lines_df.filter("line_id > 500"))
    store.initialise(read_table(spark, small_tables, "bureau"))
    store.compact()
    store.apply(lines_df.filter("line_id <= 500"))
    store.apply(lines_df.filter("line_id <= 200"))
    assert_same_table(store.read(), run_sql(deliveries_sql.MERGED_BUREAU, small_tables))


def test_applying_batches_is_idempotent(spark, awkward_tables, tmp_path):
    payments_df = read_table(spark, awkward_tables, "installments_payments")
    for batch_id in (2, 0, 2, 1, 0):
        batch_df = payments_df.filter(f"pmod(hash(days_instalment), 3) = {batch_id}")
        IncrementalFeatureStore(spark, str(tmp_path), INSTALLMENT_BLOCK).apply(
            batch_df, f"part {batch_id}"
        )
    stored_df = (
        IncrementalFeatureStore(spark, str(tmp_path), INSTALLMENT_BLOCK)
        .read()
        .drop("last_delivery")
    )
    assert_same_table(
        stored_df, run_sql(features_sql.INSTALLMENT_FEATURES, awkward_tables)
    )


def test_quarantined_lines_are_unchanged(spark, small_tables, tmp_path):
    rejects_df = deliveries.bureau_csv_rejects(spark, small_tables, str(tmp_path))
    lines_df = read_table(spark, small_tables, "bureau_csv_lines")
    quarantined_df = read_table(spark, str(tmp_path), "rejected_lines").select(
        *lines_df.columns
    )
    assert_same_table(quarantined_df, lines_df.join(rejects_df, "line_id", "left_semi"))
