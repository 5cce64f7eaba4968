"""Incremental ingestion of raw bureau CSV deliveries and new monthly payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.plans.maintenance import (
    LAST_DELIVERY,
    BureauStore,
    IncrementalFeatureStore,
    bureau_delivery,
)
from riskweave.plans.recipes import INSTALLMENT_BLOCK
from riskweave.sources.csv_files import infer_column_types
from riskweave.sources.csv_lines import LINE_TEXT, parse_raw_fields
from riskweave.sources.schemas import BUREAU, BUREAU_LINES, INSTALLMENTS, SCHEMAS
from riskweave.sources.tables import read_table, read_tables, write_table
from riskweave.storage import new_shared_path, write_report


def read_bureau_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the bureau CSV lines, write a record count report and return the valid typed rows."""
    delivery = bureau_delivery(
        read_table(spark, folder, BUREAU_LINES).drop("file_name")
    ).stored()
    n_records, n_accepted = delivery.count()
    counts = {
        "n_records": n_records,
        "n_accepted": n_accepted,
        "n_dropped": n_records - n_accepted,
    }
    write_report(
        spark, output or new_shared_path(spark, "delivery"), "bureau_delivery", counts
    )
    return delivery.accepted


def bureau_csv_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the CSV lines that fail validation and return each one's rejection reason."""
    rejected = bureau_delivery(read_table(spark, folder, BUREAU_LINES)).rejected
    output = output or new_shared_path(spark, "quarantine")
    return write_table(rejected, output, "rejected_lines").drop(LINE_TEXT)


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each bureau CSV column's type from its raw values."""
    return infer_column_types(
        parse_raw_fields(read_table(spark, folder, BUREAU_LINES), SCHEMAS[BUREAU].names)
    )


def upsert_bureau_delivery(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered records into a stored bureau table and return the updated table."""
    bureau, lines = read_tables(spark, folder, [BUREAU, BUREAU_LINES]).values()
    store = BureauStore(spark, output or new_shared_path(spark, "bureau"))
    store.initialise(bureau)
    store.apply(lines)
    store.compact()
    return store.read()


def refresh_installment_features(
    spark: SparkSession, folder: str, output: str | None = None, cutoff_day: int = -30
) -> DataFrame:
    """Store features for payments due before `cutoff_day`, then apply the rest incrementally.

    `refreshed` is 1 for applicants whose row was inserted or updated by the incremental batch.
    """
    payments = read_table(spark, folder, INSTALLMENTS)
    is_before_cutoff = F.coalesce(F.col("days_instalment") < cutoff_day, F.lit(False))
    store = IncrementalFeatureStore(
        spark, output or new_shared_path(spark, "payment-features"), INSTALLMENT_BLOCK
    )
    delivery_id = f"due-from-{cutoff_day}"
    store.apply(payments.filter(is_before_cutoff), f"due-before-{cutoff_day}")
    store.apply(payments.filter(~is_before_cutoff), delivery_id)
    refreshed = (F.col(LAST_DELIVERY) == delivery_id).cast("int")
    return store.read().withColumn("refreshed", refreshed).drop(LAST_DELIVERY)
