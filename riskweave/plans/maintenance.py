"""Table maintenance: ingestion, cleaning, bureau upserts and incremental feature refreshes."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.concurrency import map_concurrently
from riskweave.operators.cleaning import clean, cleaning_report
from riskweave.operators.columns import union_with_source
from riskweave.operators.history import LATEST, history_slice
from riskweave.operators.incremental import (
    drop_count_columns,
    merge_summaries,
    summarise,
)
from riskweave.operators.profile import compute_control_totals
from riskweave.operators.rollup import HistoryBlock
from riskweave.plans.recipes import CLEANING_BY_TABLE
from riskweave.sources.csv_lines import Delivery, validate_lines
from riskweave.sources.keyed_table import KeyedTable
from riskweave.sources.schemas import (
    APPLICANT_ID,
    BUREAU,
    CREDIT_ID,
    RAW_TABLES,
    ROW_ID,
    SCHEMAS,
)
from riskweave.sources.tables import read_table, write_table
from riskweave.storage import checkpoint

log = logging.getLogger(__name__)

LINE_ID = "line_id"
LAST_DELIVERY = "last_delivery"


def ingest_raw_tables(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> DataFrame:
    """Write the raw CSV tables as typed Parquet and return control totals for the written data."""

    def ingest(name: str) -> tuple[str, DataFrame]:
        stored_df = write_table(
            read_table(spark, csv_folder, name), output_folder, name
        )
        return name, compute_control_totals(
            stored_df, ROW_ID if ROW_ID in stored_df.columns else None
        )

    return union_with_source(
        dict(map_concurrently(spark, ingest, RAW_TABLES)), "table_name"
    )


def clean_tables(tables: Mapping[str, DataFrame], output_folder: str) -> DataFrame:
    """Write cleaned copies of raw tables and return a per-column report of removed values."""
    spark = next(iter(tables.values())).sparkSession

    def write_cleaned(name: str) -> tuple[str, DataFrame]:
        rules = CLEANING_BY_TABLE[name]
        write_table(clean(tables[name], rules), output_folder, name)
        return name, cleaning_report(tables[name], rules)

    return union_with_source(
        dict(map_concurrently(spark, write_cleaned, tables)), "table_name"
    )


def bureau_delivery(lines: DataFrame) -> Delivery:
    """Validate incoming CSV lines against the bureau table's schema and keys."""
    return validate_lines(lines, SCHEMAS[BUREAU], [CREDIT_ID, APPLICANT_ID])


class BureauStore:
    """The stored bureau table, maintained by upserting new and corrected credits.

    Each record stores its source `line_id`, and the highest one takes precedence for a credit.
    Applying deliveries is therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, CREDIT_ID, precedence=[LINE_ID])

    def initialise(self, bureau: DataFrame) -> None:
        """Load the initial snapshot of credits, unless it has already been loaded."""
        self._table.upsert(
            bureau.selectExpr("*", f"bigint(NULL) AS {LINE_ID}"), "initial"
        )

    def apply(self, lines: DataFrame) -> None:
        """Upsert the latest valid record for each credit in a delivery."""
        latest_df = history_slice(
            bureau_delivery(lines).accepted, CREDIT_ID, [LINE_ID], 1, LATEST
        )
        self._table.upsert(latest_df.select(*SCHEMAS[BUREAU].names, LINE_ID))

    def compact(self) -> None:
        """Compact the table so that feature builds can read it without a shuffle."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return one row per credit. `line_id` is null for rows from the initial load."""
        return self._table.read()


class IncrementalFeatureStore:
    """Stored features for one block, updated incrementally with each delivery.

    A delivery's statistics are merged with the stored ones, so older rows are never read again
    and only the changed keys are written.
    """

    def __init__(self, spark: SparkSession, folder: str, block: HistoryBlock) -> None:
        self._table = KeyedTable(spark, folder, block.key)
        self._block = block

    def apply(self, df: DataFrame, delivery_name: str) -> None:
        """Merge a delivery into the stored aggregates, skipping it if already applied."""
        if self._table.has_applied(delivery_name):
            log.info("Delivery %s has been applied before", delivery_name)
            return
        summary_df = summarise(self._block, df)
        if self._table.exists():
            summary_df = checkpoint(summary_df)
            stored_df = self._table.read(only=summary_df.select(self._block.key))
            summary_df = merge_summaries(self._block, stored_df, summary_df)
        self._table.upsert(
            summary_df.withColumn(LAST_DELIVERY, F.lit(delivery_name)), delivery_name
        )

    def read(self) -> DataFrame:
        """Return one feature row per key. `last_delivery` names the last delivery to update it."""
        return drop_count_columns(self._table.read())
