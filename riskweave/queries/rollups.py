"""Rollups outside the credit recipe: additional statistics, history slices and order data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.statistics import SUMMARY_STATISTICS
from riskweave.operators import aggregate, history, series
from riskweave.operators.cleaning import clean
from riskweave.operators.columns import (
    numeric_columns,
    unpivot_numeric,
    union_with_source,
    with_expressions,
)
from riskweave.operators.encoding import label_encode
from riskweave.operators.joins import join_features
from riskweave.operators.ordering import ROW_NUMBER
from riskweave.operators.rollup import HistoryBlock, aggregate_block
from riskweave.operators.rows import drop_null_keys
from riskweave.plans import recipes
from riskweave.sources.schemas import (
    APPLICANT_ID,
    CARD_BALANCES,
    CASH_BALANCES,
    IDENTIFIERS,
    INSTALLMENTS,
    LOAN_ID,
    ROW_ID,
)
from riskweave.sources.tables import read_table, read_tables

ORDER_BLOCK = HistoryBlock(
    table="orders",
    key="c_custkey",
    prefix="order",
    exclude=["o_orderkey"],
    count_rows=True,
    slices=history.SliceSpec(["o_orderdate", "o_orderkey"], ["price"], lengths=[6]),
)


def customer_order_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each customer's order prices over all orders and over the first six."""
    customers, orders = read_tables(spark, folder, ["customer", "orders"]).values()
    orders = orders.selectExpr(
        "o_custkey AS c_custkey", "o_orderkey", "o_orderdate", "o_totalprice AS price"
    )
    order_stats = aggregate_block(ORDER_BLOCK, {"orders": orders})
    features = join_features(customers.select("c_custkey"), [order_stats], "c_custkey")
    return features.select(
        "c_custkey", "order_count", features.colRegex("`order_price_.*`")
    )


def two_hop_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate line item quantities per order, then average the results per customer."""
    orders, line_items = read_tables(spark, folder, ["orders", "lineitem"]).values()
    line_items = line_items.selectExpr(
        "l_orderkey AS o_orderkey", "l_quantity AS quantity"
    )
    order_stats = aggregate.aggregate_all_columns(
        line_items, "o_orderkey", "line", (*SUMMARY_STATISTICS, "nunique")
    )
    valid_orders = drop_null_keys(orders, ["o_custkey"])
    return aggregate.two_hop_rollup(
        valid_orders, order_stats, "o_custkey", "o_orderkey", {"n_orders": "count(*)"}
    )


def card_totals_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics and sums of the raw credit card columns per applicant."""
    statements = label_encode(read_table(spark, folder, CARD_BALANCES))
    statements = with_expressions(statements, {"balance_perc": recipes.LIMIT_USAGE})
    return aggregate.aggregate_with_sum(
        statements, APPLICANT_ID, "cc", exclude=[ROW_ID]
    )


def aggregate_with_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot `card_totals_table` to long format."""
    return unpivot_numeric(card_totals_table(spark, folder), [APPLICANT_ID])


def aggregate_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, min and max of raw and derived payment columns per applicant."""
    derived_columns = {
        "payment_diff": recipes.PAYMENT_SHORTFALL,
        "payment_perc": recipes.PAYMENT_SHARE,
        "dpd": recipes.DAYS_BEFORE_DUE,
    }
    payments = with_expressions(
        read_table(spark, folder, INSTALLMENTS), derived_columns
    )
    spec = dict.fromkeys(
        numeric_columns(payments, exclude=IDENTIFIERS), ("mean", "min", "max")
    )
    return aggregate.aggregate_by_spec(payments, APPLICANT_ID, spec, "install")


def history_slice(spark: SparkSession, folder: str, length: int = 12) -> DataFrame:
    """Return each applicant's earliest and latest `length` credit card statements."""
    statements = read_table(spark, folder, CARD_BALANCES)
    slices = {
        end: history.history_slice(
            statements, APPLICANT_ID, recipes.STATEMENT_ORDER, length, end
        )
        for end in (history.EARLIEST, history.LATEST)
    }
    return union_with_source(slices, "history_end").select(
        "history_end",
        APPLICANT_ID,
        ROW_NUMBER,
        ROW_ID,
        LOAN_ID,
        "months_balance",
        "amt_balance",
    )


def build_recent_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate days past due over each applicant's latest 6 to 24 loan statements."""
    block = recipes.CASH_BLOCK
    statements = clean(
        read_table(spark, folder, CASH_BALANCES), block.preparation.cleaning
    )
    slice_spec = replace(block.slices, end=history.LATEST)
    return history.slice_statistics(statements, block.key, slice_spec, block.prefix)


def build_custom_history_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute range, net change and max increase of card balances and days past due in Python."""
    agg_functions = [series.min_max_diff, series.last_minus_first, series.largest_rise]
    return series.custom_aggregate(
        read_table(spark, folder, CARD_BALANCES),
        APPLICANT_ID,
        recipes.STATEMENT_ORDER,
        {"amt_balance": agg_functions, "sk_dpd": agg_functions},
        prefix="cc",
    )
