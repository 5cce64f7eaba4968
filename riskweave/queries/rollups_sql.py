"""DuckDB SQL for the rollups outside the credit recipe."""

from riskweave.queries.common_sql import (
    SUMMARY_STATISTICS,
    nullify_invalid,
    cells,
    label_encode_sql,
    table_column_names,
    format_list,
    nan_to_null,
    ratio,
    slice_statistics,
    statement_row_number,
    statistics,
    union,
)

CUSTOMER_ORDER_FEATURES = f"""
    WITH numbered AS (
        SELECT o_custkey AS c_custkey, {nan_to_null("o_totalprice")} AS price, row_number() OVER (
            PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey) AS place
        FROM orders),
    per_customer AS (
        SELECT c_custkey, count(*) AS order_count, {statistics("order", ["price"])},
            {slice_statistics("order", ["price"], [6])}
        FROM numbered GROUP BY c_custkey)
    SELECT * FROM (SELECT c_custkey FROM customer) LEFT JOIN per_customer USING (c_custkey)"""

LINES_PER_CUSTOMER = f"""
    WITH per_order AS (
        SELECT l_orderkey, {statistics("line", ["quantity"], (*SUMMARY_STATISTICS, "nunique"))}
        FROM (SELECT l_orderkey, {nan_to_null("l_quantity")} AS quantity FROM lineitem)
        GROUP BY l_orderkey)
    SELECT o_custkey, count(*) AS n_orders, nullif(avg(COLUMNS('^line_quantity_')), 'nan')
    FROM orders LEFT JOIN per_order ON o_orderkey = l_orderkey
    WHERE o_custkey IS NOT NULL GROUP BY o_custkey"""

_CARD_COLUMNS = table_column_names("credit_card_balance", "sk_id_curr", "row_id")
CARD_TOTALS = cells(
    f"""
    SELECT sk_id_curr, {statistics("cc", [*_CARD_COLUMNS, "balance_perc"], (*SUMMARY_STATISTICS, "sum"))}
    FROM (
        SELECT sk_id_curr, {format_list(nan_to_null("{0}") + " AS {0}", _CARD_COLUMNS)},
            {ratio("amt_balance", "amt_credit_limit_actual")} AS balance_perc
        FROM {label_encode_sql("credit_card_balance")})
    GROUP BY sk_id_curr""",
    "sk_id_curr",
)

_PAYMENT_COLUMNS = table_column_names(
    "installments_payments", "sk_id_curr", "sk_id_prev"
)
_SELECTED_STATISTICS = ("mean", "min", "max")
SELECTED_PAYMENT_STATISTICS = f"""
    SELECT sk_id_curr,
        {statistics("install", [*_PAYMENT_COLUMNS, "payment_diff", "payment_perc", "dpd"], _SELECTED_STATISTICS)}
    FROM (
        SELECT sk_id_curr, {format_list(nan_to_null("{0}") + " AS {0}", _PAYMENT_COLUMNS)},
            {nan_to_null("amt_payment - amt_instalment")} AS payment_diff,
            {ratio("amt_payment", "amt_instalment")} AS payment_perc,
            days_instalment::DOUBLE - days_entry_payment AS dpd
        FROM installments_payments)
    GROUP BY sk_id_curr"""

FIRST_AND_LAST_STATEMENTS = union(
    f"""
    SELECT '{end}' AS history_end, sk_id_curr, {statement_row_number(direction)}, row_id, sk_id_prev,
        months_balance, amt_balance
    FROM credit_card_balance QUALIFY place <= 12"""
    for end, direction in (("earliest", "ASC"), ("latest", "DESC"))
)

EARLIEST_ARREARS, LATEST_ARREARS = (f"""
    SELECT sk_id_curr, {slice_statistics("cash", ["sk_dpd", "sk_dpd_def"])}
    FROM (SELECT *, {statement_row_number(direction)} FROM {nullify_invalid("pos_cash_balance")})
    GROUP BY sk_id_curr""" for direction in ("ASC", "DESC"))


def _change_statistics_sql(column: str) -> str:
    return f"""
        SELECT sk_id_curr, max(x) - min(x) AS cc_{column}_min_max_diff,
            arg_max(x, place) - arg_min(x, place) AS cc_{column}_last_minus_first,
            max(rise) AS cc_{column}_largest_rise
        FROM (
            SELECT *, x - lag(x) OVER (PARTITION BY sk_id_curr ORDER BY place) AS rise
            FROM (
                SELECT sk_id_curr, {column}::DOUBLE AS x, {statement_row_number()}
                FROM credit_card_balance WHERE isfinite({column})))
        GROUP BY sk_id_curr"""


CARD_CHANGE_STATISTICS = f"""
    SELECT * FROM (SELECT DISTINCT sk_id_curr FROM credit_card_balance)
    LEFT JOIN ({_change_statistics_sql("amt_balance")}) USING (sk_id_curr)
    LEFT JOIN ({_change_statistics_sql("sk_dpd")}) USING (sk_id_curr)"""
