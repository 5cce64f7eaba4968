"""DuckDB SQL for the individual feature pipeline steps."""

from riskweave.queries.common_sql import (
    APPLICATIONS,
    format_list,
    missing_counts,
    nan_to_null,
    numeric_column_names,
    ratio,
    slice_statistics,
    statement_row_number,
    statistics,
    unpivot_text_sql,
    text_column_names,
    union,
)
from riskweave.queries.features_sql import APPLICANT_TABLE, INVALID_VALUE_CONDITIONS
from riskweave.sources.schemas import IDENTIFIERS, SCHEMAS


def _nullify_columns_sql(table: str, conditions: dict[str, str]) -> str:
    predicates = {column: f"isnan({column})" for column in numeric_column_names(table)}
    for column, condition in conditions.items():
        predicates[column] = (
            f"{column} {condition} OR {predicates.get(column, 'false')}"
        )
    replacements = ", ".join(
        f"if({predicate}, NULL, {c}) AS {c}" for c, predicate in predicates.items()
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def _row_counts_sql(table: str, prefix: str) -> str:
    return f"SELECT sk_id_curr, count(*) AS {prefix}_count FROM {table} GROUP BY sk_id_curr"


ALL_APPLICATIONS = f"SELECT * FROM {APPLICATIONS}"

DEFAULTED_APPLICATIONS = "SELECT * FROM application_train WHERE target = 1"

APPLICANT_CATEGORIES = f"""
    SELECT sk_id_curr, {", ".join(text_column_names("application_train"))} FROM application_train"""

APPLICATIONS_WITHOUT_PLACEHOLDERS = _nullify_columns_sql(
    "application_train", INVALID_VALUE_CONDITIONS["application_train"]
)

CREDITS_WITHOUT_INVALID_DAYS = _nullify_columns_sql(
    "bureau", INVALID_VALUE_CONDITIONS["bureau"]
)

REQUESTS_WITHOUT_PLACEHOLDER = _nullify_columns_sql(
    "previous_application",
    dict.fromkeys(
        numeric_column_names("previous_application", *IDENTIFIERS), "= 365243"
    ),
)

DERIVED_APPLICANT_COLUMNS = f"""
    SELECT * EXCLUDE ({", ".join(SCHEMAS["application_train"].names[1:])})
    FROM ({APPLICANT_TABLE})"""

CREDIT_RATIOS = f"""
    SELECT sk_id_bureau, {ratio("amt_credit_sum", "amt_credit_sum_limit")} AS credit_ratio,
        {ratio("amt_credit_sum_overdue", "amt_credit_sum_limit")} AS overdue_ratio
    FROM bureau"""

CREDIT_RATIOS_WITHOUT_NULLS = f"""
    SELECT sk_id_bureau, {format_list("coalesce({0}, 0) AS {0}", ["credit_ratio", "overdue_ratio"])}
    FROM ({CREDIT_RATIOS})"""

CREDIT_RATIOS_WITHOUT_INFINITIES = f"""
    SELECT sk_id_bureau,
        {format_list("if(isinf({0}), 0, {0}) AS {0}", ["credit_ratio", "overdue_ratio"])}
    FROM ({CREDIT_RATIOS})"""

_BUREAU_NUMERIC_COLUMNS = numeric_column_names("bureau", *IDENTIFIERS)
RAW_BUREAU_STATISTICS = f"""
    SELECT sk_id_curr, {statistics("bureau", _BUREAU_NUMERIC_COLUMNS)}
    FROM (SELECT sk_id_curr, {format_list(nan_to_null("{0}") + " AS {0}", _BUREAU_NUMERIC_COLUMNS)} FROM bureau)
    GROUP BY sk_id_curr"""

PAYMENT_COUNTS = _row_counts_sql("installments_payments", "install")

LONGEST_PAYMENT_HISTORIES = f"""
    SELECT *, row_number() OVER (ORDER BY install_count DESC, sk_id_curr)::INT AS rank
    FROM ({PAYMENT_COUNTS}) QUALIFY rank <= 20"""

DISTINCT_STATEMENT_VALUES = f"""
    SELECT sk_id_curr,
        {statistics("cash", ["sk_id_prev", "months_balance", "contract_status"], ["nunique"])}
    FROM pos_cash_balance GROUP BY sk_id_curr"""

HISTORY_LENGTHS = f"""
    SELECT * FROM (SELECT sk_id_curr, test FROM {APPLICATIONS})
    LEFT JOIN ({PAYMENT_COUNTS}) USING (sk_id_curr)
    LEFT JOIN ({_row_counts_sql("credit_card_balance", "credit_card")}) USING (sk_id_curr)
    LEFT JOIN ({_row_counts_sql("bureau", "bureau")}) USING (sk_id_curr)
    LEFT JOIN ({_row_counts_sql("pos_cash_balance", "cash")}) USING (sk_id_curr)
    LEFT JOIN ({_row_counts_sql("previous_application", "prev")}) USING (sk_id_curr)"""

_EARLY_BALANCES = f"""
    SELECT sk_id_curr, {slice_statistics("cc", ["amt_balance"])}
    FROM (
        SELECT sk_id_curr, {nan_to_null("amt_balance")} AS amt_balance, {statement_row_number()}
        FROM credit_card_balance)
    GROUP BY sk_id_curr"""
EARLY_BALANCE_MEANS = f"SELECT sk_id_curr, COLUMNS('_mean_') FROM ({_EARLY_BALANCES})"
EARLY_BALANCE_DEVIATIONS = (
    f"SELECT sk_id_curr, COLUMNS('_std_') FROM ({_EARLY_BALANCES})"
)
EARLY_BALANCE_RANGES = f"SELECT sk_id_curr, COLUMNS('_mmd_') FROM ({_EARLY_BALANCES})"

MISSING_BY_SPLIT = union(
    f"""
    SELECT {test} AS test, *, 100 * n_missing / n_rows AS missing_percent
    FROM ({missing_counts("application_train", f"{APPLICATIONS} WHERE test = {test}")})"""
    for test in (0, 1)
)

CATEGORY_COUNTS = f"""
    SELECT column_name, count(DISTINCT value) AS n_distinct
    FROM ({unpivot_text_sql("application_train", "test", APPLICATIONS)}) GROUP BY column_name"""
