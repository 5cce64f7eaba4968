"""Feature blocks, the feature matrix and feature sets in DuckDB SQL."""

from __future__ import annotations

from riskweave.queries.common_sql import (
    APPLICATIONS,
    SUMMARY_STATISTICS,
    nullify_invalid,
    cells,
    label_encode_sql,
    table_column_names,
    nan_to_null,
    ratio,
    slice_statistics,
    statement_row_number,
    statistic,
    statistics,
    unpivot_text_sql,
    text_column_names,
    union,
)

_APPLICATION_INVALID_CONDITIONS = {
    "code_gender": "= 'XNA'",
    "name_family_status": "= 'Unknown'",
    "organization_type": "= 'XNA'",
    "days_employed": "= 365243",
    "days_last_phone_change": "= 0",
}
# Table-specific cleaning rules: values matching these conditions are set to null.
INVALID_VALUE_CONDITIONS = {
    "application_train": _APPLICATION_INVALID_CONDITIONS,
    "application_test": _APPLICATION_INVALID_CONDITIONS,
    "credit_card_balance": {
        "amt_drawings_current": "< 0",
        "amt_drawings_atm_current": "< 0",
    },
    "bureau": {
        "days_credit_enddate": "< -40000",
        "days_enddate_fact": "< -40000",
        "days_credit_update": "< -40000",
    },
}
_CLEAN_APPLICANTS = nullify_invalid(
    "application_train", APPLICATIONS, **_APPLICATION_INVALID_CONDITIONS
)
_CLEAN_CARDS = nullify_invalid(
    "credit_card_balance", **INVALID_VALUE_CONDITIONS["credit_card_balance"]
)
_CLEAN_CREDITS = nullify_invalid("bureau", **INVALID_VALUE_CONDITIONS["bureau"])

_RATINGS = "[ext_source_1, ext_source_2, ext_source_3]"
_BASIC_COLUMNS = f"""
    {ratio("days_employed", "days_birth")} AS days_employed_percent,
    {ratio("amt_annuity", "amt_credit")} AS credit_term,
    {ratio("amt_credit", "amt_income_total")} AS credit_income_percent,
    {ratio("amt_annuity", "amt_income_total")} AS annuity_income_percent,
    {nan_to_null(f"list_avg({_RATINGS})")} AS ext_source_mean,
    if(isfinite(ext_source_mean), list_stddev_samp({_RATINGS}), NULL) AS ext_source_std,
    {ratio("amt_credit", "amt_goods_price")} AS credit_goods_ratio"""

APPLICANT_TABLE = f"""
    SELECT *, {_BASIC_COLUMNS},
        {ratio("own_car_age", "days_birth")} AS car_to_birth_ratio,
        {ratio("own_car_age", "days_employed")} AS car_to_employ_ratio,
        {ratio("cnt_children", "cnt_fam_members")} AS children_ratio,
        {ratio("amt_credit", "amt_annuity")} AS credit_to_annuity_ratio,
        credit_goods_ratio AS credit_to_goods_ratio,
        {ratio("amt_income_total", "1 + cnt_children")} AS income_per_child,
        {ratio("amt_income_total", "cnt_fam_members")} AS income_per_person,
        {ratio("days_last_phone_change", "days_birth")} AS phone_to_birth_ratio,
        {ratio("days_last_phone_change", "days_employed")} AS phone_to_employ_ratio,
        {nan_to_null("2 * ext_source_1 + 3 * ext_source_2 + 4 * ext_source_3")}
            AS external_sources_weighted,
        cnt_fam_members - cnt_children AS cnt_non_child,
        {ratio("cnt_children", "cnt_non_child")} AS child_to_non_child_ratio,
        {ratio("amt_income_total", "cnt_non_child")} AS income_per_non_child,
        {ratio("amt_credit", "cnt_fam_members")} AS credit_per_person,
        {ratio("amt_credit", "1 + cnt_children")} AS credit_per_child,
        {ratio("amt_credit", "cnt_non_child")} AS credit_per_non_child,
        if(days_employed < -2000, 1, 0) AS short_employment,
        if(days_birth < -14000, 1, 0) AS young_age
    FROM {label_encode_sql("application_train", _CLEAN_APPLICANTS)}"""

_BASELINE_APPLICANT_TABLE = f"""
    SELECT *, {_BASIC_COLUMNS}
    FROM {label_encode_sql("application_train", nullify_invalid("application_train", APPLICATIONS))}"""

INSTALLMENT_FEATURES = f"""
    SELECT sk_id_curr, {statistics("install", table_column_names("installments_payments", "sk_id_curr"))},
        {statistics("install", ["payment_diff", "payment_percent"])},
        {statistics("install", ["days_before_due", "late_payment"])},
        count(*) AS install_count
    FROM (
        SELECT *, {nan_to_null("amt_payment - amt_instalment")} AS payment_diff,
            {ratio("amt_payment", "amt_instalment")} AS payment_percent,
            days_instalment - days_entry_payment AS days_before_due,
            if(days_before_due < 0, 1, 0) AS late_payment
        FROM {nullify_invalid("installments_payments")})
    GROUP BY sk_id_curr"""

CASH_FEATURES = f"""
    SELECT sk_id_curr, {statistics("cash", table_column_names("pos_cash_balance", "sk_id_curr", "row_id"))},
        {slice_statistics("cash", ["sk_dpd", "sk_dpd_def"])}
    FROM (
        SELECT *, {statement_row_number()} FROM {label_encode_sql("pos_cash_balance", nullify_invalid("pos_cash_balance"))})
    GROUP BY sk_id_curr"""

_REPORT_COLUMNS = ["months_balance", "balance_status"]
_REPORT_STATISTICS = (*SUMMARY_STATISTICS, "nunique")
BUREAU_BALANCE_ROLLUP = f"""
    SELECT sk_id_bureau, {statistics("bureau_balance", _REPORT_COLUMNS, _REPORT_STATISTICS)}
    FROM {label_encode_sql("bureau_balance", nullify_invalid("bureau_balance"))}
    GROUP BY sk_id_bureau"""

_PREVIOUS_TABLE = f"""
    SELECT sk_id_curr, {statistics("prev", table_column_names("previous_application", "sk_id_curr"))},
        {statistics("prev", ["downpayment_credit_ratio", "credit_application_ratio"])},
        count(*) AS prev_count
    FROM (
        SELECT *, {ratio("amt_down_payment", "amt_credit")} AS downpayment_credit_ratio,
            {ratio("amt_annuity", "amt_application")} AS credit_application_ratio
        FROM {label_encode_sql("previous_application", nullify_invalid("previous_application"))})
    GROUP BY sk_id_curr"""


def _card_table(source: str) -> str:
    raw = table_column_names("credit_card_balance", "sk_id_curr", "row_id")
    derived = [
        "balance_percent",
        "payment_min_payment_diff",
        "overpayment_limit_percent",
    ]
    drawing_ratios = ["amt_atm_ratio", "amt_pos_ratio", "amt_other_ratio"]
    return f"""
        SELECT sk_id_curr, {statistics("credit_card", [*raw, *derived, *drawing_ratios])},
            count(*) AS credit_card_count,
            {slice_statistics("credit_card", ["amt_balance", "balance_percent", "sk_dpd"])}
        FROM (
            SELECT *, {statement_row_number()},
                {ratio("amt_balance", "amt_credit_limit_actual")} AS balance_percent,
                {nan_to_null("amt_payment_total_current - amt_inst_min_regularity")}
                    AS payment_min_payment_diff,
                {ratio("payment_min_payment_diff", "amt_credit_limit_actual")}
                    AS overpayment_limit_percent,
                {ratio("amt_drawings_atm_current", "amt_drawings_current")} AS amt_atm_ratio,
                {ratio("amt_drawings_pos_current", "amt_drawings_current")} AS amt_pos_ratio,
                {ratio("amt_drawings_other_current", "amt_drawings_current")} AS amt_other_ratio
            FROM {label_encode_sql("credit_card_balance", source)})
        GROUP BY sk_id_curr"""


def _bureau_table(source: str) -> str:
    balance_columns = [
        f"bureau_balance_{c}_{s}" for c in _REPORT_COLUMNS for s in _REPORT_STATISTICS
    ]
    return f"""
        SELECT sk_id_curr, {statistics("bureau", table_column_names("bureau", "sk_id_curr"))},
            {statistics("bureau", ["credit_ratio", "overdue_ratio"])},
            {", ".join(f"{statistic('mean', column)} AS {column}" for column in balance_columns)}
        FROM (
            SELECT *, {ratio("amt_credit_sum", "amt_credit_sum_limit")} AS credit_ratio,
                {ratio("amt_credit_sum_overdue", "amt_credit_sum_limit")} AS overdue_ratio
            FROM {label_encode_sql("bureau", source)})
        LEFT JOIN ({BUREAU_BALANCE_ROLLUP}) USING (sk_id_bureau)
        GROUP BY sk_id_curr"""


def _unpivot_feature_matrix(
    applicants_sql: str, card_source: str, bureau_source: str
) -> str:
    matrix_sql = f"""
        SELECT * FROM ({applicants_sql})
        LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)
        LEFT JOIN ({_card_table(card_source)}) USING (sk_id_curr)
        LEFT JOIN ({_bureau_table(bureau_source)}) USING (sk_id_curr)
        LEFT JOIN ({CASH_FEATURES}) USING (sk_id_curr)
        LEFT JOIN ({_PREVIOUS_TABLE}) USING (sk_id_curr)"""
    return cells(matrix_sql, "sk_id_curr, test")


def _file_profile(unpivoted_sql: str, pruned: bool) -> str:
    prune_clause = """
        QUALIFY if(column_name = 'target', split = 'train',
            sum(n_null) OVER per_column / sum(n_rows) OVER per_column <= 0.9)"""
    return f"""
        WITH features AS MATERIALIZED ({unpivoted_sql}),
        written AS (
            SELECT test, column_name, value FROM features
            UNION ALL
            SELECT test, unnest(['sk_id_curr', 'test']), unnest([sk_id_curr, test])
            FROM features WHERE column_name = 'target'),
        profile AS (
            SELECT if(test = 0, 'train', 'test') AS split, column_name, count(*) AS n_rows,
                count(*) - count(value) AS n_null, count(*) FILTER (isinf(value)) AS n_infinite,
                coalesce(sum(abs(value)) FILTER (isfinite(value)), 0) AS abs_sum
            FROM written GROUP BY ALL)
        SELECT * FROM profile WINDOW per_column AS (PARTITION BY column_name)
        {prune_clause if pruned else ""}"""


def _exclude_columns(unpivoted_sql: str, pattern: str) -> str:
    return f"SELECT * FROM ({unpivoted_sql}) WHERE NOT regexp_matches(column_name, '{pattern}')"


APPLICATION_FEATURES = cells(APPLICANT_TABLE, "sk_id_curr, test")
CARD_FEATURES = cells(_card_table(_CLEAN_CARDS), "sk_id_curr")
BUREAU_FEATURES = cells(_bureau_table(_CLEAN_CREDITS), "sk_id_curr")
PREVIOUS_FEATURES = cells(_PREVIOUS_TABLE, "sk_id_curr")
FEATURE_MATRIX = _unpivot_feature_matrix(APPLICANT_TABLE, _CLEAN_CARDS, _CLEAN_CREDITS)

FULL_SET_PROFILE = _file_profile(FEATURE_MATRIX, pruned=True)
CLEANED_SET_PROFILE = _file_profile(
    _exclude_columns(FEATURE_MATRIX, "_over_"), pruned=True
)

_HISTORY_PREFIXES = {
    "credit_card_balance": "credit_card",
    "bureau": "bureau",
    "bureau_balance": "bureau_balance",
    "pos_cash_balance": "cash",
    "previous_application": "prev",
}
_TEXT_DERIVED_PATTERN = "|".join(
    [f"^{column}$" for column in text_column_names("application_train")]
    + [
        f"^{prefix}_{c}_"
        for table, prefix in _HISTORY_PREFIXES.items()
        for c in text_column_names(table)
    ]
)
_INDICATOR_PROFILE = f"""
    WITH texts AS ({unpivot_text_sql("application_train", "test", _CLEAN_APPLICANTS)}),
    categories AS (
        SELECT column_name, unnest(list_distinct(list(value))) AS category
        FROM texts GROUP BY column_name HAVING avg((value IS NULL)::INT) <= 0.9)
    SELECT if(test = 0, 'train', 'test'), column_name || '_' || category, count(*), 0, 0,
        count(*) FILTER (value = category)
    FROM texts JOIN categories USING (column_name) GROUP BY ALL"""
ONE_HOT_SET_PROFILE = union(
    [
        _file_profile(
            _exclude_columns(FEATURE_MATRIX, f"_over_|{_TEXT_DERIVED_PATTERN}"),
            pruned=True,
        ),
        _INDICATOR_PROFILE,
    ]
)

_BASELINE_CELLS = _unpivot_feature_matrix(
    _BASELINE_APPLICANT_TABLE,
    nullify_invalid("credit_card_balance"),
    nullify_invalid("bureau"),
)
_BASELINE_PROFILE = _file_profile(
    _exclude_columns(_BASELINE_CELLS, "_over_"), pruned=False
)
BASELINE_SETS_PROFILE = f"""
    SELECT unnest(if(
        regexp_matches(column_name, '^prev_(count|downpayment_credit|credit_application)'),
        ['1.1'], ['1.0', '1.1'])) AS feature_version, *
    FROM ({_BASELINE_PROFILE})"""

SPARSE_FEATURES_BY_SPLIT = f"""
    SELECT column_name, max(n_null / n_rows) FILTER (split = 'train') AS train_share,
        max(n_null / n_rows) FILTER (split = 'test') AS test_share,
        max(n_null / n_rows) > 0.9 AS dropped
    FROM ({_BASELINE_PROFILE}) WHERE column_name NOT IN ('sk_id_curr', 'target', 'test')
    GROUP BY column_name"""
