"""DuckDB SQL for cleaning, sparse column pruning, imputation and encoding."""

from riskweave.queries.common_sql import (
    APPLICATIONS,
    nullify_invalid,
    cells,
    label_encode_sql,
    finite_or_default,
    missing_counts,
    unpivot_numeric_sql,
    numeric_column_names,
    ratio,
    statistics,
    unpivot_text_sql,
    text_column_names,
    union,
)
from riskweave.queries.features_sql import INVALID_VALUE_CONDITIONS
from riskweave.sources.schemas import RAW_TABLES

CLEANING_REPORT = union(f"""
    SELECT '{table}' AS table_name, column_name, raw.n_rows, raw.n_missing AS n_missing_before,
        clean.n_missing - raw.n_missing AS n_blanked, clean.n_missing AS n_missing_after
    FROM ({missing_counts(table)}) raw
    JOIN ({missing_counts(table, nullify_invalid(table, **INVALID_VALUE_CONDITIONS.get(table, {})))}) clean
    USING (column_name)""" for table in RAW_TABLES)

SPARSE_COLUMNS = f"""
    SELECT *, n_missing / n_rows AS missing_share,
        missing_share > 0.9 AND column_name NOT IN ('sk_id_curr', 'target') AS dropped
    FROM ({missing_counts("application_train", APPLICATIONS)})"""

SPARSE_IN_EITHER = f"""
    SELECT column_name, train.n_missing / train.n_rows AS train_share,
        test.n_missing / test.n_rows AS test_share, train_share > 0.9 OR test_share > 0.9 AS dropped
    FROM ({missing_counts("application_train")}) train
    JOIN ({missing_counts("application_test")}) test USING (column_name)"""

_CREDITS_WITH_RATIOS = f"""
    SELECT {", ".join(numeric_column_names("bureau"))},
        {ratio("amt_credit_sum", "amt_credit_sum_limit")} AS credit_ratio,
        {ratio("amt_credit_sum_overdue", "amt_credit_sum_limit")} AS overdue_ratio
    FROM bureau"""

FINITE_BUREAU_RATIOS = f"""
    SELECT sk_id_curr, test, {finite_or_default("COLUMNS('^bureau_')", "0")}
    FROM {APPLICATIONS} LEFT JOIN (
        SELECT sk_id_curr, {statistics("bureau", ["credit_ratio", "overdue_ratio"])}
        FROM ({_CREDITS_WITH_RATIOS}) GROUP BY sk_id_curr) USING (sk_id_curr)"""

NON_FINITE_CELLS = f"""
    SELECT sk_id_bureau, column_name, if(isinf(value), value::VARCHAR, 'missing') AS kind
    FROM ({cells(_CREDITS_WITH_RATIOS, "sk_id_bureau")})
    WHERE value IS NULL OR NOT isfinite(value)"""

TRAIN_MEAN_FILLED = f"""
    SELECT sk_id_curr, test, column_name, if(mean IS NULL, NULL, {finite_or_default("value", "mean")}) AS value
    FROM (
        SELECT *, avg(if(test = 0, {finite_or_default("value")}, NULL)) OVER (PARTITION BY column_name) AS mean
        FROM ({unpivot_numeric_sql("application_test", "sk_id_curr, test", APPLICATIONS)}))"""

COLUMN_MEAN_FILLED = f"""
    SELECT sk_id_curr, column_name,
        coalesce(nullif(value, 'nan'), avg({finite_or_default("value")}) OVER (PARTITION BY column_name))
            AS number_value,
        NULL::VARCHAR AS text_value
    FROM ({unpivot_numeric_sql("application_train")})
    UNION ALL
    SELECT sk_id_curr, column_name, NULL, value
    FROM ({unpivot_text_sql("application_train", "sk_id_curr")})"""

LABEL_CODES = f"""
    SELECT sk_id_prev, {", ".join(text_column_names("previous_application"))}
    FROM {label_encode_sql("previous_application")}"""

SPARSE_ONE_HOT = f"""
    SELECT sk_id_curr, test, column_name, value AS category,
        (dense_rank() OVER (ORDER BY column_name, value) - 1)::INT AS indicator_index
    FROM ({unpivot_text_sql("application_train", "sk_id_curr, test", APPLICATIONS)})
    WHERE value IS NOT NULL"""
