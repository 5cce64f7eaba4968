"""DuckDB SQL for the exact table profiles."""

from riskweave.queries.common_sql import (
    table_column_names,
    missing_counts,
    text_column_names,
    union,
)
from riskweave.sources.schemas import RAW_TABLES

_PROFILED_TABLES = [table for table in RAW_TABLES if table != "application_test"]


def _column_types(table: str) -> str:
    return f"""
        SELECT column_name, CASE column_type
            WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float' ELSE 'integer' END AS kind
        FROM (DESCRIBE {table})"""


def _distinct_counts(table: str) -> str:
    count_exprs = (
        f"count(DISTINCT {c})" if c in text_column_names(table) else "NULL"
        for c in table_column_names(table)
    )
    return f"""
        SELECT unnest({table_column_names(table)}) AS column_name,
            unnest([{", ".join(count_exprs)}]::BIGINT[]) AS n_distinct
        FROM {table} GROUP BY ()"""


COLUMN_PROFILES = union(
    f"""
    SELECT '{table}' AS table_name, column_name, kind, n_rows, n_missing,
        100 * n_missing / nullif(n_rows, 0) AS missing_percent,
        row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS missing_rank, n_distinct
    FROM ({missing_counts(table)})
    JOIN ({_column_types(table)}) USING (column_name)
    JOIN ({_distinct_counts(table)}) USING (column_name)"""
    for table in _PROFILED_TABLES
)

TABLE_SHAPES = union(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
        count(*)::INT AS n_columns, count(*) FILTER (kind = 'integer')::INT AS n_integer,
        count(*) FILTER (kind = 'float')::INT AS n_float,
        count(*) FILTER (kind = 'text')::INT AS n_text
    FROM ({_column_types(table)})""" for table in RAW_TABLES)

TOP_MISSING_COLUMNS = f"""
    SELECT column_name,
        row_number() OVER (ORDER BY train.n_missing DESC, column_name)::INT AS missing_rank,
        train.n_missing, 100 * train.n_missing / train.n_rows AS train_percent,
        100 * test.n_missing / test.n_rows AS test_percent
    FROM ({missing_counts("application_train")}) train
    JOIN ({missing_counts("application_test")}) test USING (column_name)
    QUALIFY missing_rank <= 40"""

DESCRIBED_COLUMNS = union(
    f"""
    SELECT '{table}' AS table_name, column_name, description,
        100 * n_missing / nullif(n_rows, 0) AS missing_percent
    FROM ({missing_counts(table)}) LEFT JOIN column_dictionary USING (column_name)"""
    for table in _PROFILED_TABLES
)

CLASS_BALANCE = """
    SELECT target, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
    FROM application_train GROUP BY target"""

HISTORY_COVERAGE = union(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_ids,
        count(*) FILTER (in_train) AS n_train_covered, count(*) FILTER (in_test) AS n_test_covered,
        coalesce(sum(n) FILTER (NOT in_train AND NOT in_test), 0)::BIGINT AS n_orphan_rows,
        coalesce(max(n), 0) AS max_rows_per_id
    FROM (
        SELECT count(*) AS n, sk_id_curr IN (SELECT sk_id_curr FROM application_train) AS in_train,
            sk_id_curr IN (SELECT sk_id_curr FROM application_test) AS in_test
        FROM {table} GROUP BY sk_id_curr)"""
    for table in _PROFILED_TABLES
    if table not in ("application_train", "bureau_balance")
)
