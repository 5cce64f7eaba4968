"""Shared DuckDB SQL fragments used to build the queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql.types import StringType

from riskweave.sources.schemas import IDENTIFIERS, SCHEMAS

APPLICATIONS = """(
    SELECT *, 0 AS test FROM application_train
    UNION ALL BY NAME SELECT *, 1 AS test FROM application_test)"""

SUMMARY_STATISTICS = ("min", "max", "mean", "var")

# DuckDB's variance raises on infinite input, so groups containing an infinity are set to null.
_STATISTICS = {
    "min": "min({0})::DOUBLE",
    "max": "max({0})::DOUBLE",
    "mean": "nullif(avg({0}), 'nan')",
    "sum": "nullif(coalesce(sum({0})::DOUBLE, 0), 'nan')",
    "var": "if(bool_or(isinf({0})), NULL, var_samp(if(isfinite({0}), {0}, NULL)))",
    "std": "if(bool_or(isinf({0})), NULL, stddev_pop(if(isfinite({0}), {0}, NULL)))",
    "mmd": "nullif(max({0})::DOUBLE - min({0}), 'nan')",
    "nunique": "count(DISTINCT {0})",
}


def text_column_names(table: str) -> list[str]:
    """Return the names of a table's string columns."""
    return [field.name for field in SCHEMAS[table] if field.dataType == StringType()]


def numeric_column_names(table: str, *exclude: str) -> list[str]:
    """Return the names of a table's numeric columns, except those in `exclude`."""
    return table_column_names(table, *text_column_names(table), *exclude)


def table_column_names(table: str, *exclude: str) -> list[str]:
    """Return a table's column names, except those in `exclude`."""
    return [name for name in SCHEMAS[table].names if name not in exclude]


def format_list(template: str, items: Iterable[object]) -> str:
    """Format the template with each item and join the results with commas."""
    return ", ".join(template.format(item) for item in items)


def union(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def nan_to_null(expr: str) -> str:
    """Cast an expression to double, replacing NaN with null."""
    return f"nullif(({expr})::DOUBLE, 'nan')"


def finite_or_default(expr: str, default: str = "NULL") -> str:
    """Cast an expression to double, replacing null, NaN and infinities with `default`."""
    return f"if(isfinite({expr}), {expr}::DOUBLE, {default})"


def ratio(numerator: str, denominator: str) -> str:
    """Build a division in which x/0 is infinity with the sign of x and NaN becomes null."""
    return nan_to_null(
        f"if({denominator} = 0, ({numerator}) * 'inf'::DOUBLE, ({numerator})::DOUBLE / ({denominator}))"
    )


def statistic(name: str, expr: str) -> str:
    """Build the aggregate expression for the named statistic."""
    return _STATISTICS[name].format(expr)


def statistics(
    prefix: str, columns: Iterable[str], stats: Sequence[str] = SUMMARY_STATISTICS
) -> str:
    """Build a select list with one aggregate per column and statistic."""
    return ", ".join(
        f"{statistic(s, c)} AS {prefix}_{c}_{s}" for c in columns for s in stats
    )


def slice_statistics(
    prefix: str, columns: Iterable[str], lengths: Sequence[int] = (6, 12, 18, 24)
) -> str:
    """Build a select list of aggregates over rows with `place <= k`, for each k in `lengths`."""
    return ", ".join(
        f"{statistic(stat, f'if(place <= {k}, {column}, NULL)')} "
        f"AS {prefix}_{column}_{stat}_over_{k}"
        for column in columns
        for stat in ("mean", "std", "mmd")
        for k in lengths
    )


def statement_row_number(direction: str = "ASC") -> str:
    """Build a window expression that numbers each applicant's monthly statements as `place`."""
    order_by = f"months_balance {direction} NULLS LAST, row_id {direction}"
    return (
        f"row_number() OVER (PARTITION BY sk_id_curr ORDER BY {order_by})::INT AS place"
    )


def nullify_invalid(table: str, source: str | None = None, **conditions: str) -> str:
    """Build a subquery that replaces invalid values with null.

    Invalid values are NaN and the sentinel 365243 in numeric non-ID columns, plus any value
    matching its column's entry in `conditions`.
    """
    exprs = {
        c: f"nullif({nan_to_null(c)}, 365243)"
        for c in numeric_column_names(table, *IDENTIFIERS)
    }
    for column, condition in conditions.items():
        exprs[column] = f"if({column} {condition}, NULL, {exprs.get(column, column)})"
    replacements = ", ".join(f"{expr} AS {column}" for column, expr in exprs.items())
    return f"(SELECT * REPLACE ({replacements}) FROM {source or table})"


def label_encode_sql(table: str, source: str | None = None) -> str:
    """Build a subquery that label-encodes string columns by zero-based dense rank, nulls last."""
    ranks = format_list(
        "(dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1)::INT AS {0}",
        text_column_names(table),
    )
    return f"(SELECT * REPLACE ({ranks}) FROM {source or table})"


def cells(query: str, keys: str) -> str:
    """Unpivot a wide numeric query result to `keys, column_name, value`."""
    value_columns = f"COLUMNS(* EXCLUDE ({keys}))"
    return f"""
        SELECT * FROM (SELECT {keys}, {value_columns}::DOUBLE FROM ({query}))
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({value_columns}))"""


def unpivot_numeric_sql(
    table: str, keys: str = "sk_id_curr", source: str | None = None
) -> str:
    """Unpivot a table's numeric columns to `keys, column_name, value`."""
    columns = numeric_column_names(table, *keys.split(", "))
    return cells(f"SELECT {keys}, {', '.join(columns)} FROM {source or table}", keys)


def unpivot_text_sql(table: str, keys: str, source: str | None = None) -> str:
    """Unpivot a table's string columns to `keys, column_name, value`."""
    columns = ", ".join(text_column_names(table))
    return f"""
        SELECT * FROM (SELECT {keys}, {columns} FROM {source or table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({columns}))"""


def missing_counts(table: str, source: str | None = None) -> str:
    """Build a query returning `column_name`, `n_rows` and `n_missing` for each column."""
    exprs = [
        c if c in text_column_names(table) else nan_to_null(c)
        for c in table_column_names(table)
    ]
    return f"""
        SELECT unnest({table_column_names(table)}) AS column_name, count(*) AS n_rows,
            unnest([{format_list("count(*) - count({})", exprs)}]) AS n_missing
        FROM {source or table}"""


def pearson(x: str, y: str, min_span: float = 0) -> str:
    """Build the `n_pairs` and Pearson `r` aggregates over rows where both values are finite."""
    both_finite = f"isfinite({x}) AND isfinite({y})"
    x = f"if({both_finite}, {x}, NULL)"
    y = f"if({both_finite}, {y}, NULL)"
    has_variance = f"max({x}) > min({x}) AND max({x}) - min({x}) >= {min_span} AND max({y}) > min({y})"
    return f"count({x}) AS n_pairs, if({has_variance}, corr({x}, {y}), NULL) AS r"
