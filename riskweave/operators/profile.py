"""Column profiles, each computed in one pass with map-side aggregation at any table width."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskweave.functions.scalar import INFINITY, finite_or, is_finite, is_infinite
from riskweave.functions.sql import (
    alias_expressions,
    array_of,
    literal,
    literal_array,
    quote_identifier,
    struct_of,
)
from riskweave.operators.aggregate import aggregate
from riskweave.operators.columns import (
    FLOAT,
    INTEGER,
    TEXT,
    columns_of_kind,
    type_kind,
    map_positions_to_names,
    unpivot_by_position,
    numeric_columns,
    text_columns,
    unpivot_numeric,
    union_all,
    nan_to_null,
)
from riskweave.storage import checkpoint

# A theta sketch keeps the 2**14 smallest hashes: exact up to that many values, ~0.8% error beyond.
_SKETCH_LOG_SIZE = 14
_MERGE_BRANCHES = 1024

_MISSING_PERCENT = "try_divide(100D * n_missing, n_rows) AS missing_percent"


def per_column(
    df: DataFrame, by: Sequence[str] = (), **metrics: Callable[[StructField], str]
) -> DataFrame:
    """Return one row per group and column, with `column_name` and each metric.

    A metric is a function that maps a column to an aggregate expression. Without grouping, an
    empty table still yields one row per column.
    """
    columns = [column for column in df.schema if column.name not in by]
    metric_arrays = {
        name: array_of(map(metric, columns)) for name, metric in metrics.items()
    }
    names = literal_array(column.name for column in columns)
    zipped = f"arrays_zip({', '.join([names, *metrics])})"
    return aggregate(df, by, metric_arrays).selectExpr(
        *map(quote_identifier, by),
        f"inline({zipped}) AS (column_name, {', '.join(metrics)})",
    )


def compute_control_totals(
    df: DataFrame, row_number_column: str | None = None
) -> DataFrame:
    """Compute per-column control totals for reconciling a copy of a table with its source.

    Returns `n_rows`, `n_null`, `n_infinite`, `size_sum` and `placed_sum`. Size is the absolute
    value of a finite number or the length of a string. `placed_sum` weights each size by
    `row_number_column` to detect changes in row order.
    """

    def count_infinite(column: StructField) -> str:
        is_float = type_kind(column.dataType) == FLOAT
        return (
            f"count_if({is_infinite(quote_identifier(column.name))})"
            if is_float
            else "0L"
        )

    def sum_weighted_sizes(column: StructField, weight: str) -> str:
        value = quote_identifier(column.name)
        size = (
            f"length({value})"
            if type_kind(column.dataType) == TEXT
            else f"abs(double({value}))"
        )
        return (
            f"coalesce(sum(IF({size} < {INFINITY}, double({size}) * {weight}, 0D)), 0D)"
        )

    return per_column(
        df,
        n_rows=lambda column: "count(*)",
        n_null=count_missing,
        n_infinite=count_infinite,
        size_sum=lambda column: sum_weighted_sizes(column, "1"),
        placed_sum=lambda column: (
            sum_weighted_sizes(column, quote_identifier(row_number_column))
            if row_number_column
            else "double(NULL)"
        ),
    )


def count_missing(column: StructField) -> str:
    """Build an aggregate expression that counts null or NaN values."""
    return f"count(*) - count({nan_to_null(column)})"


def profile_structure(df: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, columns, and integer, float and text columns."""
    kind_counts = {
        f"n_{kind}": str(len(columns_of_kind(df, kind)))
        for kind in (INTEGER, FLOAT, TEXT)
    }
    return df.selectExpr(
        "count(*) AS n_rows",
        f"{len(df.columns)} AS n_columns",
        *alias_expressions(kind_counts),
    )


def profile_missing(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `n_missing` and `missing_percent` per column. Supports streaming input."""
    counts = per_column(
        df, by, n_rows=lambda column: "count(*)", n_missing=count_missing
    )
    return counts.selectExpr("*", _MISSING_PERCENT)


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Compute the exact count of distinct non-null values, `n_distinct`, for each text column."""
    columns = text_columns(df)
    text_array = f"CAST({array_of(map(quote_identifier, columns))} AS array<string>)"
    unpivoted_df = df.selectExpr(f"posexplode({text_array}) AS (position, value)")
    counts = array_of(
        f"count_if(position = {position})" for position in range(len(columns))
    )
    return (
        unpivoted_df.filter("value IS NOT NULL")
        .distinct()
        .selectExpr(f"CAST({counts} AS array<bigint>) AS counts")
        .selectExpr(
            f"inline(arrays_zip({literal_array(columns)}, counts)) AS (column_name, n_distinct)"
        )
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Estimate the count of distinct non-null values, `approx_distinct`, for each column.

    Only sketches of bounded size are shuffled, and they are merged in two stages so that no task
    receives one from every partition. The estimate depends only on the set of values, not on their
    order or frequency.
    """

    def build_sketch_expr(column: StructField) -> str:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        hash_expr = f"IF({nan_to_null(column)} IS NULL, NULL, xxhash64({quote_identifier(column.name)}))"
        return f"theta_sketch_agg({hash_expr}, {_SKETCH_LOG_SIZE})"

    def build_estimate_expr(column: StructField) -> str:
        return f"theta_sketch_estimate(theta_union_agg({quote_identifier(column.name)}, {_SKETCH_LOG_SIZE}))"

    salted_df = df.selectExpr(
        "*", f"spark_partition_id() % {_MERGE_BRANCHES} AS _branch"
    )
    sketches = aggregate(
        salted_df, ["_branch"], {c.name: build_sketch_expr(c) for c in df.schema}
    )
    return per_column(sketches.drop("_branch"), approx_distinct=build_estimate_expr)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's stored `kind`, missing values and, for text, `n_distinct`."""
    counts = per_column(
        df,
        kind=lambda column: literal(type_kind(column.dataType)),
        n_rows=lambda column: "count(*)",
        n_missing=count_missing,
    ).selectExpr("*", _MISSING_PERCENT)
    if not text_columns(df):
        return counts.selectExpr("*", "bigint(NULL) AS n_distinct")
    return counts.join(profile_cardinality(df), "column_name", "left")


def profile_values(df: DataFrame) -> DataFrame:
    """Compute a checksum of each numeric column: `n_rows`, `n_null`, `n_infinite` and `abs_sum`.

    `abs_sum` is the sum of the absolute finite values. An empty table yields zeros.
    """
    columns = numeric_columns(df)
    metrics = {
        "n_rows": "count(*)",
        "n_null": "count_if(value IS NULL OR isnan(value))",
        "n_infinite": f"count_if({is_infinite('value')})",
        "abs_sum": f"sum(abs({finite_or('value')}))",
    }
    metrics_df = aggregate(unpivot_by_position(df, [], columns), ["position"], metrics)
    positions = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS position"
    )
    return map_positions_to_names(
        positions.join(metrics_df, "position", "left").fillna(0), columns
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Compute `n_rows` and `row_share` for each label value."""
    counts = aggregate(df, [label], {"n_rows": "count(*)"})
    return counts.withColumn("row_share", F.try_divide("n_rows", F.lit(df.count())))


def locate_non_finite(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-finite numeric value, with its `kind`: `missing`, `inf` or `-inf`."""
    non_finite_df = unpivot_numeric(df, keys).filter(
        f"value IS NULL OR NOT {is_finite('value')}"
    )
    kind = f"CASE value WHEN {INFINITY} THEN 'inf' WHEN -{INFINITY} THEN '-inf' ELSE 'missing' END"
    return non_finite_df.selectExpr(
        *map(quote_identifier, keys), "column_name", f"{kind} AS kind"
    )


def describe_columns(profile_df: DataFrame, data_dictionary: DataFrame) -> DataFrame:
    """Join each column's `description` from the data dictionary, which may have none or many.

    `profile_df` has one row per column, so its size is bounded. A left join cannot broadcast its
    left side, so this uses a broadcast inner join and then unions the unmatched rows.
    """
    profile_df = checkpoint(profile_df)
    descriptions = data_dictionary.select("column_name", "description")
    matched_df = descriptions.join(F.broadcast(profile_df), "column_name")
    matched_keys = matched_df.select("column_name").distinct()
    unmatched_df = profile_df.join(matched_keys, "column_name", "left_anti")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def key_coverage(
    histories: Mapping[str, DataFrame], entities: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report key coverage between history and entity tables, using one shuffle of per-key counts.

    Returns one row per history table: `table_name`, `n_rows`, `n_ids`, `n_<entity table>_covered`,
    `n_orphan_rows` (rows whose key is in no entity table) and `max_rows_per_id`.
    """
    tables = [*histories.values(), *entities.values()]
    keys = union_all(
        df.selectExpr(quote_identifier(key), f"{i} AS source")
        for i, df in enumerate(tables)
    )
    key_counts = aggregate(
        keys,
        [key],
        {f"rows_{i}": f"count_if(source = {i})" for i in range(len(tables))},
    )
    entity_conditions = {
        name: f"rows_{i} > 0" for i, name in enumerate(entities, start=len(histories))
    }
    has_entity = " OR ".join(entity_conditions.values())

    def build_coverage_struct(table_name: str, count_column: str) -> str:
        return struct_of(
            {
                "table_name": literal(table_name),
                "n_rows": f"coalesce(sum({count_column}), 0)",
                "n_ids": f"count_if({count_column} > 0)",
                **{
                    f"n_{name}_covered": f"count_if({count_column} > 0 AND {condition})"
                    for name, condition in entity_conditions.items()
                },
                "n_orphan_rows": f"coalesce(sum(IF({has_entity}, 0, {count_column})), 0)",
                "max_rows_per_id": f"coalesce(max({count_column}), 0)",
            }
        )

    report = array_of(
        build_coverage_struct(table, f"rows_{i}") for i, table in enumerate(histories)
    )
    return key_counts.selectExpr(f"{report} AS report").selectExpr("inline(report)")
