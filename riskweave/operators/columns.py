"""Select, transform and reshape the columns of wide tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from riskweave.functions.sql import (
    array_of,
    literal,
    literal_array,
    quote_identifier,
    struct_of,
)
from riskweave.functions.text import to_whole_number

INTEGER = "integer"
FLOAT = "float"
TEXT = "text"
OTHER = "other"
VALUES = "values"

# For longer arrays, Spark's generated code is too large to JIT-compile and can exceed the JVM
# method size limit. Wrapping the array in `transform` bypasses code generation.
_MAX_COMPILED_ELEMENTS = 128


def type_kind(data_type: DataType) -> str:
    """Classify a Spark data type as integer, float, text or other."""
    if isinstance(data_type, IntegralType):
        return INTEGER
    if isinstance(data_type, NumericType):
        return FLOAT
    return TEXT if isinstance(data_type, StringType) else OTHER


def columns_of_kind(
    df: DataFrame, *kinds: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns of the given kinds, in schema order."""
    return [
        f.name
        for f in df.schema
        if type_kind(f.dataType) in kinds and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return columns_of_kind(df, INTEGER, FLOAT, exclude=exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, which are all treated as categorical."""
    return columns_of_kind(df, TEXT, exclude=exclude)


def select_by_type(df: DataFrame, *kinds: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in `keep`, followed by all other columns of the given kinds."""
    return df.select(
        *map(quote_identifier, [*keep, *columns_of_kind(df, *kinds, exclude=keep)])
    )


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Collection[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep, drop and rename columns in one projection. Raise ValueError for unknown columns."""
    rename = rename or {}
    missing_columns = {*(keep or ()), *drop, *rename}.difference(df.columns)
    if missing_columns:
        raise ValueError(f"no such columns: {sorted(missing_columns)}")
    selected_columns = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    if selected_columns == df.columns and not rename:
        return df
    return df.selectExpr(
        *(
            f"{quote_identifier(name)} AS {quote_identifier(rename.get(name, name))}"
            for name in selected_columns
        )
    )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append any number of columns in one projection."""
    if not expressions:
        return df
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_non_inlined_expressions(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Append columns that are evaluated once per row, even if downstream filters reference them.

    Catalyst pushes a filter through a projection by inlining the projected expressions, but cannot
    do so through a generator.
    """
    return df.selectExpr("*", f"inline(array({struct_of(expressions)}))")


def nan_to_null(field: StructField) -> str:
    """Return a SQL expression that replaces NaN with null, preserving the column's type."""
    column = quote_identifier(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"nanvl({column}, CAST(NULL AS {field.dataType.simpleString()}))"
    return column


def cast_ids(
    df: DataFrame, columns: Sequence[str], id_type: str = "bigint"
) -> DataFrame:
    """Cast ids stored as numbers or as strings such as `7.0` to a common integer type.

    Null and NaN become null. Any other non-integral or out-of-range value fails the job instead of
    silently overflowing.
    """

    def build_cast_expression(column: str) -> str:
        text = f"string({quote_identifier(column)})"
        error_prefix = literal(f"{column} is not a whole number of type {id_type}: ")
        parsed = f"coalesce({to_whole_number(text, id_type)}, raise_error({error_prefix} || {text}))"
        return f"IF({text} IS NULL OR {text} = 'NaN', NULL, {parsed})"

    return with_expressions(
        df, {column: build_cast_expression(column) for column in columns}
    )


def pack_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns and pack the numeric `columns` into a `values` array of doubles."""
    values = array_of(f"double({quote_identifier(column)})" for column in columns)
    if len(columns) > _MAX_COMPILED_ELEMENTS:
        values = f"transform({values}, x -> x)"
    return df.selectExpr(
        *map(quote_identifier, keep), f"CAST({values} AS array<double>) AS {VALUES}"
    )


def explode_values(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode a non-empty `values` array into rows of keys, `position` and `value`."""
    # For a non-outer explode, Catalyst infers a size filter that evaluates the array a second time.
    return df.selectExpr(
        *map(quote_identifier, keys), f"posexplode_outer({VALUES}) AS (position, value)"
    )


def unpivot_by_position(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into rows of keys, `position` (the index in `columns`) and `value`.

    Exploding one array keeps the plan small, whereas `unpivot` plans one projection per column.
    """
    exploded = explode_values(pack_values(df, columns, keys), keys)
    return exploded if columns else exploded.limit(0)


def map_positions_to_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `position` with `column_name`."""
    name_expr = f"{literal_array(columns)}[position] AS column_name"
    return df.selectExpr(
        *(name_expr if c == "position" else quote_identifier(c) for c in df.columns)
    )


def unpivot_numeric(
    df: DataFrame, keys: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot numeric columns into rows of keys, `column_name` and `value`, keeping nulls."""
    columns = numeric_columns(df, exclude=keys) if columns is None else columns
    return map_positions_to_names(unpivot_by_position(df, keys, columns), columns)


def unpivot_mixed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot numeric and string columns to keys, `column_name`, `number_value`, `text_value`."""
    numeric_names = numeric_columns(df, exclude=keys)
    text_names = text_columns(df, exclude=keys)
    names = literal_array([*numeric_names, *text_names])
    number_values = array_of(
        [
            *(f"double({quote_identifier(c)})" for c in numeric_names),
            *["NULL"] * len(text_names),
        ]
    )
    text_values = array_of(
        [*["NULL"] * len(numeric_names), *map(quote_identifier, text_names)]
    )
    zipped = (
        f"arrays_zip({names}, CAST({number_values} AS array<double>), "
        f"CAST({text_values} AS array<string>))"
    )
    return df.selectExpr(
        *map(quote_identifier, keys),
        f"inline({zipped}) AS (column_name, number_value, text_value)",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quote_identifier(source_column)}", "*")
        for name, df in dfs.items()
    )
