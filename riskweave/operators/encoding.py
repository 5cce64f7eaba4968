"""Label encoding and one-hot encoding for categorical string columns.

Categories are sorted by Unicode code point, so codes are independent of row order and value
frequency. Matching is case- and whitespace-sensitive, and the empty string is a valid category.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.sql import (
    alias_expressions,
    array_of,
    literal,
    literal_array,
    quote_identifier,
)
from riskweave.operators.columns import (
    map_positions_to_names,
    text_columns,
    with_expressions,
)
from riskweave.operators.joins import join_lookup
from riskweave.operators.ordering import ROW_NUMBER, sort_rows
from riskweave.storage import checkpoint

MAX_INLINE_CATEGORIES = 256


@dataclass(frozen=True)
class LabelCodes:
    """A fitted label encoding: n categories map to 0 to n-1, and null or unseen values map to n.

    Attributes:
        sizes: The number of categories in each column.
        inline: Sorted categories of low-cardinality columns, inlined into the query plan.
        tables: Distributed `(_category, _code)` lookup tables for high-cardinality columns.
    """

    sizes: Mapping[str, int]
    inline: Mapping[str, Sequence[str]]
    tables: Mapping[str, DataFrame]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its integer code."""
        for column, codes_df in self.tables.items():
            joined_df = join_lookup(
                df, codes_df.withColumnRenamed("_category", column), [column]
            )
            encoded_df = with_expressions(
                joined_df, {column: f"coalesce(_code, {self.sizes[column]})"}
            )
            df = encoded_df.drop("_code")
        return with_expressions(
            df,
            {
                c: _label_code_expr(c, categories)
                for c, categories in self.inline.items()
            },
        )


@dataclass(frozen=True)
class Indicator:
    """A binary indicator column, called `name`, for one category of a string column."""

    column: str
    category: str
    name: str

    @property
    def title(self) -> str:
        """The display name for reports, with the original category value."""
        return f"{self.column}_{self.category}"


@dataclass(frozen=True)
class OneHotCodes:
    """A fitted one-hot encoding, with indicators ordered by column name and then by category."""

    columns: Sequence[str]
    indicators: Sequence[Indicator]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the string columns with indicators. Null and unseen values encode as zeros."""
        if not self.columns:
            return df
        passthrough_columns = [
            quote_identifier(column)
            for column in df.columns
            if column not in self.columns
        ]
        indicator_exprs = {
            indicator.name: f"int({quote_identifier(indicator.column)} <=> {literal(indicator.category)})"
            for indicator in self.indicators
        }
        return df.selectExpr(*passthrough_columns, *alias_expressions(indicator_exprs))


def fit_label_codes(
    df: DataFrame,
    exclude: Collection[str] = (),
    max_inline: int = MAX_INLINE_CATEGORIES,
) -> LabelCodes:
    """Fit a label encoding for all string columns in a single pass."""
    columns = text_columns(df, exclude)
    if not columns:
        return LabelCodes({}, {}, {})
    categories_df = _distinct_categories(df, columns)
    inline = _collect_categories(categories_df, columns, max_inline * len(columns))
    if inline is not None and max(map(len, inline.values())) <= max_inline:
        return LabelCodes(
            {column: len(inline[column]) for column in columns}, inline, {}
        )

    categories_df = checkpoint(categories_df)
    cardinalities = dict(categories_df.groupBy("position").count().collect())
    high_cardinality_positions = [
        position for position, count in cardinalities.items() if count > max_inline
    ]
    lookup_tables = {
        columns[position]: sort_rows(
            categories_df.filter(F.col("position") == position), ["category"]
        ).selectExpr("category AS _category", f"int({ROW_NUMBER} - 1) AS _code")
        for position in high_cardinality_positions
    }
    low_cardinality_df = categories_df.filter(
        ~F.col("position").isin(high_cardinality_positions)
    )
    inline = _collect_categories(low_cardinality_df, columns, max_inline * len(columns))
    return LabelCodes(
        {
            column: cardinalities.get(position, 0)
            for position, column in enumerate(columns)
        },
        {column: inline[column] for column in columns if column not in lookup_tables},
        lookup_tables,
    )


def label_encode(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Fit a label encoding on the string columns of `df` and apply it."""
    return fit_label_codes(df, exclude).apply(df)


def fit_one_hot_codes(df: DataFrame, exclude: Collection[str] = ()) -> OneHotCodes:
    """Fit a one-hot encoding with one indicator per category of each string column.

    Indicator names are normalised to snake_case, with a numeric suffix on collision, because
    neither Spark nor a CSV header distinguishes names that differ only in case or whitespace. Each
    indicator is a column, so all must fit in a schema. `sparse_one_hot_encode` supports
    vocabularies of any size.
    """
    columns = sorted(text_columns(df, exclude))
    if not columns:
        return OneHotCodes([], [])
    categories = sorted(_distinct_categories(df, columns).collect())
    used_names = {column.lower() for column in df.columns}
    indicators = [
        Indicator(
            columns[position],
            category,
            _reserve_unique_name(f"{columns[position]}_{category}", used_names),
        )
        for position, category in categories
    ]
    return OneHotCodes(columns, indicators)


def one_hot_encode(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Fit a one-hot encoding on the string columns of `df` and apply it."""
    return fit_one_hot_codes(df, exclude).apply(df)


def sparse_one_hot_encode(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-hot encode string columns in sparse form, keeping the vocabulary in a DataFrame.

    Returns:
        One row per non-null string value, with the keys, `column_name`, `category` and
        `indicator_index`, the 0-based index of the corresponding indicator in `OneHotCodes`.
    """
    columns = sorted(text_columns(df, exclude=keys))
    numbered_df = sort_rows(_distinct_categories(df, columns), ["position", "category"])
    vocabulary_df = numbered_df.selectExpr(
        "position", "category", f"int({ROW_NUMBER} - 1) AS indicator_index"
    )
    encoded_df = join_lookup(
        _unpivot_categories(df, columns, keys),
        vocabulary_df,
        ["position", "category"],
        "inner",
    )
    return map_positions_to_names(encoded_df, columns)


def _label_code_expr(column: str, categories: Sequence[str]) -> str:
    codes_expr = literal_array(range(len(categories)), "int")
    lookup_expr = f"map_from_arrays({literal_array(categories)}, {codes_expr})[{quote_identifier(column)}]"
    return f"coalesce({lookup_expr}, {len(categories)})"


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    array_expr = f"CAST({array_of(map(quote_identifier, columns))} AS array<string>)"
    unpivoted_df = df.selectExpr(
        *map(quote_identifier, keys),
        f"posexplode({array_expr}) AS (position, category)",
    )
    return unpivoted_df.filter("category IS NOT NULL")


def _distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _unpivot_categories(df, columns).distinct()


def _collect_categories(
    categories_df: DataFrame, columns: Sequence[str], max_categories: int
) -> dict[str, list[str]] | None:
    """Collect sorted categories per column. Return None if the total exceeds `max_categories`."""
    rows = (
        categories_df.orderBy("position", "category")
        .limit(max_categories + 1)
        .collect()
    )
    if len(rows) > max_categories:
        return None
    categories_by_column: dict[str, list[str]] = {column: [] for column in columns}
    for position, category in rows:
        categories_by_column[columns[position]].append(category)
    return categories_by_column


def _reserve_unique_name(raw_name: str, used_names: set[str]) -> str:
    base_name = re.sub(r"[^a-z0-9]+", "_", raw_name.lower())
    name, suffix = base_name, 1
    while name in used_names:
        suffix += 1
        name = f"{base_name}__{suffix}"
    used_names.add(name)
    return name
