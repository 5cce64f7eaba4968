"""Replace sentinel and out-of-range values with null. Rows are never dropped."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from riskweave.functions.sql import literal, quote_identifier
from riskweave.operators.columns import with_expressions, nan_to_null
from riskweave.operators.profile import count_missing, per_column


@dataclass(frozen=True)
class CleaningRules:
    """Rules defining which values in a table are treated as missing.

    Attributes:
        sentinels: A string or numeric sentinel per column, matched exactly.
        lower_bounds: The minimum valid value per column.
        global_sentinel: A sentinel that applies to every numeric column except identifiers.
        identifiers: Columns in which the global sentinel is a valid value.
    """

    sentinels: Mapping[str, str | float] = field(default_factory=dict)
    lower_bounds: Mapping[str, float] = field(default_factory=dict)
    global_sentinel: float | None = None
    identifiers: Collection[str] = ()

    def violation(self, column: StructField) -> str | None:
        """Return a SQL predicate for the column's invalid values, or None if no rule applies."""
        name = column.name
        quoted_name = quote_identifier(column.name)
        conditions = []
        if name in self.sentinels:
            conditions.append(f"{quoted_name} = {literal(self.sentinels[name])}")
        if name in self.lower_bounds:
            conditions.append(f"{quoted_name} < {literal(self.lower_bounds[name])}")
        is_measure = (
            isinstance(column.dataType, NumericType) and name not in self.identifiers
        )
        if self.global_sentinel is not None and is_measure:
            conditions.append(f"{quoted_name} = {literal(self.global_sentinel)}")
        return " OR ".join(conditions) or None


def clean(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Replace NaN and values that violate a rule with null, preserving column names and types."""
    missing_columns = {*rules.sentinels, *rules.lower_bounds}.difference(df.columns)
    if missing_columns:
        raise ValueError(
            f"cleaning rules name columns that the table lacks: {sorted(missing_columns)}"
        )
    expressions = {}
    for column in df.schema:
        violation = rules.violation(column)
        value = nan_to_null(column)
        expressions[column.name] = (
            f"IF({violation}, NULL, {value})" if violation else value
        )
    return with_expressions(df, expressions)


def sentinel_to_null(df: DataFrame, sentinels: Mapping[str, str | float]) -> DataFrame:
    """Replace each given column's sentinel value with null."""
    return clean(df, CleaningRules(sentinels=sentinels))


def below_bound_to_null(df: DataFrame, lower_bounds: Mapping[str, float]) -> DataFrame:
    """Replace values strictly below their column's lower bound with null."""
    return clean(df, CleaningRules(lower_bounds=lower_bounds))


def global_sentinel_to_null(
    df: DataFrame, sentinel: float, identifiers: Collection[str] = ()
) -> DataFrame:
    """Replace `sentinel` with null in all numeric columns except `identifiers`."""
    return clean(df, CleaningRules(global_sentinel=sentinel, identifiers=identifiers))


def cleaning_report(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count, per column, the values missing before `clean`, nulled by it and missing afterwards."""
    return per_column(
        df,
        n_rows=lambda column: "count(*)",
        n_missing_before=count_missing,
        n_blanked=lambda column: f"count_if({rules.violation(column) or 'false'})",
    ).selectExpr("*", "n_missing_before + n_blanked AS n_missing_after")
