"""Validate raw CSV deliveries line by line so that invalid lines never fail a job.

A delivery is a table with the raw text in `line_text`. Its other columns, such as a line number
and a file name, pass through. Validation is a projection and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from riskweave.functions.sql import alias_expressions, literal, quote_identifier
from riskweave.functions.text import null_if_token, split_record, to_type, unquote
from riskweave.operators.columns import with_non_inlined_expressions, with_expressions
from riskweave.storage import checkpoint_columnar

LINE_TEXT = "line_text"
REASON, FAULTY_COLUMN = "reason", "column_name"


@dataclass(frozen=True)
class Delivery:
    """A delivery's data lines with their typed values and first validation error, if any.

    The error `reason` is `shape` (malformed quoting or wrong field count), `number` (a failed
    cast) or `key` (a null key), checked in that order.
    `column_name` is the leftmost column with that error.
    """

    checked: DataFrame
    line_columns: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        """The typed records that passed validation."""
        return self.checked.filter(f"{REASON} IS NULL").drop(
            LINE_TEXT, REASON, FAULTY_COLUMN
        )

    @property
    def rejected(self) -> DataFrame:
        """The original lines that failed validation, with the error reason and column."""
        invalid_df = self.checked.filter(f"{REASON} IS NOT NULL")
        return invalid_df.select(
            *map(quote_identifier, self.line_columns), REASON, FAULTY_COLUMN
        )

    def stored(self) -> Delivery:
        """Return a checkpointed copy so that validation is not recomputed on each use."""
        return replace(self, checked=checkpoint_columnar(self.checked))

    def count(self) -> tuple[int, int]:
        """Return the total and accepted record counts."""
        return tuple(
            self.checked.selectExpr("count(*)", f"count_if({REASON} IS NULL)").first()
        )


def validate_lines(
    lines_df: DataFrame, schema: StructType, keys: Sequence[str]
) -> Delivery:
    """Validate each line against the schema, skipping empty lines and headers."""
    raw_columns = {field.name: f"_text_{index}" for index, field in enumerate(schema)}
    records_df = with_expressions(
        _split_lines(lines_df, schema.names),
        {
            column: _field_text_expr(index)
            for index, column in enumerate(raw_columns.values())
        },
    )
    typed_df = with_non_inlined_expressions(
        records_df,
        {
            field.name: to_type(raw_columns[field.name], field.dataType)
            for field in schema
        },
    )
    is_malformed = f"NOT {_has_field_count(len(schema))}"
    failed_cast_column = _first_matching_column(
        {
            field.name: f"{raw_columns[field.name]} IS NOT NULL AND {quote_identifier(field.name)} IS NULL"
            for field in schema
            if field.dataType != StringType()
        }
    )
    null_key_column = _first_matching_column(
        {n: f"{quote_identifier(n)} IS NULL" for n in schema.names if n in keys}
    )
    error_exprs = {
        REASON: f"""CASE WHEN {is_malformed} THEN 'shape' WHEN {failed_cast_column} IS NOT NULL THEN 'number'
            WHEN {null_key_column} IS NOT NULL THEN 'key' END""",
        FAULTY_COLUMN: f"IF({is_malformed}, NULL, coalesce({failed_cast_column}, {null_key_column}))",
    }
    validated_df = typed_df.selectExpr(
        *map(quote_identifier, [*lines_df.columns, *schema.names]),
        *alias_expressions(error_exprs),
    )
    return Delivery(validated_df, lines_df.columns)


def parse_raw_fields(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse well-formed data lines into one string column per name."""
    records_df = _split_lines(lines_df, names).filter(_has_field_count(len(names)))
    return records_df.selectExpr(
        *alias_expressions(
            {n: _field_text_expr(index) for index, n in enumerate(names)}
        )
    )


def _split_lines(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    is_header = f"startswith({LINE_TEXT}, {literal(names[0] + ',')})"
    records_df = lines_df.filter(f"{LINE_TEXT} != '' AND NOT {is_header}")
    return with_non_inlined_expressions(
        records_df, {"_fields": split_record(LINE_TEXT)}
    )


def _has_field_count(n_fields: int) -> str:
    return f"(array_size(_fields) <=> {n_fields})"


def _field_text_expr(index: int) -> str:
    return null_if_token(unquote(f"get(_fields, {index})"))


def _first_matching_column(conditions: dict[str, str]) -> str:
    """Build a SQL expression for the name of the first column whose condition is true."""
    branches = [
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    ]
    return f"CASE {' '.join(branches)} END" if branches else "string(NULL)"
