"""Expressions that parse CSV text into typed values."""

from __future__ import annotations

from pyspark.sql.types import DataType, IntegralType, NumericType

from riskweave.functions.sql import literal

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL")
INFINITY_TOKENS = ("inf", "-inf")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_QUOTE = literal('"')


def split_record(line: str) -> str:
    """Split a CSV record into fields, preserving quotes. Return null if quoting is malformed."""
    is_well_formed = _matches(line, f"(?:{_FIELD})(?:,(?:{_FIELD}))*+")
    fields = f"regexp_extract_all({line} || ',', {literal(f'({_FIELD}),')}, 1)"
    return (
        f"CASE WHEN NOT contains({line}, {_QUOTE}) THEN split({line}, ',') "
        f"WHEN {is_well_formed} THEN {fields} END"
    )


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    stripped = f"substring({field}, 2, length({field}) - 2)"
    unescaped = f"replace({stripped}, {_QUOTE} || {_QUOTE}, {_QUOTE})"
    return f"IF(startswith({field}, {_QUOTE}), {unescaped}, {field})"


def null_if_token(text: str) -> str:
    """Replace the text with null if it exactly matches one of `NULL_TOKENS`."""
    return f"IF({_is_one_of(text, NULL_TOKENS)}, NULL, {text})"


def is_integer(text: str) -> str:
    """Return true for ASCII digits with an optional sign."""
    return _matches(text, _INTEGER)


def is_number(text: str) -> str:
    """Return true for `inf`, `-inf` and decimals with optional sign, fraction and exponent."""
    return f"({_matches(text, _DECIMAL)} OR {_is_one_of(text, INFINITY_TOKENS)})"


def to_whole_number(text: str, integer_type: str = "bigint") -> str:
    """Parse text such as `7`, `7.0` or `0.7e1` as an exact integer.

    Return null unless the text is a whole number within the type's range. The result is never
    cast through a double, which would lose precision for ids above 2**53.
    """
    mantissa = f"substring_index(lower({text}), 'e', 1)"
    exponent = f"coalesce(try_cast(split_part(lower({text}), 'e', 2) AS double), 0)"
    digits = f"trim(TRAILING '0' FROM replace({mantissa}, '.', ''))"
    integer_length = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    is_plain_integer = _matches(text, _INTEGER + r"(?:\.0*+)?")
    return f"""CASE
        WHEN {is_plain_integer} THEN try_cast(substring_index({text}, '.', 1) AS {integer_type})
        WHEN NOT {_matches(text, _DECIMAL)} THEN NULL
        WHEN {digits} IN ('', '+', '-') THEN CAST(0 AS {integer_type})
        WHEN length({digits}) <= {integer_length} AND abs(try_cast({text} AS double)) < 1e19
        THEN try_cast(try_cast({text} AS decimal(38, 0)) AS {integer_type}) END"""


def to_type(text: str, data_type: DataType) -> str:
    """Cast the text to `data_type`, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        return to_whole_number(text, data_type.simpleString())
    converted = f"try_cast({text} AS {data_type.simpleString()})"
    if isinstance(data_type, NumericType):
        return f"IF({is_number(text)}, {converted}, NULL)"
    return converted


def _matches(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"regexp_like({text}, {literal(anchored_pattern)})"


def _is_one_of(text: str, tokens: tuple[str, ...]) -> str:
    return f"{text} IN ({', '.join(map(literal, tokens))})"
