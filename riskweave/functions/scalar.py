"""Row-wise arithmetic.

Everything is computed in doubles. Missing values are always null: undefined results become null,
never NaN, while infinities are treated as valid values. These expressions never raise,
regardless of the session's ANSI mode.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from riskweave.functions.sql import literal

INFINITY = literal(math.inf)


def nan_to_null(value: str) -> str:
    """Cast the value to double, replacing NaN with null."""
    return f"nanvl(double({value}), NULL)"


def is_finite(value: str) -> str:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return f"abs(double({value})) < {INFINITY}"


def is_infinite(value: str) -> str:
    """Return true for positive or negative infinity."""
    return f"abs(double({value})) = {INFINITY}"


def finite_or(value: str, fallback: str = "NULL") -> str:
    """Return the value as a double if it is finite, otherwise the fallback."""
    return f"IF({is_finite(value)}, double({value}), {fallback})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two values, returning infinity with the sign of x for x/0 and null for 0/0."""
    dividend = f"double({numerator})"
    divisor = f"double({denominator})"
    return nan_to_null(
        f"IF({divisor} = 0, {dividend} * {INFINITY}, try_divide({dividend}, {divisor}))"
    )


def smoothed_ratio(numerator: str, count: str) -> str:
    """Compute `numerator / (1 + count)`, for counts that are often zero."""
    return ratio(numerator, f"1 + double({count})")


def difference(minuend: str, subtrahend: str) -> str:
    """Subtract as doubles to avoid integer overflow."""
    return nan_to_null(f"double({minuend}) - double({subtrahend})")


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Return the weighted sum, or null if any value is missing."""
    terms = (
        f"double({value}) * {literal(weight)}" for value, weight in weights.items()
    )
    return nan_to_null(" + ".join(terms))


def row_mean(values: Sequence[str]) -> str:
    """Return the mean of non-missing values, or null if all are missing."""
    total = _sum_where_present(values, "double({})")
    return nan_to_null(f"try_divide({total}, {_sum_where_present(values, '1')})")


def row_std(values: Sequence[str]) -> str:
    """Return the sample standard deviation of non-missing values, or null if fewer than two."""
    count = _sum_where_present(values, "1")
    mean = row_mean(values)
    sum_sq = " + ".join(
        f"IF({nan_to_null(v)} IS NULL, 0, pow({v} - {mean}, 2))" for v in values
    )
    return nan_to_null(
        f"IF({count} > 1, sqrt(try_divide({sum_sq}, {count} - 1)), NULL)"
    )


def flag_below(value: str, threshold: float) -> str:
    """Return 1 if the value is strictly below the threshold, else 0 (including when missing)."""
    return f"IF({value} < {literal(threshold)}, 1, 0)"


def _sum_where_present(values: Sequence[str], template: str) -> str:
    terms = (
        f"IF({nan_to_null(value)} IS NULL, 0, {template.format(value)})"
        for value in values
    )
    return f"({' + '.join(terms)})"
