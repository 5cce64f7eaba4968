"""Aggregate expressions, keyed by the statistic name used in feature column names.

All ignore nulls and keep infinities. Undefined results (empty input, infinity minus infinity,
variance of a single value or of an infinity) are null. Input must not contain NaN.
"""

from __future__ import annotations

STATISTICS = {
    "min": "double(min({0}))",
    "max": "double(max({0}))",
    "mean": "nanvl(avg(double({0})), NULL)",
    "var": "nanvl(var_samp({0}), NULL)",
    "std": "nanvl(stddev_pop({0}), NULL)",
    "mmd": "nanvl(double(max({0})) - double(min({0})), NULL)",
    "sum": "nanvl(coalesce(sum(double({0})), 0D), NULL)",
    "nunique": "count(DISTINCT {0})",
}

SUMMARY_STATISTICS = ("min", "max", "mean", "var")


def statistic_expression(name: str, value: str) -> str:
    """Build the aggregate expression for the named statistic.

    `var` is the sample variance, `std` the population standard deviation and `mmd` the range
    (max minus min). `sum` and `nunique` (exact distinct count) return 0 when there are no values.
    """
    if name not in STATISTICS:
        raise ValueError(
            f"unknown statistic {name!r}; choose from {', '.join(STATISTICS)}"
        )
    return STATISTICS[name].format(value)
