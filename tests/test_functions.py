"""Tests for row-wise arithmetic, text parsing and SQL quoting."""

from math import inf, nan

import pytest

from riskweave.functions import scalar
from riskweave.functions.sql import literal, quote_identifier
from riskweave.functions.statistics import statistic_expression
from riskweave.functions.text import split_record, to_whole_number, unquote

RATINGS = [
    (0.2, 0.4, 0.6),
    (0.2, None, 0.6),
    (nan, 0.5, None),
    (None, None, None),
    (inf, 1.0, 2.0),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Return a function that evaluates a SQL expression per row, with and without ANSI mode."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, schema, rows):
        df = session.createDataFrame(rows, schema)
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_ratio_edge_cases_return_signed_infinity_or_null(evaluate):
    cases = {
        (6.0, 3.0): 2.0,
        (1.0, 0.0): inf,
        (-1.0, 0.0): -inf,
        (2.0, -0.0): inf,
        (0.0, 0.0): None,
        (None, 0.0): None,
        (1.0, None): None,
        (nan, 1.0): None,
        (inf, inf): None,
        (1.0, inf): 0.0,
    }
    assert evaluate(scalar.ratio("a", "b"), "a double, b double", list(cases)) == [
        *cases.values()
    ]


def test_smoothed_ratio_adds_one_to_denominator(evaluate):
    rows = [(6, 0), (6, 2), (6, -1)]
    assert evaluate(scalar.smoothed_ratio("a", "n"), "a int, n int", rows) == [
        6.0,
        2.0,
        inf,
    ]


def test_integer_difference_does_not_overflow(evaluate):
    rows = [(2**31 - 1, -(2**31)), (1, None)]
    assert evaluate(scalar.difference("a", "b"), "a int, b int", rows) == [
        2**32 - 1,
        None,
    ]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (scalar.row_mean("abc"), [0.4, 0.4, 0.5, None, inf]),
        (scalar.row_std("abc"), [0.2, 0.08**0.5, None, None, None]),
        (scalar.weighted_sum({"a": 2, "b": 3, "c": 4}), [4.0, None, None, None, inf]),
    ],
    ids=["mean", "std", "weighted"],
)
def test_row_wise_statistics(evaluate, expression, expected):
    assert evaluate(
        expression, "a double, b double, c double", RATINGS
    ) == pytest.approx(expected)


def test_flag_below_is_strict_and_returns_zero_for_missing_values(evaluate):
    rows = [(-2001.0,), (-2000.0,), (None,), (nan,)]
    assert evaluate(scalar.flag_below("a", -2000), "a double", rows) == [1, 0, 0, 0]


def test_to_whole_number_parses_integers_exactly(evaluate):
    cases = {
        **dict.fromkeys(
            ["7", "+7", "007", "7.", "7.000", "0.7e1", "70E-1", ".7e+1"], 7
        ),
        **dict.fromkeys(["-0", ".0", "0e99", "-0.0e-5"], 0),
        "-1.5e3": -1500,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "1e19", "1e999", "1e-999", "7.5", "15e-1"]
        ),
        **dict.fromkeys(
            ["7.0000000000000000000000000000000000000001", "", ".", "e1", "0x7"]
        ),
        **dict.fromkeys([" 7", "7 ", "7\n", "7d", "inf", "٧", None]),
    }
    assert evaluate(to_whole_number("t"), "t string", [(t,) for t in cases]) == [
        *cases.values()
    ]


def test_split_record_splits_on_unquoted_commas(evaluate):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"' + 'x""' * 20_000 + '",1': ['x"' * 20_000, "1"],
        **dict.fromkeys(['"open,b', '"closed"early,b', 'in"side,b', ' "late",b']),
    }
    fields_expr = f"transform({split_record('line')}, field -> {unquote('field')})"
    assert evaluate(fields_expr, "line string", [(line,) for line in cases]) == [
        *cases.values()
    ]


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = [
        "",
        "it's",
        'a"b',
        "a\\n",
        "${env:HOME}",
        "é\n",
        -1.5e-300,
        -inf,
        2**62,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(
        f"id AS {quote_identifier('a.b-`c`')}"
    ).columns == ["a.b-`c`"]


def test_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="median"):
        statistic_expression("median", "x")
