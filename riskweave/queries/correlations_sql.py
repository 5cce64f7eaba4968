"""Correlations and histograms in DuckDB SQL."""

from riskweave.queries.common_sql import (
    cells,
    finite_or_default,
    format_list,
    nan_to_null,
    numeric_column_names,
    pearson,
    statement_row_number,
)
from riskweave.queries.features_sql import FEATURE_MATRIX

_NUMERIC_APPLICATIONS = f"""
    SELECT sk_id_curr AS id, target AS label, {", ".join(numeric_column_names("application_train"))}
    FROM application_train"""
_UNPIVOTED = cells(_NUMERIC_APPLICATIONS, "id, label")

_RANKED = f"""
    SELECT column_name,
        row_number() OVER (ORDER BY abs(round(r, 9)) DESC, column_name)::INT AS r_rank, r, n_pairs
    FROM (SELECT column_name, {pearson("value", "label")} FROM ({_UNPIVOTED}) GROUP BY column_name)
    WHERE r IS NOT NULL AND column_name != 'target'"""
_TOP_TEN_UNPIVOTED = f"""
    SELECT * FROM ({_UNPIVOTED})
    WHERE column_name IN (SELECT column_name FROM ({_RANKED}) WHERE r_rank <= 10)"""


def _pairwise_correlations(unpivoted_sql: str) -> str:
    return f"""
        WITH chosen AS MATERIALIZED ({unpivoted_sql})
        SELECT column_a, column_b, r, n_pairs FROM (
            SELECT a.column_name AS column_a, b.column_name AS column_b,
                {pearson("a.value", "b.value")}
            FROM chosen a JOIN chosen b USING (id) GROUP BY column_a, column_b)"""


MOST_CORRELATED = f"SELECT * FROM ({_RANKED}) WHERE r_rank <= 20"

CORRELATION_MATRIX = _pairwise_correlations(_TOP_TEN_UNPIVOTED)

REDUNDANT_PAIRS = f"""
    SELECT * FROM ({_pairwise_correlations(f"{_UNPIVOTED} WHERE column_name NOT IN ('sk_id_curr', 'target')")})
    WHERE column_a < column_b AND abs(round(r, 9)) > 0.9"""

CLASS_HISTOGRAMS = f"""
    WITH filled AS (
        SELECT column_name, label AS target,
            {finite_or_default("value", f"avg({finite_or_default('value')}) OVER (PARTITION BY column_name)")} AS x
        FROM ({_TOP_TEN_UNPIVOTED})),
    ranges AS (
        SELECT column_name, target, count(*) AS class_rows,
            min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM filled GROUP BY ALL),
    counts AS (
        SELECT column_name, target, least(9, floor(10 * (x - lo) / (hi - lo))) AS bin, count(*) AS n
        FROM filled JOIN ranges USING (column_name, target) GROUP BY ALL)
    SELECT column_name, target, bin, lo + bin * width AS bin_low,
        lo + (bin + 1) * width AS bin_high, coalesce(n, 0) AS n_rows,
        n_rows / (class_rows * width) AS density
    FROM (SELECT *, (hi - lo) / 10 AS width, unnest(range(10))::INT AS bin FROM ranges)
    LEFT JOIN counts USING (column_name, target, bin)"""

FEATURE_CORRELATIONS = f"""
    SELECT column_name, count(*) - count(value) AS n_null,
        count(*) FILTER (isinf(value)) AS n_infinite, {pearson("value", "target", 1e-9)}
    FROM ({FEATURE_MATRIX}) JOIN application_train USING (sk_id_curr)
    WHERE test = 0 AND column_name != 'target' GROUP BY column_name"""

_SLICE_MEAN = "avg(if(place <= {0}, balance, NULL)) AS cc_amt_balance_last_{0}_mean"
_WITH_SLICE_MEANS = f"""
    SELECT * FROM ({_NUMERIC_APPLICATIONS}) LEFT JOIN (
        SELECT sk_id_curr, {format_list(_SLICE_MEAN, (6, 12, 18, 24))}
        FROM (
            SELECT sk_id_curr, {nan_to_null("amt_balance")} AS balance, {statement_row_number()}
            FROM credit_card_balance)
        GROUP BY sk_id_curr) USING (sk_id_curr)"""
SLICE_CORRELATIONS = f"""
    SELECT *, row_number() OVER (ORDER BY round(r, 9) NULLS LAST, column_name)::INT AS r_rank
    FROM (
        SELECT column_name, {pearson("value", "label")}
        FROM ({cells(_WITH_SLICE_MEANS, "id, label")}) GROUP BY column_name)"""
