"""Tests for data profiling, correlations and histograms."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from riskweave.operators import correlation, profile
from riskweave.operators.histogram import class_histograms
from riskweave.queries import profiles
from tests.support import approx_rows, collect_sorted_rows, run_sql


def test_profiles_empty_table(spark):
    df = spark.createDataFrame([], "n int, t string")
    assert collect_sorted_rows(profile.profile_columns(df)) == [
        ("n", "integer", 0, 0, None, None),
        ("t", "text", 0, 0, None, 0),
    ]
    assert collect_sorted_rows(profile.profile_values(df)) == [("n", 0, 0, 0, 0.0)]


def test_locate_non_finite_distinguishes_missing_and_infinite_values(spark):
    df = spark.createDataFrame(
        list(enumerate([1.0, None, nan, inf, -inf])), "id int, x double"
    )
    kinds = collect_sorted_rows(profile.locate_non_finite(df, ["id"]), "id", "kind")
    assert kinds == [(1, "missing"), (2, "missing"), (3, "inf"), (4, "-inf")]


def test_approx_cardinality_ignores_row_order_and_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "id",
        "element_at(array('', 'a', 'A', NULL), int(id % 4) + 1) AS t",
        "string(NULL) AS none",
    )
    estimates = dict(profile.approx_cardinality(df).collect())
    assert estimates == {"id": pytest.approx(300_000, rel=0.03), "t": 3, "none": 0}
    for repartitioned_df in (df.union(df).repartition(5), df.coalesce(1)):
        assert dict(profile.approx_cardinality(repartitioned_df).collect()) == estimates


def test_approx_cardinality_of_raw_tables_is_within_tolerance(spark, medium_tables):
    estimates = profiles.approx_cardinality(spark, medium_tables).collect()
    assert len(estimates) == 50
    subqueries = ", ".join(
        f"(SELECT count(DISTINCT {c}) FROM {table})" for table, c, _ in estimates
    )
    exact_counts = run_sql(f"SELECT unnest([{subqueries}])", medium_tables)[
        0
    ].to_pylist()
    assert [row.approx_distinct for row in estimates] == pytest.approx(
        exact_counts, rel=0.03
    )


def test_target_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1.0, 1), (2.0, 2), (4.0, 3), (None, 9), (7.0, None), (inf, 5)]
    df = spark.createDataFrame(rows, "x double, y int").selectExpr(
        "*",
        "0.1D AS constant",
        "IF(y = 1, 1, NULL) AS lonely",
        "1 + y * 1e-12 AS faint",
    )
    result = correlation.target_correlation(df, "y", min_span=1e-9)
    assert collect_sorted_rows(result) == approx_rows(
        ("constant", 0, 0, 5, None),
        ("faint", 1, 0, 5, None),
        ("lonely", 5, 0, 1, None),
        ("x", 1, 1, 3, 0.981981),
    )


def test_correlation_matrix_matches_numpy_reference(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = np.random.default_rng(0)
    base = rng.normal(size=600)
    rare_mask = rng.random(600) < 0.05
    data = {
        "base": base,
        "far_from_zero": 1e9 + base + rng.normal(size=600),
        "rare": np.where(rare_mask, -base, nan),
        "never_beside_rare": np.where(rare_mask, nan, base**3),
        "constant_beside_rare": np.where(rare_mask, 0.1, 1e6 * base),
        "outlying_beside_rare": np.where(rare_mask, 1e8 + base, base),
        "partly_infinite": np.where(base > 1, inf, base**2),
    }
    df = session.createDataFrame(pd.DataFrame(data)).repartition(4)

    def compute_expected_row(a, b):
        finite_mask = np.isfinite(data[a]) & np.isfinite(data[b])
        x, y = data[a][finite_mask], data[b][finite_mask]
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        return (
            a,
            b,
            np.corrcoef(x, y)[0, 1] if has_variance else None,
            finite_mask.sum(),
        )

    expected = [compute_expected_row(a, b) for a in sorted(data) for b in sorted(data)]
    assert collect_sorted_rows(
        correlation.correlation_matrix(df, list(data))
    ) == approx_rows(*expected)
    assert collect_sorted_rows(
        correlation.redundant_pairs(df, list(data))
    ) == approx_rows(
        *((a, b, r, n) for a, b, r, n in expected if a < b and abs(r or 0) > 0.9)
    )


def test_histogram_bins_are_computed_per_class(spark):
    rows = [(0, 0.0), (0, 1.0), (0, None), (0, 4.0), (1, 3.0)]
    df = spark.createDataFrame(rows, "y int, x double")
    assert collect_sorted_rows(class_histograms(df, "y", ["x"], bins=2)) == [
        ("x", 0, 0, 0.0, 2.0, 2, 0.25),
        ("x", 0, 1, 2.0, 4.0, 2, 0.25),
        ("x", 1, 0, 2.5, 3.0, 0, 0.0),
        ("x", 1, 1, 3.0, 3.5, 1, 2.0),
    ]
