"""Tests for feature drift, feature build reports, control totals and sentinel cleanup."""

import json
from math import inf, nan

import numpy as np
import pytest

from riskweave.operators.columns import pack_values
from riskweave.operators.drift import distribution_drift
from riskweave.operators.profile import compute_control_totals
from riskweave.queries import deliveries, features, preparation, single_steps
from riskweave.sources.tables import write_table
from tests.support import approx_rows, collect_sorted_rows


def test_drift_matches_hand_computed_values(spark):
    columns = {
        "plain": ([1.0, 2.0, 2.0, 4.0], [2.0, 5.0]),
        "close": ([1e6, 1e6, 1e6, 1e6], [1e6 + 1e-4, 1e6 + 2e-4]),
        "ends": ([-inf, -inf, inf, nan], [0.0, inf]),
        "absent": ([1.0, None, None, None], [None, None]),
    }
    rows = zip(
        [0] * 4 + [1] * 2,
        *(train + test for train, test in columns.values()),
        strict=True,
    )
    df = spark.createDataFrame(
        rows, f"test int, {', '.join(f'{c} double' for c in columns)}"
    )
    drift_df = distribution_drift(
        pack_values(df, [*columns], keep=["test"]), [*columns]
    )
    assert collect_sorted_rows(drift_df) == approx_rows(
        ("absent", 1, 0, 0.75, 1, None),
        ("close", 4, 2, 0, 0, 0),
        ("ends", 3, 2, 0.25, 0, 2 / 3),
        ("plain", 4, 2, 0, 0, 0.5),
    )


def test_drift_matches_ks_statistic_across_range_partitions(unmerged_spark):
    rng = np.random.default_rng(0)
    train = np.sort(rng.normal(size=900).round(2))
    test = np.sort(rng.normal(0.3, size=200))
    rows = [
        (is_test, [float(x)])
        for is_test, values in enumerate((train, test))
        for x in values
    ]
    df = unmerged_spark.createDataFrame(rows, "test int, values array<double>")
    ecdfs = [
        np.searchsorted(v, [*train, *test], "right") / len(v) for v in (train, test)
    ]
    (result,) = distribution_drift(df, ["x"]).collect()
    assert result.distance == pytest.approx(np.abs(ecdfs[0] - ecdfs[1]).max())


@pytest.mark.slow
def test_build_and_drift_reports_cover_all_features(spark, tiny_tables, tmp_path):
    blocks_pdf = features.feature_build_report(
        spark, tiny_tables, str(tmp_path)
    ).toPandas()
    build_report = json.loads((tmp_path / "1.4-features.json").read_text())
    assert (
        " ".join(blocks_pdf.block)
        == "application installment card bureau cash previous"
    )
    assert (
        list(blocks_pdf.n_added[:3]) == [148, 45, 149]
        and blocks_pdf.n_columns.iloc[-1] == 629
    )
    assert (
        blocks_pdf.n_integer + blocks_pdf.n_float
        == blocks_pdf.n_added - blocks_pdf.n_dropped
    ).all()
    assert blocks_pdf.n_kept.sum() == build_report["n_columns"]
    assert set(",".join(blocks_pdf.dropped_columns).split(",")) - {""} == set(
        build_report["dropped_columns"]
    )

    drift_pdf = (
        features.feature_drift(spark, tiny_tables).toPandas().set_index("column_name")
    )
    assert len(drift_pdf) == 626 and drift_pdf.distance.dropna().between(0, 1).all()
    assert drift_pdf.train_null_share["device_age_months"] == 1


def test_control_totals_reflect_magnitudes_and_row_order(spark):
    rows = [(1, -2.0, " é"), (2, inf, None), (3, None, "abc")]
    df = spark.createDataFrame(rows, "place long, x double, t string")
    assert collect_sorted_rows(compute_control_totals(df, "place")) == [
        ("place", 3, 0, 0, 6, 14),
        ("t", 3, 1, 0, 5, 11),
        ("x", 3, 1, 1, 2, 2),
    ]


def test_replaces_all_five_application_sentinels_with_null(spark, tmp_path):
    schema = """code_gender string, organization_type string, name_family_status string,
        days_employed int, days_last_phone_change int, days_birth int"""
    valid_row = ("Unknown", "xna", "XNA", 0, 365243, 0)
    rows = [("XNA", "XNA", "Unknown", 365243, 0, 365243), valid_row]
    write_table(spark.createDataFrame(rows, schema), str(tmp_path), "application_train")
    cleaned_df = single_steps.applications_without_placeholders(spark, str(tmp_path))
    assert collect_sorted_rows(cleaned_df) == [
        (None, None, None, None, None, 365243),
        valid_row,
    ]
