"""Tests for exact and approximate ROC AUC."""

from math import nan

import numpy as np
import pandas as pd
import pytest

from riskweave.operators.metrics import approx_roc_auc, roc_auc
from tests.support import pairwise_auc, collect_sorted_rows


@pytest.fixture(scope="module")
def scores():
    """Return several score distributions derived from the same noisy signal."""
    rng = np.random.default_rng(0)
    labels = (rng.random(1500) < 0.2).astype(int)
    signal = labels + rng.normal(size=1500)
    distributions = {
        "smooth": 1 / (1 + np.exp(-signal)),
        "tied": np.round(signal).clip(0, 2) / 2,
        "at_the_ends": 1 / (1 + np.exp(-100 * signal)),
        "narrow": 0.3 + 1e-9 * signal,
        "margins": 10 * signal,
    }
    return pd.concat(
        pd.DataFrame({"shape": k, "y": labels, "score": v})
        for k, v in distributions.items()
    )


@pytest.mark.parametrize("measure", [roc_auc, approx_roc_auc])
@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], (2, 2, 0.875)),
        ([(1, None), (0, nan), (None, -0.0)], (1, 2, 0.5)),
        ([(1, 0.3)], (1, 0, None)),
        ([], (0, 0, None)),
    ],
    ids=["ties", "missing", "one class", "empty"],
)
def test_auc_matches_known_values(spark, measure, rows, expected):
    assert collect_sorted_rows(
        measure(spark.createDataFrame(rows, "y int, score double"), "y")
    ) == [expected]


@pytest.mark.parametrize(
    ("measure", "error"), [(roc_auc, 1e-12), (approx_roc_auc, 0.005)]
)
def test_grouped_auc_matches_pairwise_reference(unmerged_spark, scores, measure, error):
    single_class_pdf = pd.DataFrame({"shape": ["one class"], "y": [1], "score": [0.5]})
    df = unmerged_spark.createDataFrame(pd.concat([scores, single_class_pdf]))
    expected = {
        shape: pairwise_auc(g.y, g.score) for shape, g in scores.groupby("shape")
    }
    actual = dict(collect_sorted_rows(measure(df, "y", by=["shape"]), "shape", "auc"))
    assert actual == pytest.approx(expected | {"one class": None}, abs=error)
