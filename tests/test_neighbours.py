"""Tests for nearest-neighbour search and SMOTE oversampling against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from riskweave.operators.neighbours import nearest_neighbours
from riskweave.operators.oversampling import synthetic_points
from riskweave.plans.features import compute_feature_sets
from riskweave.queries import balancing
from riskweave.sources.schemas import RAW_TABLES
from riskweave.sources.tables import read_tables
from tests.support import assert_same_table, collect_sorted_rows, run_sql

RNG = np.random.default_rng(0)
POINT_CLOUDS = {
    "uniform": RNG.random((900, 3)),
    "a third equal": np.vstack([np.full((300, 3), 0.5), RNG.random((600, 3))]),
    "on a grid": RNG.integers(0, 12, (900, 2)).astype(float),
    "wide and heavy-tailed": RNG.lognormal(size=(500, 30)) * 2.0 ** np.arange(30),
}


def make_points_df(spark, points):
    return spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, p array<double>"
    )


def pairwise_distances(points):
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def collect_validated_distances(neighbours_df, points):
    """Return distances by point and rank, asserting they are correct and pairs are unique."""
    rows = collect_sorted_rows(neighbours_df)
    ids, _, neighbour_ids, distances = map(np.array, zip(*rows, strict=True))
    assert len(set(zip(ids, neighbour_ids, strict=True))) == len(rows)
    np.testing.assert_allclose(
        distances, pairwise_distances(points)[ids, neighbour_ids]
    )
    return distances.reshape(len(points), -1)


def compute_recall(spark, points, **kwargs):
    """Return recall@5: the fraction of results no farther than the true fifth-nearest neighbour."""
    neighbours_df = nearest_neighbours(
        make_points_df(spark, points), "id", "p", **kwargs
    )
    distances = collect_validated_distances(neighbours_df, points)
    assert distances.shape == (len(points), 5)
    return np.mean(
        distances <= np.sort(pairwise_distances(points))[:, 4:5] * (1 + 1e-9)
    )


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_single_cell_search_is_exact(spark, cloud):
    points = POINT_CLOUDS[cloud]
    neighbours_df = nearest_neighbours(make_points_df(spark, points), "id", "p")
    expected = np.sort(pairwise_distances(points))[:, :5]
    np.testing.assert_allclose(
        collect_validated_distances(neighbours_df, points), expected
    )


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_multi_cell_search_has_high_recall(spark, cloud):
    assert compute_recall(spark, POINT_CLOUDS[cloud], points_per_cell=40) > 0.97


@pytest.mark.slow
def test_recall_on_minority_class_of_full_feature_set(spark, medium_tables):
    tables = read_tables(spark, medium_tables, RAW_TABLES)
    feature_set, _ = compute_feature_sets(tables, ["1.1"])["1.1"]
    minority_pdf = (
        feature_set.train.where("target = 1")
        .toArrow()
        .to_pandas()[feature_set.features]
    )
    points = np.nan_to_num(minority_pdf.to_numpy(float), posinf=0, neginf=0)
    assert len(points) > 16 * 40
    assert compute_recall(spark, points, points_per_cell=40) > 0.95


def test_tie_breaking_is_independent_of_row_order(spark):
    points_df = make_points_df(spark, POINT_CLOUDS["on a grid"])
    first, second = (
        nearest_neighbours(df, "id", "p", points_per_cell=40)
        for df in (points_df, points_df.repartition(3))
    )
    assert_same_table(first, second)


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_returns_all_other_points_when_fewer_than_k(spark, n_points):
    points_df = make_points_df(spark, np.zeros((n_points, 2)))
    assert nearest_neighbours(points_df, "id", "p").count() == n_points * (n_points - 1)
    assert synthetic_points(points_df, "id", "p", count=10).count() == (
        10 if n_points > 1 else 0
    )


def test_minority_oversampling_balances_classes(spark, awkward_tables):
    rating_cols = ["ext_source_1", "ext_source_2", "ext_source_3"]
    train_pdf = run_sql("SELECT * FROM application_train", awkward_tables).to_pandas()
    minority_pdf = train_pdf[train_pdf.target == 1].set_index("sk_id_curr")
    points = np.nan_to_num(minority_pdf[rating_cols].to_numpy(), posinf=0, neginf=0)
    distances = pairwise_distances(points)

    result = balancing.oversample_minority(spark, awkward_tables)
    synthetic_pdf = result.toPandas()
    base_idx, neighbour_idx = (
        minority_pdf.index.get_indexer(ids)
        for ids in (synthetic_pdf.base_id, synthetic_pdf.neighbour_id)
    )
    assert len(synthetic_pdf) == len(train_pdf) - 2 * len(minority_pdf)
    assert min(base_idx.min(), neighbour_idx.min()) >= 0
    assert np.ptp(np.bincount(base_idx, minlength=len(minority_pdf))) <= 1
    assert (
        distances[base_idx, neighbour_idx] <= np.sort(distances)[base_idx, 4] + 1e-12
    ).all()
    assert len(Counter(zip(base_idx, neighbour_idx, strict=True))) > 4 * len(
        minority_pdf
    )
    assert synthetic_pdf.u.between(
        0, 1
    ).all() and synthetic_pdf.u.mean() == pytest.approx(0.5, abs=0.04)
    interpolated = points[base_idx] + synthetic_pdf.u.to_numpy()[:, None] * (
        points[neighbour_idx] - points[base_idx]
    )
    np.testing.assert_allclose(synthetic_pdf[rating_cols], interpolated)
    assert_same_table(balancing.oversample_minority(spark, awkward_tables), result)

    neighbours_pdf = balancing.minority_neighbours(spark, awkward_tables).toPandas()
    row_idx = minority_pdf.index.get_indexer(neighbours_pdf.sk_id_curr)
    assert len(neighbours_pdf) == 5 * len(minority_pdf)
    expected = np.sort(distances)[row_idx, neighbours_pdf.neighbour_rank - 1]
    np.testing.assert_allclose(neighbours_pdf.distance, expected)
