"""Gaussian naive Bayes for a binary (0/1) label.

MLlib's implementation computes variance as the difference of two large sums. The rounding error
affects the scores when a feature is constant within a class, which is common after imputation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalar import finite_or
from riskweave.models.classifiers import additive_probability
from riskweave.models.inputs import FEATURES, LABEL
from riskweave.operators.aggregate import aggregate
from riskweave.operators.columns import VALUES, explode_values
from riskweave.operators.folds import FOLD
from riskweave.operators.metrics import SCORE

# Fraction of the largest feature variance (pooled over both classes) added to every variance.
VARIANCE_SMOOTHING = 1e-9


class _ClassMoments(NamedTuple):
    """Per-feature count, mean and sum of squared deviations for one class in one fold."""

    fold: int
    label: int
    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray


class GaussianBayes(Estimator):
    """Estimates each class's prior, feature means and population variances in a single pass."""

    def _fit(self, dataset: DataFrame) -> GaussianBayesModel:
        return _model_from_moments(_compute_moments(dataset.withColumn(FOLD, F.lit(0))))

    def fit_folds(
        self, df: DataFrame, folds: Iterable[int]
    ) -> list[GaussianBayesModel]:
        """Fit one model per held-out fold, sharing a single pass over the data."""
        moments = _compute_moments(df)
        return [_model_from_moments(_exclude_fold(fold, moments)) for fold in folds]

    def fit_mean_filled_folds(
        self, df: DataFrame, folds: Iterable[int]
    ) -> list[GaussianBayesModel]:
        """Like `fit_folds`, but each model imputes missing `values` with its training means.

        A feature's missing entries all get the same value, so the pass only needs to count them.
        """
        finite, missing = _compute_finite_and_missing_moments(df)

        def fit_fold(fold: int) -> GaussianBayesModel:
            counts, means, _ = _pool_moments(_exclude_fold(fold, finite))
            imputed = [*finite, *(group._replace(means=means) for group in missing)]
            model = _model_from_moments(_exclude_fold(fold, imputed))
            model.set(model.fills, np.where(counts > 0, means, None).tolist())
            return model

        return [fit_fold(fold) for fold in folds]


def _compute_moments(df: DataFrame) -> list[_ClassMoments]:
    summary = Summarizer.metrics("count", "mean", "variance").summary(F.col(FEATURES))
    return [
        _ClassMoments(
            fold,
            label,
            np.full(len(mean), n),
            mean.toArray(),
            (n - 1) * variance.toArray(),
        )
        for fold, label, (n, mean, variance) in sorted(
            df.groupBy(FOLD, LABEL).agg(summary).collect()
        )
    ]


def _compute_finite_and_missing_moments(
    df: DataFrame,
) -> tuple[list[_ClassMoments], list[_ClassMoments]]:
    """Compute separate moments for finite and null or non-finite `values` (treated as 0)."""
    exploded = explode_values(df.filter(F.col(FOLD).isNotNull()), [FOLD, LABEL])
    value = finite_or("value")
    agg_exprs = {
        "n_gaps": f"count(*) - count({value})",
        "n_finite": f"count({value})",
        # Rounding error in avg() would give a constant feature nonzero between-group variance.
        "mean": f"coalesce(IF(var_pop({value}) = 0, max({value}), avg({value})), 0D)",
        "squares": f"coalesce(var_pop({value}) * count({value}), 0D)",
    }
    groups: dict[tuple[int, int], list] = {}
    for row in sorted(
        aggregate(exploded, [FOLD, LABEL, "position"], agg_exprs).collect()
    ):
        groups.setdefault(row[:2], []).append(row[3:])
    finite, missing = [], []
    for key, feature_stats in groups.items():
        n_missing, *moments = np.array(feature_stats, float).T
        finite.append(_ClassMoments(*key, *moments))
        missing.append(
            _ClassMoments(
                *key, n_missing, np.zeros_like(n_missing), np.zeros_like(n_missing)
            )
        )
    return finite, missing


def _exclude_fold(fold: int, moments: Iterable[_ClassMoments]) -> list[_ClassMoments]:
    return [group for group in moments if group.fold != fold]


def _pool_moments(
    moments: Iterable[_ClassMoments],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Combine per-group moments into overall counts, means and population variances."""
    _, _, counts, means, sum_squares = map(np.array, zip(*moments, strict=True))
    divisors = np.maximum(counts.sum(axis=0), 1)
    # Shift by the first non-empty group's mean so a constant feature has a variance of exactly 0.
    shift = means[(counts > 0).argmax(axis=0), np.arange(means.shape[1])]
    mean = shift + (counts * (means - shift)).sum(axis=0) / divisors
    sum_squares = (sum_squares + counts * (means - mean) ** 2).sum(axis=0)
    return counts.sum(axis=0), mean, sum_squares / divisors


def _model_from_moments(moments: Sequence[_ClassMoments]) -> GaussianBayesModel:
    class_stats = [
        _pool_moments(group for group in moments if group.label == label)
        for label in (0, 1)
    ]
    counts, means, variances = map(np.array, zip(*class_stats, strict=True))
    # If all features are constant, any shared variance reduces the score to the class prior.
    variances += VARIANCE_SMOOTHING * _pool_moments(moments)[2].max(initial=0.0) or 1.0
    offset = (
        np.log(counts[1, 0] / counts[0, 0])
        + np.log(variances[0] / variances[1]).sum() / 2
    )

    model = GaussianBayesModel()
    model.set(model.offset, float(offset))
    model.set(model.normals, np.stack([means.T, variances.T], axis=2).tolist())
    return model


class GaussianBayesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds `score`, the posterior probability of label 1."""

    offset = Param(
        Params._dummy(), "offset", "the part of the log odds that all rows share"
    )
    normals = Param(
        Params._dummy(), "normals", "mean and variance per feature and class"
    )
    fills = Param(
        Params._dummy(), "fills", "each feature's value in gaps, or None to ignore it"
    )

    def formula(self) -> Column:
        """Build the score expression from `features`, or from raw `values` if `fills` is set."""
        means, variances = np.array(self.getOrDefault(self.normals)).T.copy()
        fill_values = (
            np.array(self.getOrDefault(self.fills), float)
            if self.isSet(self.fills)
            else None
        )

        def compute_log_odds_terms(batch: np.ndarray) -> np.ndarray:
            if fill_values is not None:
                # An ignored feature was 0 in both classes during training, so 0 is neutral.
                is_used = ~np.isnan(fill_values)
                batch = np.where(
                    np.isfinite(batch) & is_used,
                    batch,
                    np.where(is_used, fill_values, 0),
                )
            nll_terms = [
                (batch - means[label]) ** 2 / (2 * variances[label]) for label in (0, 1)
            ]
            return nll_terms[0] - nll_terms[1]

        features_col = (
            vector_to_array(FEATURES) if fill_values is None else F.col(VALUES)
        )
        return additive_probability(
            self.getOrDefault(self.offset), compute_log_odds_terms, features_col
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(SCORE, self.formula())
