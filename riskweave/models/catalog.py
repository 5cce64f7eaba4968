"""Catalog of named default-risk models and their hyperparameters."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from riskweave.concurrency import map_concurrently
from riskweave.models.bayes import GaussianBayes
from riskweave.models.boosting import Boosting
from riskweave.models.classifiers import FittedModel, PenalisedLogistic
from riskweave.models.inputs import (
    FEATURES,
    LABEL,
    Imputer,
    MeanImputer,
    impute_extremes,
    impute_zeros,
)
from riskweave.operators.folds import FOLD
from riskweave.operators.metrics import SCORE
from riskweave.operators.sampling import DEFAULT_SEED
from riskweave.storage import checkpoint

# MLlib allows up to 30, but on large tables a tree that deep exceeds a single machine's memory.
FOREST_DEPTH = 12
# Beyond this many concurrent tasks per core, fitting more folds in parallel gives no speedup.
_TASKS_PER_CORE = 8
# The equivalent limit for the longer tasks on coalesced partitions.
_LONG_TASKS_PER_CORE = 2
# Minimum row count for coalescing, and the minimum number of partitions to coalesce to.
_MANY_ROWS, _FEW_PARTITIONS = 2**17, 4
# Target rows in a coalesced partition for each possible node in the forest.
_ROWS_PER_NODE = 4


@dataclass(frozen=True)
class Forest:
    """A random forest that considers sqrt(n_features) random features at each split.

    Attributes:
        bootstrap: Whether to train each tree on a bootstrap sample instead of all rows.
        fill_means: Whether to first impute missing values with the training means.
    """

    trees: int = 100
    bootstrap: bool = True
    max_depth: int = FOREST_DEPTH
    min_leaf_rows: int = 1
    bins: int = 32
    fill_means: bool = False
    seed: int = DEFAULT_SEED

    def fit(self, dataset: DataFrame) -> FittedModel:
        """Fit regression trees to the 0/1 label, so each leaf holds the positive class fraction.

        The splits match those chosen by Gini impurity. MLlib's classification trees would merge
        leaves with the same majority class, which prunes most of the tree on imbalanced data.
        """
        forest = RandomForestRegressor(
            predictionCol=SCORE,
            numTrees=self.trees,
            bootstrap=self.bootstrap,
            featureSubsetStrategy="sqrt",
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
        )
        return _fit(forest, dataset, self.fill_means)

    def fit_folds(self, df: DataFrame, folds: Sequence[int]) -> list[FittedModel]:
        """Fit one model per held-out fold, with just enough concurrency to keep the cores busy.

        MLlib caches its own copy of each training set and scans it at every tree level. On a large
        table, fitting all folds at once would make these copies evict each other from memory.
        """
        spark = df.sparkSession
        n_partitions = max(df.rdd.getNumPartitions(), 1)
        n_cores = spark.sparkContext.defaultParallelism
        concurrency = _TASKS_PER_CORE * n_cores / n_partitions
        if (
            target_partitions := self._partitions(df.count(), n_partitions)
        ) < n_partitions:
            df = df.coalesce(target_partitions)
            concurrency = max(
                concurrency, _LONG_TASKS_PER_CORE * n_cores / target_partitions
            )
        train_dfs = [df.filter(f"{FOLD} != {fold}").drop(FOLD) for fold in folds]
        return map_concurrently(spark, self.fit, train_dfs, math.ceil(concurrency))

    def _partitions(self, n_rows: int, n_partitions: int) -> int:
        """Choose the number of partitions for training, independent of cluster size.

        Each partition shuffles a histogram for every node of every tree, however few of its rows
        reach the node. Only in large partitions is that cheaper than processing the rows.
        """
        if n_rows < _MANY_ROWS:
            return n_partitions
        rows_per_partition = _ROWS_PER_NODE * self.trees * 2**self.max_depth
        return min(
            max(math.ceil(n_rows / rows_per_partition), _FEW_PARTITIONS), n_partitions
        )


@dataclass(frozen=True)
class NaiveBayes:
    """Gaussian naive Bayes, optionally imputing missing values with the training means."""

    fill_means: bool = False

    def fit(self, dataset: DataFrame) -> FittedModel:
        """Estimate priors, means and variances in a single pass."""
        return _fit(GaussianBayes(), dataset, self.fill_means)

    def fit_folds(self, df: DataFrame, folds: Sequence[int]) -> list[FittedModel]:
        """Fit one model per held-out fold in a single pass, even with per-fold imputation."""
        if self.fill_means:
            return GaussianBayes().fit_mean_filled_folds(df, folds)
        return GaussianBayes().fit_folds(df, folds)


@dataclass(frozen=True)
class ModelSpec:
    """A classifier and, unless it does its own imputation, an imputer run once for all folds."""

    classifier: Boosting | Forest | NaiveBayes | PenalisedLogistic
    fill: Imputer | None = None


# Tuned hyperparameters. MLlib limits depth, not leaf count: depth 5 keeps a tree within 34 leaves.
_DEEP_BOOSTING = Boosting(
    learning_rate=0.02,
    max_depth=5,
    min_leaf_rows=158,
    min_gain=0.0222415,
    l2=0.0735294,
    row_share=0.8715623,
    column_share=0.9497036,
    patience=200,
    trees_per_pass=25,
)
_WEIGHTED_BOOSTING = Boosting(
    learning_rate=0.1,
    max_depth=4,
    min_leaf_rows=20,
    row_share=0.8,
    column_share=0.8,
    positive_weight=2.5,
    patience=50,
    trees_per_pass=5,
)

MODELS = {
    "deep_boosting": ModelSpec(_DEEP_BOOSTING, impute_extremes),
    "weighted_boosting": ModelSpec(_WEIGHTED_BOOSTING, impute_extremes),
    "oversampled_boosting": ModelSpec(
        replace(_DEEP_BOOSTING, oversample=True), impute_zeros
    ),
    "random_forest": ModelSpec(Forest(trees=100), impute_zeros),
    "extra_trees": ModelSpec(Forest(trees=10, bootstrap=False), impute_zeros),
    "naive_bayes": ModelSpec(NaiveBayes(), impute_zeros),
    "logistic_regression": ModelSpec(PenalisedLogistic(c=0.001), impute_zeros),
    "imputed_forest": ModelSpec(Forest(trees=50, fill_means=True)),
    "imputed_naive_bayes": ModelSpec(NaiveBayes(fill_means=True)),
}

# Default base models, whose predicted probabilities feed the stacking model.
BASE_MODELS = (
    "deep_boosting",
    "weighted_boosting",
    "random_forest",
    "extra_trees",
    "naive_bayes",
    "logistic_regression",
)


def configure_model(
    name: str, overrides: Mapping[str, Any] | None = None, seed: int = DEFAULT_SEED
) -> ModelSpec:
    """Return the named model's spec with `overrides` applied, seeded if it accepts a seed."""
    if name not in MODELS:
        raise ValueError(f"unknown model {name!r}; choose from {', '.join(MODELS)}")
    spec = MODELS[name]
    valid_keys = [field.name for field in fields(spec.classifier)]
    params = ({"seed": seed} if "seed" in valid_keys else {}) | dict(overrides or {})
    unknown_keys = set(params).difference(valid_keys)
    if unknown_keys:
        raise ValueError(
            f"{name} has no settings {sorted(unknown_keys)}; it has {', '.join(valid_keys)}"
        )
    return replace(spec, classifier=replace(spec.classifier, **params))


def _fit(estimator: Estimator, dataset: DataFrame, fill_means: bool) -> FittedModel:
    """Fit the estimator, optionally after mean imputation.

    The imputed data is checkpointed because MLlib scans its input many times.
    """
    if not fill_means:
        return estimator.fit(dataset)
    imputer = MeanImputer().fit(dataset)
    imputed_df = checkpoint(imputer.transform(dataset).select(LABEL, FEATURES))
    return PipelineModel([imputer, estimator.fit(imputed_df)])
