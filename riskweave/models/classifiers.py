"""Classifier protocols for cross-validation, and baseline implementations."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import Protocol, runtime_checkable

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.concurrency import map_concurrently
from riskweave.functions.sql import quote_identifier
from riskweave.models.inputs import FEATURES, LABEL
from riskweave.models.matrices import map_matrix
from riskweave.models.newton import minimise_log_loss
from riskweave.operators.aggregate import aggregate
from riskweave.operators.folds import FOLD
from riskweave.operators.joins import LookupTable
from riskweave.operators.metrics import SCORE

# Small enough for a batch's terms to fit in the CPU cache.
_ROWS_PER_BATCH = 128


class FittedModel(Protocol):
    """A model that scores rows. Compatible with MLlib classification models."""

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Add either a `probability` vector or `score`, the positive-class probability."""


@runtime_checkable
class FormulaModel(Protocol):
    """A model defined by a column expression, so one scan can apply a different model per row."""

    def formula(self) -> Column:
        """Return an expression for the positive-class probability."""


class Classifier(Protocol):
    """An estimator trained on rows with `id` and `label` columns, such as an MLlib `Pipeline`."""

    def fit(self, dataset: DataFrame) -> FittedModel:
        """Fit a model to the dataset."""


def predict(model: FittedModel, df: DataFrame, output_column: str = SCORE) -> DataFrame:
    """Append the model's positive-class probability as `output_column`."""
    scored = model.transform(df)
    score = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else F.col(SCORE)
    )
    return scored.select(*map(quote_identifier, df.columns), score.alias(output_column))


def probability(offset: float, terms: Column) -> Column:
    """Return the sigmoid of `offset` plus the sum of the `terms` array."""
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(offset), lambda acc, term: acc + term))
    )


def additive_probability(
    offset: float, compute_terms: Callable[[np.ndarray], np.ndarray], arrays: Column
) -> Column:
    """Like `probability`, but compute the terms in NumPy from `arrays` stacked into a matrix."""

    def compute_log_odds(matrix: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, a cumulative sum is bitwise identical regardless of batching.
        batches = np.split(matrix, range(_ROWS_PER_BATCH, len(matrix), _ROWS_PER_BATCH))
        sums = (
            np.insert(compute_terms(batch), 0, offset, axis=1).cumsum(axis=1)
            for batch in batches
        )
        return np.concatenate([cumulative[:, -1].copy() for cumulative in sums])

    return 1 / (1 + F.exp(-map_matrix(compute_log_odds, arrays, "double")))


class ConstantModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts a constant score. Used as a fallback when the training data has a single class."""

    constant = Param(Params._dummy(), "constant", "the score of every row")

    def __init__(self, constant: float = 0.5) -> None:
        super().__init__()
        self.set(self.constant, float(constant))

    def formula(self) -> Column:
        return F.lit(self.getOrDefault(self.constant))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(SCORE, self.formula())


@dataclass(frozen=True)
class PenalisedLogistic:
    """Logistic regression that minimises summed log loss plus `||weights||^2 / (2 c)`.

    The L2 penalty applies to the weights of the unscaled features, and not to the intercept.

    Attributes:
        tolerance: Fitting stops when the loss is within this relative tolerance of its minimum.
    """

    c: float = 1.0
    tolerance: float = 1e-11

    def fit(self, dataset: DataFrame) -> LogisticModel:
        """Fit with Newton's method, whose iteration count is independent of feature scaling.

        MLlib's quasi-Newton solver needs thousands of passes when feature scales differ widely.
        """
        return self._fit_subsets(dataset, [F.lit(True)])[0]

    def fit_folds(self, df: DataFrame, folds: Sequence[int]) -> list[LogisticModel]:
        """Fit one model per given fold, holding that fold out.

        As many fits as possible share each data pass without leaving cores idle. The grouping
        does not affect the results.
        """
        spark = df.sparkSession
        partitions_per_core = (
            df.rdd.getNumPartitions() / spark.sparkContext.defaultParallelism
        )
        group_size = max(math.floor(len(folds) * partitions_per_core), 1)
        groups = batched((F.col(FOLD) != fold for fold in folds), group_size)
        return list(
            chain(*map_concurrently(spark, lambda g: self._fit_subsets(df, g), groups))
        )

    def _fit_subsets(
        self, df: DataFrame, filters: Sequence[Column]
    ) -> list[LogisticModel]:
        return [
            LogisticModel(float(coefs[0]), coefs[1:].tolist(), n_passes, gap)
            for coefs, n_passes, gap in minimise_log_loss(
                df, filters, 1 / self.c, self.tolerance
            )
        ]


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model.

    Attributes:
        n_passes: Number of passes over the training data.
        loss_gap: Newton estimate of how far the summed loss is above its minimum.
    """

    intercept: float
    weights: list[float]
    n_passes: int
    loss_gap: float

    def formula(self) -> Column:
        """Return an expression for the positive-class probability."""
        weights = np.array(self.weights)
        features = vector_to_array(FEATURES)
        return additive_probability(
            self.intercept, lambda matrix: matrix * weights, features
        )

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Add the `score` column."""
        return dataset.withColumn(SCORE, self.formula())


@dataclass(frozen=True)
class EventRate:
    """Predicts the mean training label per category, treating null as its own category."""

    column: str

    def fit(self, dataset: DataFrame) -> EventRateModel:
        """Count rows and events per category."""
        aggregations = {"_events": f"sum({LABEL})", "_rows": "count(*)"}
        counts = LookupTable.of(
            aggregate(dataset, [self.column], aggregations), [self.column]
        )
        overall_rate = counts.rows.selectExpr("sum(_events) / sum(_rows)").first()[0]
        return EventRateModel(counts, overall_rate)


@dataclass(frozen=True)
class EventRateModel:
    """Per-category counts, with the overall event rate as a fallback for unseen categories."""

    counts: LookupTable
    overall_rate: float

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Add the `score` column."""
        rate = F.coalesce(F.col("_events") / F.col("_rows"), F.lit(self.overall_rate))
        return (
            self.counts.join(dataset).withColumn(SCORE, rate).drop("_events", "_rows")
        )
