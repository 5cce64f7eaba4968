"""K-fold cross-validation with out-of-fold training scores and fold-averaged test scores."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.concurrency import map_concurrently
from riskweave.functions.sql import quote_identifier
from riskweave.models.classifiers import (
    Classifier,
    ConstantModel,
    FittedModel,
    FormulaModel,
    predict,
)
from riskweave.models.inputs import ID, LABEL
from riskweave.operators.columns import union_all
from riskweave.operators.folds import FOLD, N_FOLDS, fold_by_id
from riskweave.operators.metrics import SCORE, roc_auc
from riskweave.operators.rows import SPLIT, split_train_test, union_train_test
from riskweave.storage import checkpoint

# About 128 MB of doubles. Tree learners shuffle a set of histograms per partition and level,
# so the overhead of small partitions outweighs the extra parallelism.
_NUMBERS_PER_PARTITION = 2**24


@dataclass(frozen=True)
class Folds:
    """Training data with `id`, `label` and `fold` columns, reusable across classifiers.

    Attributes:
        key: Original name of the id column, restored in the results.
        label: Original name of the label column, restored in the results.
        class_counts: Row count per fold and label.
    """

    rows: DataFrame
    key: str
    label: str
    k: int
    class_counts: Mapping[tuple[int, int], int]

    @classmethod
    def of(cls, train_df: DataFrame, key: str, label: str, k: int = N_FOLDS) -> Folds:
        """Split the rows into k contiguous folds by ascending key.

        Only ids and labels are read here. `laid_out` checkpoints the rows in their final form.

        Raises:
            ValueError: If a label is neither 0 nor 1.
        """
        df = train_df.withColumnsRenamed({key: ID, label: LABEL})
        labels = checkpoint(df.select(ID, LABEL))
        fold = fold_by_id(labels, ID, k)
        valid_label = F.expr(f"IF({LABEL} IN (0, 1), {LABEL}, NULL)")
        counts = labels.groupBy(fold, valid_label).count().collect()
        class_counts = {
            (fold_index, value): count for fold_index, value, count in counts
        }
        if any(value is None for _, value in class_counts):
            raise ValueError(f"every {label} must be 0 or 1")
        return cls(df.withColumn(FOLD, fold), key, label, k, class_counts)

    @property
    def n_rows(self) -> int:
        """Total row count across all folds."""
        return sum(self.class_counts.values())

    def transformed(self, transform: Callable[[DataFrame], DataFrame]) -> Folds:
        """Return a copy with a stateless, row-wise transformation applied."""
        return replace(self, rows=transform(self.rows))

    def laid_out(self, n_features: int) -> Folds:
        """Return a copy with the rows partitioned and sorted by `lay_out`, then checkpointed."""
        return replace(
            self, rows=checkpoint(lay_out(self.rows, self.n_rows, n_features))
        )

    def fitting_classes(self, fold: int) -> set[int]:
        """Return the distinct training labels when `fold` is held out."""
        return {value for other_fold, value in self.class_counts if other_fold != fold}


@dataclass(frozen=True)
class CrossValidation:
    """The results of a cross-validation run.

    Attributes:
        models: One model per held-out fold. No model is refitted on the full training set.
        scores: Key, `test`, label, `fold` and `score`. Label and fold are null for test rows.
        auc: The ROC AUC of the pooled out-of-fold scores.
        fold_aucs: The ROC AUC within each fold.
    """

    models: Sequence[FittedModel]
    scores: DataFrame
    auc: float | None
    fold_aucs: Sequence[float | None]

    @property
    def out_of_fold(self) -> DataFrame:
        """Out-of-fold scores for the training rows."""
        return split_train_test(self.scores)[0]

    @property
    def test(self) -> DataFrame:
        """Fold-averaged scores for the test rows."""
        return split_train_test(self.scores)[1]


def lay_out(df: DataFrame, n_rows: int, n_features: int) -> DataFrame:
    """Repartition and sort within partitions by id, so that seeded training is reproducible."""
    n_partitions = max(math.ceil(n_rows * n_features / _NUMBERS_PER_PARTITION), 2)
    return df.repartition(n_partitions, ID).sortWithinPartitions(ID)


def fit_fold_models(classifier: Classifier, folds: Folds) -> list[FittedModel]:
    """Concurrently fit one model per fold, each trained on the remaining folds.

    A classifier can implement `fit_folds(df, folds)` to share work across folds.
    """

    def fit_fold(fold: int) -> FittedModel:
        estimator = (
            classifier.copy() if isinstance(classifier, Estimator) else classifier
        )
        return estimator.fit(folds.rows.filter(f"{FOLD} != {fold}").drop(FOLD))

    trainable_folds = [
        fold for fold in range(folds.k) if len(folds.fitting_classes(fold)) == 2
    ]
    if hasattr(classifier, "fit_folds"):
        models = iter(classifier.fit_folds(folds.rows, trainable_folds))
    else:
        models = iter(
            map_concurrently(folds.rows.sparkSession, fit_fold, trainable_folds)
        )
    return [
        (
            next(models)
            if fold in trainable_folds
            else ConstantModel(*folds.fitting_classes(fold))
        )
        for fold in range(folds.k)
    ]


def out_of_fold_predict(models: Sequence[FittedModel], df: DataFrame) -> DataFrame:
    """Add `score` to each training row, using the model that held out its fold."""
    if all(isinstance(model, FormulaModel) for model in models):
        scores = (
            F.when(F.col(FOLD) == fold, model.formula())
            for fold, model in enumerate(models)
        )
        return df.withColumn(SCORE, F.coalesce(*scores))
    return union_all(
        predict(model, df.filter(f"{FOLD} = {fold}"))
        for fold, model in enumerate(models)
    )


def fold_average_predict(models: Sequence[FittedModel], df: DataFrame) -> DataFrame:
    """Add `score`, averaged over all models. Requires no shuffle and supports streaming input."""
    score_columns = [f"_score_{fold}" for fold in range(len(models))]
    for model, column in zip(models, score_columns, strict=True):
        df = predict(model, df, column)
    return df.selectExpr(
        "*", f"({' + '.join(score_columns)}) / {len(score_columns)} AS {SCORE}"
    ).drop(*score_columns)


def cross_validate(
    classifier: Classifier, folds: Folds, test_df: DataFrame | None = None
) -> CrossValidation:
    """Cross-validate a classifier. A fold's labels never leak into its own scores."""
    models = fit_fold_models(classifier, folds)
    train_scores = out_of_fold_predict(models, folds.rows).select(
        ID, LABEL, FOLD, SCORE
    )
    if test_df is None:
        test_scores = train_scores.limit(0)
    else:
        test_scores = fold_average_predict(
            models, test_df.withColumnRenamed(folds.key, ID)
        )
    scores = checkpoint(
        union_train_test(train_scores, test_scores.select(ID, SCORE)).selectExpr(
            f"{ID} AS {quote_identifier(folds.key)}",
            SPLIT,
            f"{LABEL} AS {quote_identifier(folds.label)}",
            FOLD,
            SCORE,
        )
    )
    # Emit each training row twice: once for its fold's AUC, once for the pooled AUC (null scope).
    scoped_df = split_train_test(scores)[0].selectExpr(
        "*", f"explode(array({FOLD}, NULL)) AS _scope"
    )
    auc_rows = roc_auc(scoped_df, folds.label, by=["_scope"]).collect()
    aucs = {row["_scope"]: row.auc for row in auc_rows}
    return CrossValidation(
        models, scores, aucs.get(None), [aucs.get(f) for f in range(folds.k)]
    )
