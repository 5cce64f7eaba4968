"""Gradient boosting on MLlib regression trees, with early stopping on validation ROC AUC.

Each round fits one tree to the Newton step of the log loss, starting from the current ensemble's
log odds. Each tree is trained only once, and each round is evaluated only once.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.models.classifiers import probability
from riskweave.models.inputs import FEATURES, ID, LABEL
from riskweave.models.trees import (
    TOTAL,
    Tree,
    add_tree_predictions,
    read_trees,
    running_margins,
)
from riskweave.operators.columns import union_with_source
from riskweave.operators.metrics import SCORE, roc_auc_by_position
from riskweave.operators.oversampling import oversample_minority
from riskweave.operators.sampling import DEFAULT_SEED, uniform
from riskweave.storage import checkpoint

MAX_ROUNDS = 10_000
PATIENCE, LIMIT = "patience", "limit"

_TRAIN, _VALIDATION = "train", "validation"
_ROUNDS_PER_EVALUATION = 256
_MIN_HESSIAN = 1e-9
_NEWTON_STEP, _WEIGHT = "newton_step", "weight"
# Number of passes to chain before restarting from the base DataFrame to truncate lineage.
_CHAINED_PASSES = 8

# Histogram memory per job, in MB: MLlib's default, and a size that fits in the CPU cache.
_LEVEL_MB, _CACHE_MB = 256, 4
# A tree level with fewer nodes, or fewer rows per node and partition, is fastest as a single job.
_MANY_NODES, _MANY_ROWS = 64, 512


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted boosting model that predicts using the trees up to its best round.

    Attributes:
        offset: Initial log odds, before any tree is added.
        trees: One tree per round, up to the round at which training stopped.
        aucs: Validation ROC AUC after each round.
        train_aucs: Training ROC AUC after each round, or empty if it was not evaluated.
        best_round: First round (1-based) with the highest validation AUC.
        stopped_by: `PATIENCE` or `LIMIT`.
    """

    offset: float
    trees: Sequence[Tree]
    aucs: Sequence[float | None]
    train_aucs: Sequence[float | None]
    best_round: int
    stopped_by: str

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Add a `score` column using the trees up to the best round."""
        return dataset.withColumn(
            SCORE, _probability(self.offset, self.trees[: self.best_round])
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting with early stopping.

    Attributes:
        min_gain: Minimum split gain, summed over the root node's rows. MLlib applies its threshold
            to gain per unit weight, so smaller nodes need proportionally less.
        l2: L2 penalty on leaf values.
        row_share: Fraction of rows sampled for each tree.
        column_share: Fraction of features considered at each split.
        positive_weight: Sample weight for rows with label 1.
        patience: Stop after this many rounds without a strict improvement in AUC.
        holdout_share: Fraction of the training data that `fit` holds out for validation.
        oversample: Whether to balance the training classes with synthetic rows.
        bins: Maximum number of bins per feature.
        trees_per_pass: Number of consecutive trees trained on the same gradients in shared scans
            of the data, each on its own sample. At a low learning rate the gradients barely
            change between rounds. Keep `trees_per_pass * learning_rate` at or below 0.5.
        measure_train: Whether to also evaluate AUC on the training data.
    """

    learning_rate: float = 0.1
    max_depth: int = 4
    min_leaf_rows: int = 20
    min_gain: float = 0.0
    l2: float = 1.0
    row_share: float = 1.0
    column_share: float = 1.0
    positive_weight: float = 1.0
    round_limit: int = MAX_ROUNDS
    patience: int = 50
    holdout_share: float = 0.2
    oversample: bool = False
    bins: int = 32
    trees_per_pass: int = 1
    measure_train: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            not 1 <= self.round_limit <= MAX_ROUNDS
            or min(self.patience, self.trees_per_pass) < 1
        ):
            raise ValueError(
                f"round_limit must be 1 to {MAX_ROUNDS}, patience and trees_per_pass at least 1"
            )

    def fit(self, dataset: DataFrame) -> BoostedTrees:
        """Fit with early stopping on a holdout from `dataset`, never on the rows to be scored."""
        is_holdout = F.expr(uniform(self.seed, ID)) <= self.holdout_share
        return self.fit_and_stop(
            dataset.filter(~is_holdout), dataset.filter(is_holdout)
        )

    def fit_and_stop(self, train: DataFrame, validation: DataFrame) -> BoostedTrees:
        """Fit on `train` until `validation` AUC stops improving or the round limit is reached.

        Early stopping cannot trigger until `patience` rounds after the current best, so evaluation
        of the new rounds is deferred until then and batched into one job.
        """
        eval_sets = {_VALIDATION: validation} | (
            {_TRAIN: train} if self.measure_train else {}
        )
        row_counts = {name: df.count() for name, df in eval_sets.items()}
        fit_df = self._balanced(train) if self.oversample else train
        n_positive, n_rows = fit_df.agg(
            F.count_if(F.col(LABEL) == 1), F.count("*")
        ).first()
        offset = math.log(
            (self.positive_weight * n_positive + 0.5) / (n_rows - n_positive + 0.5)
        )
        histogram_mb = self._histogram_mb(
            n_rows / max(fit_df.rdd.getNumPartitions(), 1)
        )

        trees: list[Tree] = []
        auc_history: dict[str, list[float | None]] = {_TRAIN: [], _VALIDATION: []}
        best_round = last_round = 1
        with closing(self._passes(fit_df, offset, histogram_mb)) as passes:
            while (n_evaluated := len(trees)) < (
                end := min(best_round + self.patience, self.round_limit)
            ):
                while len(trees) < min(end, n_evaluated + _ROUNDS_PER_EVALUATION):
                    trees += next(passes)
                n_new = len(trees) - n_evaluated
                for name, aucs in _auc_by_round(
                    offset, trees, n_new, eval_sets, row_counts
                ).items():
                    auc_history[name] += aucs
                best_round, last_round = find_early_stopping_rounds(
                    auc_history[_VALIDATION], self.patience
                )
        aucs = auc_history[_VALIDATION][:last_round]
        train_aucs = auc_history[_TRAIN][:last_round]
        stopped_by = PATIENCE if last_round - best_round == self.patience else LIMIT
        return BoostedTrees(
            offset, trees[:last_round], aucs, train_aucs, best_round, stopped_by
        )

    def _histogram_mb(self, rows_per_partition: float) -> int:
        """Choose MLlib's memory budget for histogram aggregation, in MB.

        Histograms for a full level of many trees exceed the CPU cache, making most updates
        memory-bound. With enough rows, that costs more than running a job for every few nodes.
        """
        width = 2 ** (self.max_depth - 1)
        is_wide = width * self.trees_per_pass >= _MANY_NODES
        return (
            _CACHE_MB
            if is_wide and rows_per_partition / width >= _MANY_ROWS
            else _LEVEL_MB
        )

    def _passes(
        self, fit_df: DataFrame, offset: float, histogram_mb: int
    ) -> Iterator[list[Tree]]:
        """Yield the trees trained in each successive pass.

        Each pass adds only the latest trees' predictions to the previous pass's cached totals.
        Every few passes, the totals are recomputed from the base DataFrame to keep lineage short.
        """
        base_df = fit_df.select(FEATURES, LABEL, F.lit(0.0).alias(TOTAL))
        steps_df, trees, new_trees = base_df, [], []
        try:
            for pass_idx in itertools.count():
                df, pending_trees = (
                    (steps_df, new_trees)
                    if pass_idx % _CHAINED_PASSES
                    else (base_df, trees)
                )
                previous_df, steps_df = steps_df, self._newton_steps(
                    add_tree_predictions(df, pending_trees), offset
                )
                try:
                    (total_weight,) = steps_df.persist().agg(F.sum(_WEIGHT)).first()
                finally:
                    previous_df.unpersist()
                new_trees = self._grow(steps_df, total_weight, len(trees), histogram_mb)
                trees += new_trees
                yield new_trees
        finally:
            steps_df.unpersist()

    def _newton_steps(self, rows: DataFrame, offset: float) -> DataFrame:
        """Add each row's log-loss Newton step and sample weight."""
        score, label = F.col(SCORE), F.col(LABEL)
        hessian = F.greatest(score * (1 - score), F.lit(_MIN_HESSIAN))
        step = (label - score) / hessian
        weight = hessian * F.when(label == 1, self.positive_weight).otherwise(1.0)
        scored_df = rows.withColumn(SCORE, probability(offset, F.array(TOTAL)))
        return scored_df.withColumns({_NEWTON_STEP: step, _WEIGHT: weight}).drop(SCORE)

    def _grow(
        self,
        steps_df: DataFrame,
        total_weight: float,
        n_trained: int,
        histogram_mb: int,
    ) -> list[Tree]:
        """Train the next batch of trees after the first `n_trained` rounds."""
        forest = RandomForestRegressor(
            numTrees=min(self.trees_per_pass, self.round_limit - n_trained),
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain / (self.row_share * total_weight),
            bootstrap=False,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            maxBins=self.bins,
            maxMemoryInMB=histogram_mb,
            seed=self.seed + n_trained,
            labelCol=_NEWTON_STEP,
            weightCol=_WEIGHT,
        ).fit(steps_df)
        return read_trees(steps_df.sparkSession, forest, self.learning_rate, self.l2)

    def _balanced(self, train: DataFrame) -> DataFrame:
        original_df = train.select(ID, LABEL, FEATURES)
        array_df = original_df.withColumn(FEATURES, vector_to_array(FEATURES))
        synthetic_df = oversample_minority(
            array_df, ID, LABEL, FEATURES, seed=self.seed
        )
        balanced_df = original_df.union(
            synthetic_df.select("draw", F.lit(1), array_to_vector(FEATURES))
        )
        balanced_df = balanced_df.repartition(train.rdd.getNumPartitions(), ID)
        return checkpoint(balanced_df.sortWithinPartitions(ID, LABEL, FEATURES))


def find_early_stopping_rounds(
    aucs: Sequence[float | None], patience: int
) -> tuple[int, int]:
    """Return the best round and the last round allowed by `patience`, both 1-based."""
    best_round = 1
    for round_number, auc in enumerate(aucs, start=1):
        if auc is not None and auc > aucs[best_round - 1]:
            best_round = round_number
        if round_number - best_round == patience:
            return best_round, round_number
    return best_round, len(aucs)


def _probability(offset: float, trees: Sequence[Tree]) -> Column:
    return probability(
        0.0, running_margins(offset, trees, 1) if trees else F.array(F.lit(offset))
    )


def _auc_by_round(
    offset: float,
    trees: Sequence[Tree],
    count: int,
    eval_sets: dict[str, DataFrame],
    row_counts: dict[str, int],
) -> dict[str, list[float | None]]:
    """Compute the exact ROC AUC of each evaluation set after each of the last `count` rounds."""
    margins = running_margins(offset, trees, count)
    auc_dfs = {
        name: roc_auc_by_position(df, LABEL, margins, row_counts[name])
        for name, df in eval_sets.items()
    }
    aucs = {
        (row.rows, row.position): row.auc
        for row in union_with_source(auc_dfs, "rows").collect()
    }
    return {
        name: [aucs.get((name, position)) for position in range(count)]
        for name in eval_sets
    }
