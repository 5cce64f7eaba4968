"""Newton's method for L2-penalised logistic regression, with one data pass per iteration.

Unscaled features with extreme outliers cause two problems for the standard method. First, the
Hessian loses precision, so it is accumulated in the basis that whitens the previous Hessian.
Second, rows with a large positive margin contribute no curvature, so steps repeatedly overshoot
and misclassify them. A log barrier prevents this and decays as the solver converges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.models.inputs import FEATURES, LABEL
from riskweave.models.matrices import as_matrix
from riskweave.shipping import register_module_by_value

register_module_by_value(__name__)

# Line search step sizes evaluated in each pass. The zero step and the full step come first.
_STEP_SIZES = np.concatenate([[0, 1], 2 ** np.arange(2, -24, -0.5)])
_INITIAL_BARRIER = 0.1
_RIDGE = 1e-11
# Maximum number of partial sums merged by one task. Each holds a Hessian for every fit.
_FAN_IN = 16
_SUMS_SCHEMA = "sums binary"


def minimise_log_loss(
    df: DataFrame, filters: Sequence[Column], penalty: float, tolerance: float
) -> list[tuple[np.ndarray, int, float]]:
    """Minimise the summed log loss plus `penalty / 2` times the squared L2 norm of the weights.

    Args:
        filters: One predicate per fit, selecting its training rows. All fits share each pass.

    Returns:
        One tuple per fit: the coefficients (intercept first), the number of passes and the
        estimated optimality gap. The gap is at most `tolerance` times the loss, unless rounding
        error prevented further improvement.
    """
    flags = {
        f"_in_{index}": predicate.eqNullSafe(True)
        for index, predicate in enumerate(filters)
    }
    arrays = {FEATURES: vector_to_array(FEATURES)}
    examples = df.withColumns(flags | arrays).select(FEATURES, LABEL, *flags)
    size, *counts = examples.agg(
        1 + F.max(F.size(FEATURES)), *map(F.count_if, flags)
    ).first()
    fits = [
        _FitState(*subset, size, penalty, tolerance)
        for subset in zip(flags, counts, strict=True)
    ]
    n_partitions = df.rdd.getNumPartitions()
    while active := [fit for fit in fits if not fit.is_finished]:
        evaluate = partial(_evaluate_all_fits, active)
        finalise = partial(_whiten_all, active)
        sums = _tree_aggregate(examples, n_partitions, evaluate, finalise)
        for fit, fit_sums in zip(active, np.split(sums, len(active)), strict=True):
            fit.advance(fit_sums)
    return [(fit.point, fit.n_passes, fit.gap) for fit in fits]


class _FitState:
    """Solver state for one fit, trained on the rows where the `flag` column is true."""

    def __init__(
        self, flag: str, n_rows: int, size: int, penalty: float, tolerance: float
    ) -> None:
        self.flag = flag
        self.n_rows = n_rows
        self.tolerance = tolerance
        self.penalties = np.append(0.0, np.full(size - 1, penalty))
        self.point = np.zeros(size)
        self.step = np.zeros(size)
        self.basis = np.eye(size)
        self.barrier = self.step_barrier = _INITIAL_BARRIER
        self.n_passes = 0
        self.gap = math.inf
        self.is_finished = False

    def advance(self, sums: np.ndarray) -> None:
        """Accept the evaluated step and compute the next one, or rescale it by line search."""
        self.n_passes += 1
        offsets = np.cumsum([len(_STEP_SIZES)] * 2 + [len(self.point)])
        losses, barriers, gradient, next_basis = np.split(sums, offsets)
        losses = (
            losses
            + (self.point - _STEP_SIZES[:, None] * self.step) ** 2 @ self.penalties / 2
        )
        gains = losses[0] - losses + self.step_barrier * (barriers[0] - barriers)
        abs_tolerance = self.tolerance * max(losses[0], 1)
        if gains[1] + abs_tolerance < 0.8 * gains.max():
            self.is_finished = gains.argmax() == 0
            self.step = self.step * _STEP_SIZES[gains.argmax()]
            return

        self.point = self.point - self.step
        gradient = gradient + self.penalties * self.point
        self.basis = next_basis.reshape(self.basis.shape)
        self.step = self.basis @ (gradient @ self.basis)
        predicted_gain = gradient @ self.step / 2
        self.gap = float(predicted_gain + self.barrier * self.n_rows)
        if self.gap <= abs_tolerance:
            self.point, self.is_finished = self.point - self.step, True
            return
        self.step_barrier = self.barrier
        self.barrier = np.clip(
            2 * predicted_gain / self.n_rows, self.barrier / 1000, self.barrier
        )


def _whiten_all(fits: Sequence[_FitState], sums: np.ndarray) -> np.ndarray:
    pairs = zip(fits, np.split(sums, len(fits)), strict=True)
    return np.concatenate(
        [_whiten(fit.basis, fit.penalties, fit_sums) for fit, fit_sums in pairs]
    )


def _whiten(basis: np.ndarray, penalties: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Replace the Hessian at the end of `sums` with the basis that whitens it."""
    if not np.isfinite(sums).all():
        raise ValueError("the features are too large for a linear model")
    hessian = sums[-basis.size :].reshape(basis.shape) + basis.T * penalties @ basis
    scale = 1 / np.sqrt(np.diag(hessian))
    factor = np.linalg.cholesky(
        hessian * scale * scale[:, None] + _RIDGE * np.eye(len(scale))
    )
    return np.append(sums[: -basis.size], np.linalg.solve(factor, (basis * scale).T).T)


def _evaluate_all_fits(fits: Sequence[_FitState], batch: pa.RecordBatch) -> np.ndarray:
    signed_design = np.insert(as_matrix(batch[FEATURES]), 0, 1, axis=1)
    signed_design *= (2 * batch[LABEL].to_numpy() - 1)[:, None]
    return np.concatenate(
        [
            _evaluate_fit(
                fit, signed_design[batch[fit.flag].to_numpy(zero_copy_only=False)]
            )
            for fit in fits
        ]
    )


def _evaluate_fit(fit: _FitState, signed_design: np.ndarray) -> np.ndarray:
    """Compute the loss and barrier per step size, and the gradient and Hessian at the full step.

    Args:
        signed_design: Design matrix with a leading intercept column and rows negated for label 0.
            Modified in place.
    """
    margins = signed_design @ fit.point - _STEP_SIZES[:, None] * (
        signed_design @ fit.step
    )
    norms = np.hypot(1, margins)
    tails = np.exp(-np.arcsinh(margins))
    losses = np.logaddexp(0, -margins)
    barriers = tails - np.log1p(norms)

    p_correct = np.exp(-losses[1])
    p_incorrect = -np.expm1(-losses[1])
    slopes = -p_incorrect - fit.barrier * (1 + tails[1]) / (1 + norms[1])
    curvatures = p_correct * p_incorrect + fit.barrier / (norms[1] * (1 + norms[1]))
    gradient = slopes @ signed_design
    signed_design *= np.sqrt(curvatures)[:, None]
    weighted = signed_design @ fit.basis
    hessian = (weighted.T @ weighted).ravel()
    return np.concatenate([losses.sum(axis=1), barriers.sum(axis=1), gradient, hessian])


def _tree_aggregate(
    df: DataFrame,
    n_partitions: int,
    evaluate: Callable[[pa.RecordBatch], np.ndarray],
    finalise: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum `evaluate` over all batches by tree reduction, applying `finalise` in the root task."""
    sums = df.mapInArrow(
        lambda batches: _serialise_sums(sum(map(evaluate, batches))), _SUMS_SCHEMA
    )
    while (n_partitions := math.ceil(n_partitions / _FAN_IN)) > 1:
        sums = sums.repartition(n_partitions).mapInArrow(
            lambda batches: _serialise_sums(_sum_batches(batches)), _SUMS_SCHEMA
        )
    root = sums.repartition(1).mapInArrow(
        lambda batches: _serialise_sums(finalise(_sum_batches(batches))), _SUMS_SCHEMA
    )
    return _sum_batches(root.toArrow().to_batches())


def _sum_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    return sum(
        np.frombuffer(value.as_py()) for batch in batches for value in batch["sums"]
    )


def _serialise_sums(total: np.ndarray | int) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"sums": [np.asarray(total, float).tobytes()]})
