"""Linear-chain conditional random field (CRF) for binary token tagging.

With two tags, the model reduces to a unary score for each token tagged 1 plus a pairwise `coupling`
for adjacent tokens both tagged 1, and each message is a single ratio. Sequences are concatenated
into one chain with no coupling across sequence boundaries. Messages are computed with a recursive
prefix scan over that chain, so one long sequence takes no more steps than many short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Clip scores to avoid overflow. Odds of e ** 30 are effectively a probability of 1.
_MAX_SCORE = 30.0
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Posterior:
    """Marginals and log partition function from the forward-backward algorithm."""

    marginals: np.ndarray
    # Probability that a token and the previous token are both tagged 1.
    pair_marginals: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF with token feature weights and a pairwise coupling between adjacent tokens."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        is_first: np.ndarray,
        penalty: float = 0.1,
    ) -> ChainCrf:
        """Fit the model by maximising the L2-regularised conditional log-likelihood.

        Takes Newton steps with a backtracking line search. The gradient is exact, while the Hessian
        assumes independent tokens. With single-token sequences this reduces to logistic regression.
        """
        tags, has_prev = tags.astype(float), ~is_first
        observed = np.append(tags @ features, (tags * np.roll(tags, 1)) @ has_prev)

        def evaluate(theta: np.ndarray) -> tuple[float, Posterior]:
            posterior = cls(theta[:-1], theta[-1]).posterior(
                features @ theta[:-1], is_first
            )
            return (
                posterior.log_partition
                - observed @ theta
                + penalty / 2 * theta @ theta,
                posterior,
            )

        theta = np.zeros(features.shape[1] + 1)
        loss, posterior = evaluate(theta)
        while True:
            probs = posterior.marginals
            expected = np.append(probs @ features, posterior.pair_marginals.sum())
            gradient = expected - observed + penalty * theta
            neighbour_sum = np.roll(probs, 1) * has_prev + np.roll(probs * has_prev, -1)
            weighted = (
                np.column_stack([features, neighbour_sum])
                * np.sqrt(probs * (1 - probs))[:, None]
            )
            hessian = weighted.T @ weighted + penalty * np.eye(len(theta))
            hessian[-1, -1] += posterior.pair_marginals @ (
                (1 - probs) * (1 - np.roll(probs, 1))
            )
            step = np.linalg.solve(hessian, gradient)
            while gradient @ step > _TOLERANCE * max(loss, 1):
                if (candidate := evaluate(theta - step))[0] < loss:
                    break
                step /= 2
            else:
                return cls(theta[:-1], float(theta[-1]))
            theta, (loss, posterior) = theta - step, candidate

    def posterior(self, scores: np.ndarray, is_first: np.ndarray) -> Posterior:
        """Run forward-backward on the unary scores (`features @ weights`)."""
        unary = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        pairwise = np.where(
            is_first, 1.0, np.exp(np.clip(self.coupling, -_MAX_SCORE, _MAX_SCORE))
        )
        forward = _forward_odds(unary, pairwise)
        backward = _forward_odds(unary[::-1], np.roll(pairwise, -1)[::-1])[::-1]
        odds = forward * backward / unary
        marginals = odds / (1 + odds)
        prev_odds = pairwise * np.roll(forward, 1) * ~is_first
        log_partition = (
            np.log1p(forward).sum() + np.maximum(scores - _MAX_SCORE, 0).sum()
        )
        return Posterior(
            marginals, marginals * prev_odds / (1 + prev_odds), log_partition
        )


def _forward_odds(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute the forward odds of tag 1 by iterating `x = unary * (1 + pairwise * x) / (1 + x)`."""
    return _solve_recurrence(unary * pairwise, unary, np.ones(len(unary)))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Prefix-scan `x = (a * x + b) / (c * x + 1)` from x = 0 by composing pairs of steps."""
    if len(a) < 2:
        return b
    (a1, a2), (b1, b2), (c1, c2) = (
        (v[: len(v) // 2 * 2 : 2], v[1::2]) for v in (a, b, c)
    )
    scale = 1 / (c2 * b1 + 1)
    values = np.empty(len(a))
    values[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    prev = values[1:-1:2]
    values[0], values[2::2] = b[0], (a[2::2] * prev + b[2::2]) / (c[2::2] * prev + 1)
    return values
