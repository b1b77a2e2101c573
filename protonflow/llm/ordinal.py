"""Ordinal regression (cumulative-link model) on weighted examples with sparse binary features.

The elastic-net penalty keeps most weights at zero, so the solver alternates between OWL-QN (Andrew
and Gao, 2007) on a working set of features and a KKT check over all features. It converges only
when no weight can further reduce the loss, so no feature is ever permanently excluded.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from protonflow.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from protonflow.llm.texts import slice_by_weight

# Convergence tolerance for each gradient component, in units of its standard deviation.
TOLERANCE, _TRIAL_TOLERANCE = 0.05, 0.25
_HELD_OUT_ONE_IN = 5
_MAX_ROUNDS, _STEPS_PER_ROUND = 100, 40
_FIRST_WORKING_SET = 256
_REMEMBERED_STEPS = 10
_ENTRIES_AT_ONCE = 2**20


class TrainingExamples(NamedTuple):
    """Sparse examples: distinct ``features`` (offsets in ``bounds``), 0-based ``level``, weight."""

    features: np.ndarray
    bounds: np.ndarray
    level: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> TrainingExamples:
        sizes = np.diff(self.bounds)
        features = self.features[np.repeat(mask, sizes)]
        bounds = lengths_to_offsets(sizes[mask])
        return TrainingExamples(features, bounds, self.level[mask], self.weight[mask])


class FitResult(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray
    converged: bool


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(level >= k) in column k. The first column is ones; an extra last column is zeros."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh((scores[:, None] - edges) / 2)


def fit_with_best_penalty(
    examples: TrainingExamples, l1_grid: Sequence[float], l2: float
) -> FitResult:
    """Fit with the weakest L1 penalty that does not worsen the validation loss.

    With noisy labels, a weak penalty overfits to rare words in individual examples and misestimates
    the label distribution. With clean labels, it lets the model use the signal in rare words.
    """
    held_out = np.zeros(len(examples.level), bool)
    for level in range(examples.level.max() + 1):
        held_out[np.flatnonzero(examples.level == level)[1::_HELD_OUT_ONE_IN]] = True
    training = examples.where(~held_out)
    validation = examples.where(held_out)
    selected_fit = _fit_thresholds_only(examples)
    best_loss = np.inf
    for trial_l1 in sorted(l1_grid, reverse=True):
        trial = fit_ordinal(training, trial_l1, l2, _TRIAL_TOLERANCE, selected_fit)
        loss = _nll_and_gradients(
            validation,
            _scores(validation, trial.weights),
            _thresholds_to_gaps(trial.thresholds),
        )[0]
        # Treat a difference of less than one log-likelihood unit as insignificant.
        if loss > best_loss + 1:
            break
        selected_fit = trial
        l1 = trial_l1
        best_loss = min(loss, best_loss)
    return fit_ordinal(examples, l1, l2, start=selected_fit)


def fit_ordinal(
    examples: TrainingExamples,
    l1: float,
    l2: float,
    tolerance: float = TOLERANCE,
    start: FitResult | None = None,
) -> FitResult:
    """Minimise the weighted negative log-likelihood plus ``l1 * |w| + l2 * w * w / 2`` per weight.

    Every level up to the highest needs at least one example. To keep the thresholds ordered, all
    but the first are parameterised as the log of the gap to the previous threshold.
    """
    start = start or _fit_thresholds_only(examples)
    weights = start.weights.copy()
    gaps = _thresholds_to_gaps(start.thresholds)
    scores = _scores(examples, weights)
    converged = False
    for _ in range(_MAX_ROUNDS):
        score_grad = _nll_and_gradients(examples, scores, gaps)[1]
        kkt_violation = (
            np.abs(_sum_per_feature(examples, score_grad, len(weights))) - l1
        ) * (weights == 0)
        violators = np.flatnonzero(kkt_violation > tolerance)
        active = np.flatnonzero(weights)
        if converged and not len(violators):
            return FitResult(weights, _gaps_to_thresholds(gaps), True)
        violators = violators[np.argsort(-kkt_violation[violators], kind="stable")]
        working_set = np.concatenate(
            [active, violators[: _FIRST_WORKING_SET + len(active)]]
        )
        weights[working_set], gaps, scores, converged = _optimise_working_set(
            examples, working_set, weights, gaps, (l1, l2, tolerance)
        )
    return FitResult(weights, _gaps_to_thresholds(gaps), False)


def _optimise_working_set(
    examples: TrainingExamples,
    working_set: np.ndarray,
    weights: np.ndarray,
    gaps: np.ndarray,
    settings: tuple[float, float, float],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return the updated working-set weights, gaps and scores, and a convergence flag."""
    (l1, l2, tolerance), size = settings, len(working_set)
    feature_to_column = np.full(len(weights), -1)
    feature_to_column[working_set] = np.arange(size)
    row, feature = _entries(examples, feature_to_column >= 0)
    column = feature_to_column[feature]

    def compute_scores(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, values.take(column), len(examples.level))

    def objective(values: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = values[:size]
        loss, score_grad, gap_grad = _nll_and_gradients(
            examples, compute_scores(values), values[size:]
        )
        coef_grad = np.bincount(column, score_grad.take(row), size) + l2 * coefs
        return loss + l2 * (coefs @ coefs) / 2, np.concatenate([coef_grad, gap_grad])

    start = np.concatenate([weights[working_set], gaps])
    tail_probs = tail_probabilities(compute_scores(start), _gaps_to_thresholds(gaps))
    densities = tail_probs * (1 - tail_probs)
    indices = np.arange(len(tail_probs))
    score_hess = (
        densities[indices, examples.level] + densities[indices, examples.level + 1]
    ) * examples.weight
    curvature = (
        np.append(
            np.bincount(column, score_hess[row], size),
            np.full(len(gaps), score_hess.sum()),
        )
        + l2
    )
    penalty = l1 * (np.arange(len(start)) < size)
    values, converged = _minimise_owlqn(objective, start, penalty, curvature, tolerance)
    return values[:size], values[size:], compute_scores(values), converged


def _nll_and_gradients(
    examples: TrainingExamples, scores: np.ndarray, gaps: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and gaps."""
    level, weight = examples.level, examples.weight
    edges = np.concatenate([[-np.inf], _gaps_to_thresholds(gaps), [np.inf]])
    # Factor each level's probability into three terms for numerical stability far from a threshold.
    lower_nll = np.logaddexp(0, edges[level] - scores)
    upper_nll = np.logaddexp(0, scores - edges[level + 1])
    width_factor = -np.expm1(-np.diff(edges))[level]
    loss = weight @ (lower_nll + upper_nll - np.log(width_factor))

    lower_grad = -np.expm1(-lower_nll)
    upper_grad = np.expm1(-upper_nll)
    width_grad = 1 / width_factor - 1
    edge_grad = np.bincount(level, weight * (lower_grad + width_grad), len(edges))
    edge_grad += np.bincount(level + 1, weight * (upper_grad - width_grad), len(edges))
    gap_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(1, np.exp(gaps[1:]))
    return loss, -weight * (lower_grad + upper_grad), gap_grad


def _fit_thresholds_only(examples: TrainingExamples) -> FitResult:
    cum_weights = np.cumsum(np.bincount(examples.level, examples.weight))
    thresholds = np.log(cum_weights[:-1] / (cum_weights[-1] - cum_weights[:-1]))
    return FitResult(np.zeros(examples.features.max(initial=0) + 1), thresholds, False)


def _entries(
    examples: TrainingExamples, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of the entries selected by the feature mask ``wanted``."""
    entries = np.flatnonzero(wanted[examples.features])
    return (
        lengths_to_segment_ids(np.diff(np.searchsorted(entries, examples.bounds))),
        examples.features[entries],
    )


def _scores(examples: TrainingExamples, weights: np.ndarray) -> np.ndarray:
    row, feature = _entries(examples, weights != 0)
    return np.bincount(row, weights[feature], len(examples.level))


def _thresholds_to_gaps(thresholds: np.ndarray) -> np.ndarray:
    return np.append(thresholds[0], np.log(np.diff(thresholds)))


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))


def _sum_per_feature(
    examples: TrainingExamples, values: np.ndarray, n_features: int
) -> np.ndarray:
    """Sum ``values`` over the examples that contain each feature."""
    sums = np.zeros(n_features)
    sizes = np.diff(examples.bounds)
    for rows in slice_by_weight(sizes, _ENTRIES_AT_ONCE):
        features = examples.features[
            examples.bounds[rows.start] : examples.bounds[rows.stop]
        ]
        np.add.at(sums, features, np.repeat(values[rows], sizes[rows]))
    return sums


def _minimise_owlqn(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    values: np.ndarray,
    penalty: np.ndarray,
    curvature: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, bool]:
    """Run a bounded number of OWL-QN steps on ``objective`` plus a ``penalty``-weighted L1 norm."""
    (loss, gradient), history = objective(values), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_STEPS_PER_ROUND):
        is_zero = values == 0
        l1_subgrad = np.where(
            is_zero, -gradient.clip(-penalty, penalty), np.sign(values) * penalty
        )
        pseudo_grad = gradient + l1_subgrad
        if (
            np.abs(pseudo_grad) <= tolerance * np.where(is_zero, 1, np.sqrt(curvature))
        ).all():
            return values, True
        direction = -_apply_inverse_hessian(pseudo_grad, history, curvature)
        direction[is_zero & (penalty > 0) & (direction * pseudo_grad >= 0)] = 0
        orthant = np.sign(np.where(is_zero, -pseudo_grad, values))
        for step_size in 0.5 ** np.arange(30) * min(1, 2 / np.abs(direction).max()):
            trial = values + step_size * direction
            trial[(penalty > 0) & (trial * orthant < 0)] = 0
            trial_loss, trial_gradient = objective(trial)
            decrease = loss - trial_loss + penalty @ (np.abs(values) - np.abs(trial))
            if decrease >= 1e-4 * abs(pseudo_grad @ (trial - values)):
                break
        if (trial - values) @ (trial_gradient - gradient) > 0:
            history.append((trial - values, trial_gradient - gradient))
        values = trial
        loss = trial_loss
        gradient = trial_gradient
    return values, False


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, curvature: np.ndarray
) -> np.ndarray:
    vector, alphas = vector.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector -= alphas[-1] * grad_diff
    vector /= curvature
    if history:
        step, grad_diff = history[-1]
        vector *= step @ grad_diff / (grad_diff @ (grad_diff / curvature))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector += (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
