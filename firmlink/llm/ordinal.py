"""Cumulative-link ordinal regression (McCullagh 1980) with sparse, non-negative weights.

The probability that a row's grade exceeds `k` is `sigmoid(features @ weights - thresholds[k])`: all grades share the
weights, and the thresholds increase with the grade.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ENTRIES_AT_ONCE = 1 << 16
_MAX_STEPS = 200
_NEW_FEATURES_PER_STEP = 8
_RIDGE = 0.01
_TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        product = np.zeros(self.shape[0])
        for rows, columns, values in self._portions():
            product += np.bincount(rows, values * weights.take(columns), self.shape[0])
        return product

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def dense(self, column_indices: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense matrix. `column_indices` must be in ascending order."""
        is_selected = np.isin(np.arange(self.shape[1]), column_indices)
        matrix = np.zeros((self.shape[0], len(column_indices)))
        for rows, columns, values in self._portions():
            selected = np.flatnonzero(is_selected.take(columns))
            matrix[
                rows[selected], np.searchsorted(column_indices, columns[selected])
            ] = values[selected]
        return matrix

    def _portions(self) -> Iterator[list[np.ndarray]]:
        for start in range(0, len(self.values), _ENTRIES_AT_ONCE):
            yield [
                array[start : start + _ENTRIES_AT_ONCE]
                for array in (self.rows, self.columns, self.values)
            ]


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the sorted `grades` seen in training, the thresholds between them, and the shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the predicted probability of each grade for each row."""
        cumulative_probs = _sigmoid(
            self.thresholds - features.times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, sample_weight: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit the model by maximizing the log-likelihood, weighted by `sample_weight`, with an L1 `penalty` on the weights.

    Each iteration adds the few features whose gradient most exceeds the penalty to the active set, then takes a
    projected Newton step on the thresholds and the active weights.
    """
    classes, labels = np.unique(grades, return_inverse=True)
    weights = np.zeros(features.shape[1])
    if len(classes) < 2:
        return OrdinalModel(
            classes if len(classes) else np.zeros(1, np.int64), np.empty(0), weights
        )
    empirical_cdf = (
        np.cumsum(np.bincount(labels, sample_weight))[:-1] / sample_weight.sum()
    )
    thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
    upper_mask = np.eye(len(classes))[labels, :-1]
    lower_mask = np.eye(len(classes))[labels, 1:]

    def compute_cdf_bounds(
        cutpoints: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(grade <= observed) and P(grade < observed) for each row."""
        padded_cutpoints = np.concatenate([[-np.inf], cutpoints, [np.inf]])
        return _sigmoid(padded_cutpoints[labels + 1] - scores), _sigmoid(
            padded_cutpoints[labels] - scores
        )

    def compute_loss(params: np.ndarray, matrix: np.ndarray) -> float:
        cutpoints, active_weights = np.split(params, [len(thresholds)])
        likelihoods = np.subtract(
            *compute_cdf_bounds(cutpoints, matrix @ active_weights)
        )
        if likelihoods.min() <= 0:
            return np.inf
        return (
            -sample_weight @ np.log(likelihoods)
            + penalty * active_weights.sum()
            + _RIDGE / 2 * params @ params
        )

    for _ in range(_MAX_STEPS):
        upper, lower = compute_cdf_bounds(thresholds, features.times(weights))
        d_upper = upper * (1 - upper) / (upper - lower)
        d_lower = lower * (1 - lower) / (upper - lower)
        weight_grad = (
            features.transposed().times(sample_weight * (d_upper - d_lower)) + penalty
        )
        candidates = np.flatnonzero((weights == 0) & (weight_grad < 0))
        active = np.union1d(
            np.flatnonzero(weights),
            candidates[np.argsort(weight_grad[candidates])[:_NEW_FEATURES_PER_STEP]],
        )

        matrix = features.dense(active)
        params = np.concatenate([thresholds, weights[active]])
        lower_bounds = np.concatenate(
            [np.full(len(thresholds), -np.inf), np.zeros(len(active))]
        )
        d_thresholds = d_upper * upper_mask.T - d_lower * lower_mask.T
        gradient = (
            np.concatenate([-d_thresholds @ sample_weight, weight_grad[active]])
            + _RIDGE * params
        )
        # Assemble the Hessian block by block, so the wide feature matrix is copied only once.
        d2_upper = d_upper * (1 - 2 * upper)
        d2_lower = d_lower * (1 - 2 * lower)
        threshold_block = d_thresholds * sample_weight @ d_thresholds.T
        threshold_block += np.diag(
            (d2_lower * lower_mask.T - d2_upper * upper_mask.T) @ sample_weight
        )
        cross_block = (
            (
                d2_upper * upper_mask.T
                - d2_lower * lower_mask.T
                - (d_upper - d_lower) * d_thresholds
            )
            * sample_weight
            @ matrix
        )
        weight_block = (
            matrix.T
            * (sample_weight * ((d_upper - d_lower) ** 2 - d2_upper + d2_lower))
            @ matrix
        )
        hessian = np.block(
            [[threshold_block, cross_block], [cross_block.T, weight_block]]
        ) + _RIDGE * np.eye(len(params))
        step = _bounded_newton_step(hessian, gradient, lower_bounds - params)
        old_loss = compute_loss(params, matrix)
        while (new_loss := compute_loss(params + step, matrix)) > old_loss:
            step /= 2
        thresholds, weights[active] = np.split(params + step, [len(thresholds)])
        if old_loss - new_loss < _TOLERANCE:
            break
    return OrdinalModel(classes, thresholds, weights)


def _bounded_newton_step(
    hessian: np.ndarray, gradient: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Compute a bounded Newton step, fixing each coordinate that reaches its lower bound and re-solving for the rest."""
    step = np.zeros(len(gradient))
    is_free = np.ones(len(gradient), bool)
    while True:
        direction = np.zeros(len(gradient))
        direction[is_free] = -np.linalg.solve(
            hessian[is_free][:, is_free], (gradient + hessian @ step)[is_free]
        )
        blocked = np.flatnonzero(is_free & (step + direction < lower_bounds))
        if not len(blocked):
            return step + direction
        step_sizes = (lower_bounds - step)[blocked] / direction[blocked]
        first_blocked = blocked[np.argmin(step_sizes)]
        step = np.maximum(step + step_sizes.min() * direction, lower_bounds)
        step[first_blocked], is_free[first_blocked] = lower_bounds[first_blocked], False


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
