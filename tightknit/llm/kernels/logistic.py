"""Sparse logistic regression with logit pairing, on a sample of bounded size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Maximum features added to the working set per iteration, and the gradient tolerance (in examples) for convergence.
_MAX_NEW_FEATURES = 200
_TOLERANCE = 0.01


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], n_rows)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


@dataclass(frozen=True)
class LogisticProblem:
    """Minimise the weighted log loss, plus ``pairing * (pair . w)^2 / 2`` for each pair, plus ``sparsity * sum(w)``.

    The design matrix is split into ``blocks``. Its first rows are the examples, and each remaining row is the feature
    difference within a pair. Its weights ``w`` are constrained to be non-negative. The few ``dense`` columns have
    unconstrained weights with a small ridge penalty, so that an optimum exists even for a single-class sample.
    """

    blocks: Sequence[SparseMatrix]
    n_columns: int
    dense: np.ndarray
    labels: np.ndarray
    importance: np.ndarray
    pairing: np.ndarray
    sparsity: float
    ridge: float = 0.01

    def solve(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal sparse and dense weights.

        Few weights are positive, so each iteration optimises a small working set and then adds columns that violate
        the optimality conditions. The loop ends when no column of the full matrix would reduce the loss.
        """
        weights = np.zeros(self.n_columns)
        dense_weights = np.zeros(self.dense.shape[1])
        working_set = np.zeros(0, np.int64)
        while True:
            matrix = self._restricted(working_set)
            weights[working_set], dense_weights = self._descend(
                matrix, weights[working_set], dense_weights
            )
            _, residuals, _ = self._evaluate(
                matrix, weights[working_set], dense_weights
            )
            gradient = np.full(self.n_columns, float(self.sparsity))
            for block in self.blocks:
                gradient += block.transposed_times(residuals, self.n_columns)
            gradient[working_set] = 0
            candidates = np.flatnonzero(gradient < -2 * _TOLERANCE)
            if not len(candidates):
                return weights, dense_weights
            new_features = candidates[
                np.argsort(gradient[candidates], kind="stable")[:_MAX_NEW_FEATURES]
            ]
            working_set = np.union1d(np.flatnonzero(weights), new_features)

    def _restricted(self, working_set: np.ndarray) -> SparseMatrix:
        in_working_set = np.zeros(self.n_columns, bool)
        in_working_set[working_set] = True
        block_masks = [(block, in_working_set[block.columns]) for block in self.blocks]
        parts = [
            (block.rows[mask], block.columns[mask], block.values[mask])
            for block, mask in block_masks
        ]
        rows, columns, values = map(np.concatenate, zip(*parts))
        return SparseMatrix(
            rows.astype(np.int64),
            np.searchsorted(working_set, columns),
            values.astype(np.float64),
        )

    def _evaluate(
        self, matrix: SparseMatrix, weights: np.ndarray, dense_weights: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss and its first and second derivatives with respect to each row's logit."""
        logits, pair_diffs = np.split(
            matrix.times(weights, len(self.labels) + len(self.pairing)),
            [len(self.labels)],
        )
        logits = logits + self.dense @ dense_weights
        probs = sigmoid(logits)
        loss = np.sum(
            self.importance * (np.logaddexp(0, logits) - self.labels * logits)
        )
        loss += (
            np.sum(self.pairing * pair_diffs**2) / 2
            + self.sparsity * weights.sum()
            + self.ridge * np.sum(dense_weights**2) / 2
        )
        residuals = np.concatenate(
            [self.importance * (probs - self.labels), self.pairing * pair_diffs]
        )
        return (
            loss,
            residuals,
            np.concatenate([self.importance * probs * (1 - probs), self.pairing]),
        )

    def _descend(
        self, matrix: SparseMatrix, weights: np.ndarray, dense_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Take projected Newton steps until the projected gradient is within tolerance."""
        n_sparse = len(weights)
        rows, columns = np.indices(self.dense.shape).reshape(2, -1)
        combined = SparseMatrix(
            np.concatenate([matrix.rows, rows]),
            np.concatenate([matrix.columns, n_sparse + columns]),
            np.concatenate([matrix.values, self.dense.ravel()]),
        )
        params = np.concatenate([weights, dense_weights])
        lower_bounds = np.where(np.arange(len(params)) < n_sparse, 0, -np.inf)
        loss, residuals, curvatures = self._evaluate(matrix, weights, dense_weights)
        damping = 1.0
        while True:
            gradient = combined.transposed_times(residuals, len(params)) + np.where(
                lower_bounds, self.ridge * params, self.sparsity
            )
            is_free = (params > lower_bounds) | (gradient < 0)
            if np.abs(gradient[is_free]).max() <= _TOLERANCE:
                return params[:n_sparse], params[n_sparse:]
            trial = np.maximum(
                params
                + _newton_step(
                    combined, curvatures, gradient, is_free, damping + self.ridge
                ),
                lower_bounds,
            )
            trial_result = self._evaluate(matrix, trial[:n_sparse], trial[n_sparse:])
            if trial_result[0] <= loss:
                params, (loss, residuals, curvatures), damping = (
                    trial,
                    trial_result,
                    damping / 2,
                )
            else:
                damping = 4 * damping + self.ridge


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _newton_step(
    matrix: SparseMatrix,
    curvatures: np.ndarray,
    gradient: np.ndarray,
    is_free: np.ndarray,
    damping: float,
) -> np.ndarray:
    """Approximately solve the damped Newton system using Jacobi-preconditioned conjugate gradients."""
    preconditioner = is_free / (
        np.bincount(
            matrix.columns, matrix.values**2 * curvatures[matrix.rows], len(gradient)
        )
        + damping
    )
    step = np.zeros(len(gradient))
    residual = -gradient
    direction = preconditioner * residual
    error = initial_error = residual @ direction
    while error > 0.01 * initial_error:
        weighted_product = curvatures * matrix.times(direction, len(curvatures))
        hessian_product = (
            matrix.transposed_times(weighted_product, len(gradient))
            + damping * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        prev_error = error
        error = residual @ (preconditioner * residual)
        direction = preconditioner * residual + error / prev_error * direction
    return step
