"""Elastic-net logistic regression with counterfactual logit pairing (Garg et al., 2019), on a bounded sample.

Minimises ``log_loss(X w) + pairing_strength / 2 * |D w|^2 + sum(l1 * |w|) + sum(l2 / 2 * w^2)``. Each row of
``D`` is a counterfactual's features minus the original text's, so ``D w`` is the resulting change in log-odds.
"""

from typing import NamedTuple

import numpy as np

_ENTRIES_PER_BATCH = 1 << 20
_NEW_FEATURES_PER_PASS = 256
_MAX_SWEEPS = 60
_TOLERANCE = 2e-3
_MAX_STEP_SIZE = 1.0


class SparseMatrix(NamedTuple):
    """A sparse matrix in COO format: entry ``[rows[i], columns[i]]`` is ``values[i]``, with no duplicate coordinates."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        product = np.zeros(n_columns)
        for start in range(0, len(self.rows), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            product += np.bincount(
                self.columns[batch],
                self.values[batch] * vector[self.rows[batch]],
                n_columns,
            )
        return product

    def entries_of(self, columns: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each given column. ``columns`` must be in ascending order."""
        selected = np.flatnonzero(np.isin(self.columns, columns, kind="table"))
        selected = selected[np.argsort(self.columns[selected], kind="stable")]
        indices_by_column = np.split(
            selected, np.searchsorted(self.columns[selected], columns[1:])
        )
        return [
            (self.rows[indices], self.values[indices].astype(float))
            for indices in indices_by_column
        ]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_weights(
    x: SparseMatrix,
    labels: np.ndarray,
    d: SparseMatrix,
    pairing_strength: float,
    l1: np.ndarray,
    l2: np.ndarray,
) -> np.ndarray:
    """Fit weights by coordinate descent, growing the active set until no inactive feature can improve the objective."""
    weights = np.zeros(len(l1))
    margins = np.zeros(x.n_rows)
    logit_diffs = np.zeros(d.n_rows)
    active: dict[int, tuple] = {}

    def update_coordinate(column: int) -> float:
        (rows, values), (pairs, deltas) = active[column]
        p = sigmoid(margins[rows])
        weight = weights[column]
        gradient = (
            values @ (p - labels[rows])
            + pairing_strength * deltas @ logit_diffs[pairs]
            + l2[column] * weight
        )
        curvature = (
            values**2 @ (p * (1 - p)) + pairing_strength * deltas @ deltas + l2[column]
        )
        proposed_weight = weight - gradient / curvature
        proposed_weight = np.sign(proposed_weight) * max(
            abs(proposed_weight) - l1[column] / curvature, 0
        )
        step = min(max(proposed_weight - weight, -_MAX_STEP_SIZE), _MAX_STEP_SIZE)
        weights[column] += step
        margins[rows] += step * values
        logit_diffs[pairs] += step * deltas
        return abs(step)

    while True:
        gradients = x.transposed_times(
            sigmoid(margins) - labels, len(l1)
        ) + pairing_strength * d.transposed_times(logit_diffs, len(l1))
        kkt_ratios = np.abs(gradients) / l1
        kkt_ratios[list(active)] = 0
        candidates = np.flatnonzero(kkt_ratios > 1 + _TOLERANCE)
        if not len(candidates):
            return weights
        new_columns = np.sort(
            candidates[
                np.argsort(-kkt_ratios[candidates], kind="stable")[
                    :_NEW_FEATURES_PER_PASS
                ]
            ]
        )
        active.update(
            zip(
                new_columns.tolist(),
                zip(x.entries_of(new_columns), d.entries_of(new_columns)),
            )
        )
        columns_to_update = list(active)
        for _ in range(_MAX_SWEEPS):
            if max(map(update_coordinate, columns_to_update), default=0) < _TOLERANCE:
                break
            columns_to_update = [
                column for column in columns_to_update if weights[column]
            ]
