"""L2-regularised logistic regression on hashed features, for samples of bounded size."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

# The last column is the intercept, which is present in every row.
NUM_FEATURES = 2**16
INTERCEPT_INDEX = NUM_FEATURES - 1

_ENTRY_DTYPE = np.dtype([("column", "<u2"), ("value", "<f2")])
_LBFGS_HISTORY_SIZE = 8
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-4


def hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return np.minimum(hashes >> 48, INTERCEPT_INDEX - 1).astype(np.int64)


def pack_rows(
    columns: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Serialise sparse rows at four bytes per feature, prepending the intercept to each row."""
    entries = np.empty(len(columns), _ENTRY_DTYPE)
    entries["column"], entries["value"] = columns, values
    intercept = np.array([(INTERCEPT_INDEX, 1)], _ENTRY_DTYPE).tobytes()
    return [
        intercept + entries[start:stop].tobytes() for start, stop in pairwise(offsets)
    ]


class SparseRows:
    """A sparse matrix built from the output of `pack_rows`."""

    def __init__(self, packed_rows: Sequence[bytes]):
        entries = np.frombuffer(b"".join(packed_rows), _ENTRY_DTYPE)
        self._lengths = np.array(
            [len(row) // _ENTRY_DTYPE.itemsize for row in packed_rows], np.intp
        )
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._columns = entries["column"].astype(np.intp)
        self._values = entries["value"].astype(np.float32)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights.take(self._columns) * self._values, self._starts)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, np.repeat(vector, self._lengths) * self._values, NUM_FEATURES
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _minimize(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking on a convex objective that returns (value, gradient)."""
    value, gradient = objective(params)
    history = []
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        for step, grad_diff in history[-1:]:
            direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -(gradient @ direction) <= _TOLERANCE * value:
            break
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 4
        history = [*history, (direction, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        params, (value, gradient) = params + direction, trial
    return params


def _log_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    return (np.logaddexp(0, margins) - labels * margins).sum(), sigmoid(
        margins
    ) - labels


def fit(
    rows: SparseRows, labels: np.ndarray, l2_penalty: float, initial_weights: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the L2-regularised log loss on 0/1 labels."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(rows.times(weights), labels)
        return (
            loss + l2_penalty * weights @ weights / 2,
            rows.transposed_times(residuals) + l2_penalty * weights,
        )

    return _minimize(objective, initial_weights)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a slope and intercept mapping margins to log odds. With few labels, they stay near (1, 0)."""
    design_matrix = np.column_stack([margins, np.ones_like(margins)])
    identity = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(design_matrix @ params, labels)
        delta = params - identity
        return loss + delta @ delta / 2, residuals @ design_matrix + delta

    return _minimize(objective, identity)
