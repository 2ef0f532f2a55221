"""Sparse feature matrices and helpers for fitting linear models on a sample."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketlake.llm.texts import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    counts_to_group_ids,
)

# Arrow type of a single ``SparseRows`` row.
SPARSE_ROW_TYPE = pa.struct(
    [("columns", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix stored as column indices, values and per-row entry ``counts``."""

    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> "SparseRows":
        """Build a matrix from an Arrow column, making one copy that is freed with the matrix."""
        columns, values = rows.flatten()
        parts = (
            pc.list_flatten(columns),
            pc.list_flatten(values),
            pc.list_value_length(columns),
        )
        return cls(
            *(np.concatenate([pa.array([], part.type), *part.chunks]) for part in parts)
        )

    def to_arrow(self) -> pa.Array:
        offsets = counts_to_offsets(self.counts)
        return to_struct_array(
            columns=to_list_array(self.columns.astype(np.int32), offsets),
            values=to_list_array(self.values.astype(np.float32), offsets),
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which holds one value per stored entry, by row."""
        return np.bincount(
            counts_to_group_ids(self.counts), entry_values, len(self.counts)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(self.values * weights[self.columns])

    def transposed_times(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * np.repeat(weights, self.counts), num_columns
        )

    def rows(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by a boolean mask."""
        entry_mask = np.repeat(row_mask, self.counts)
        return SparseRows(
            self.columns[entry_mask], self.values[entry_mask], self.counts[row_mask]
        )

    def renumbered(
        self, new_columns: np.ndarray, entry_mask: np.ndarray
    ) -> "SparseRows":
        """Return the entries selected by ``entry_mask``, reindexed to ``new_columns``."""
        counts = np.diff(
            np.searchsorted(np.flatnonzero(entry_mask), counts_to_offsets(self.counts))
        )
        return SparseRows(new_columns[entry_mask], self.values[entry_mask], counts)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def minimize(
    objective: Objective, dim: int, max_iter: int = 300, history_size: int = 10
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    params = np.zeros(dim)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    for _ in range(max_iter):
        step = -_newton_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-8 * (1 + loss) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
