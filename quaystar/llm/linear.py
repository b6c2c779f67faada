"""Linear classifiers over sparse binary features."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit

STEPS = 300
LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Examples:
    """A sparse binary matrix in COO format: example `rows[i]` has feature `features[i]`."""

    rows: np.ndarray
    features: np.ndarray
    count: int
    width: int

    @classmethod
    def of(cls, feature_lists: pa.ChunkedArray, width: int) -> "Examples":
        combined = feature_lists.combine_chunks()
        rows = pc.list_parent_indices(combined).to_numpy()
        return cls(
            rows, combined.flatten().to_numpy().astype(np.int64), len(combined), width
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each example's active features."""
        return np.bincount(self.rows, weights[self.features], self.count)

    def by_feature(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-example `values` by feature."""
        return np.bincount(self.features, values[self.rows], self.width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    lower_bound: float | np.ndarray = -np.inf,
) -> np.ndarray:
    """Optimise `weights` with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly, and weights are clipped to `lower_bound` after each step.
    """
    first_moment = second_moment = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        grad = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - LEARNING_RATE * (1 - step / STEPS) * direction, lower_bound
        )
    return weights


def compute_logit(features: Column, weights: np.ndarray) -> Column:
    """Sum the `weights` for an array column of feature indices."""
    # A single SQL string sends the weights to the JVM in one call, where they are constant-folded.
    weight_array = expr(
        f"array({', '.join(f'{weight!r}D' for weight in weights.tolist())})"
    )
    return aggregate(
        features, lit(0.0), lambda acc, feature: acc + weight_array[feature]
    )
