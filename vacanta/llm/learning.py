"""Size-bounded sampling of training data, and logistic regression."""

from collections import deque
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanta.operators.joins import lookup_join
from vacanta.operators.ranking import top_k_per_group


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string maps to ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, stratum_col: str, max_rows: int) -> DataFrame:
    """Return a hash-based stratified sample of at most ``max_rows`` rows.

    Each value of ``stratum_col`` gets an equal quota.
    """
    strata = (
        df.groupBy(stratum_col)
        .agg(F.count("*").alias("_rows"))
        .limit(max_rows + 1)
        .toArrow()
    )
    if len(strata) > max_rows:
        raise ValueError(
            f"a sample of {max_rows} rows cannot hold every value of {stratum_col}"
        )
    quota = max_rows // max(len(strata), 1)
    uniform_hash = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    with_counts = lookup_join(
        df, F.broadcast(df.sparkSession.createDataFrame(strata)), [stratum_col]
    )
    candidates = with_counts.filter(
        uniform_hash * F.col("_rows") <= 1.2 * quota + 20
    ).drop("_rows")
    return top_k_per_group(candidates, [stratum_col], [uniform_hash], quota).drop(
        "place"
    )


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with only the operations needed for fitting."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    penalty: float,
    steps: int = 40,
) -> np.ndarray:
    """Return the weights that minimise the summed log loss plus an L2 penalty, using L-BFGS.

    Targets are probabilities. With dense features, one classifier is fitted per target column.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights.astype(np.float32)
        loss = np.sum(np.logaddexp(0, logits) - targets * logits, dtype=np.float64)
        gradient = features.T @ (sigmoid(logits) - targets).astype(np.float32)
        return (
            loss + penalty / 2 * np.vdot(weights, weights),
            gradient + penalty * weights,
        )

    weights = np.zeros((features.shape[1], *targets.shape[1:]))
    loss, gradient = compute_loss_and_gradient(weights)
    history = deque(maxlen=8)
    for _ in range(steps):
        step = -_inverse_hessian_times(gradient, history)
        for _ in range(20):
            new_loss, new_gradient = compute_loss_and_gradient(weights + step)
            if new_loss < loss:
                break
            step /= 2
        if new_loss >= loss * (1 - 1e-6):
            break
        history.append((step, new_gradient - gradient))
        weights, loss, gradient = weights + step, new_loss, new_gradient
    return weights


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, result) / np.vdot(step, grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - np.vdot(grad_diff, result) / np.vdot(step, grad_diff)) * step
    return result
