"""Shared training utilities for small models: bounded sampling, softmax and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, hash_col: Column, fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the rows, keeping those with the lowest 64-bit ``hash_col``."""
    return (
        df.filter(hash_col < F.lit(int((fraction - 0.5) * 2**64)))
        if fraction < 1
        else df
    )


def bounded_sample(
    df: DataFrame, hash_col: Column, size: int, total_rows: int
) -> DataFrame:
    """Return the ``size`` rows, out of ``total_rows``, with the lowest 64-bit ``hash_col``.

    A map-side filter reduces the input to a small multiple of ``size`` before any shuffle.
    """
    return (
        sample_by_hash(df, hash_col, (2 * size + 64) / max(total_rows, 1))
        .orderBy(hash_col)
        .limit(size)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)


def optimize_adam(
    parameters: Sequence[np.ndarray],
    learning_rates: Sequence[float | np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
) -> None:
    """Update ``parameters`` in place using Adam, decaying the learning rates linearly to zero.

    ``gradient_fn`` samples a mini-batch and returns a gradient for each parameter.
    """
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        scale = (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, lr, grad, m, v in zip(
            parameters, learning_rates, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= scale * lr * m / (np.sqrt(v) + 1e-8)
