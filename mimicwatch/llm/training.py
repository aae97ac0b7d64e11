"""Excerpt sampling and gradient descent for training the small models in this package."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_excerpt(text_col: str, max_chars: int) -> Column:
    """Return up to ``max_chars`` characters of a text, at an offset derived from its hash."""
    num_offsets = F.greatest(F.length(text_col) - max_chars, F.lit(0)) + 1
    return F.substr(
        text_col, F.pmod(F.xxhash64(text_col), num_offsets) + 1, F.lit(max_chars)
    )


def optimize_with_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the weights in place with Adam (Kingma and Ba, 2015), decaying ``rate`` to zero."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, steps + 1):
        step_size = rate * min(1, 2 * (1 - (step - 1) / steps)) / (1 - 0.9**step)
        for param, grad, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
