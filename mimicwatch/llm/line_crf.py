"""A linear-chain conditional random field with the labels content (0) and boilerplate (1)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mimicwatch.llm.training import optimize_with_adam


class LineModel(NamedTuple):
    """CRF parameters. A path scores ``features @ weights`` per boilerplate line, plus transitions."""

    weights: np.ndarray
    transitions: np.ndarray  # [label, next label]


def viterbi(model: LineModel, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a boilerplate mask for the best path through each sequence; ties resolve to content."""
    scores = (features @ model.weights).tolist()
    (stay_content, enter_boilerplate), (exit_boilerplate, stay_boilerplate) = (
        model.transitions.tolist()
    )
    labels = [False] * len(scores)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        if start == end:
            continue
        content_score = 0.0
        boilerplate_score = scores[start]
        backpointers = []
        for score in scores[start + 1 : end]:
            to_content = (
                content_score + stay_content,
                boilerplate_score + exit_boilerplate,
            )
            to_boilerplate = (
                content_score + enter_boilerplate,
                boilerplate_score + stay_boilerplate,
            )
            backpointers.append(
                (to_content[1] > to_content[0], to_boilerplate[1] > to_boilerplate[0])
            )
            content_score = max(to_content)
            boilerplate_score = max(to_boilerplate) + score
        labels[end - 1] = boilerplate_score > content_score
        for line in range(end - 2, start - 1, -1):
            labels[line] = backpointers[line - start][labels[line + 1]]
    return np.array(labels, bool)


def compute_nll_gradient(
    model: LineModel, features: np.ndarray, labels: np.ndarray
) -> LineModel:
    """Compute the gradient of the mean per-line negative log-likelihood using forward-backward.

    ``features`` has shape ``[sequence, line, feature]`` and ``labels`` has ``[sequence, line]``.
    """
    emissions = (features @ model.weights)[..., None] * [0, 1]
    edge_scores = model.transitions + emissions[:, 1:, None, :]
    alpha = emissions.copy()
    beta = np.zeros_like(emissions)
    for line in range(1, emissions.shape[1]):
        alpha[:, line] = np.logaddexp.reduce(
            alpha[:, line - 1, :, None] + edge_scores[:, line - 1], 1
        )
        beta[:, -1 - line] = np.logaddexp.reduce(
            edge_scores[:, -line] + beta[:, -line, None, :], 2
        )
    alpha -= np.logaddexp.reduce(alpha[:, -1], 1)[:, None, None]

    residuals = np.exp(alpha + beta)[..., 1] - labels
    expected = np.exp(alpha[:, :-1, :, None] + edge_scores + beta[:, 1:, None, :]).sum(
        (0, 1)
    )
    observed = np.bincount((2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4)
    grads = np.einsum("sl,slf->f", residuals, features), expected - observed.reshape(
        2, 2
    )
    return LineModel(*(grad / labels.size for grad in grads))


def fit_linear_chain_crf(
    features: np.ndarray, labels: np.ndarray, prior: LineModel, l2_penalty: float = 1e-3
) -> LineModel:
    """Fit the CRF by maximum likelihood, with L2 regularization towards ``prior``."""
    model = LineModel(*map(np.copy, prior))

    def compute_regularized_gradient() -> list[np.ndarray]:
        grads = compute_nll_gradient(model, features, labels)
        return [
            grad + l2_penalty * (param - prior_param)
            for grad, param, prior_param in zip(grads, model, prior)
        ]

    optimize_with_adam(model, compute_regularized_gradient, steps=120, rate=0.15)
    return model
