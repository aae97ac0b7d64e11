"""A small bidirectional gated recurrent network that labels every byte of a sequence.

Each direction is a GRU (Cho et al., 2014). Its gates and candidate use the softsign function
``x / (1 + |x|)``, which has the shape of tanh at a quarter of the cost. Sequences are processed in
batches: tokens have shape ``[step, batch]`` and hidden states ``[direction, unit, batch]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding token for positions past the end of a sequence.
PAD = 256


class BiGRUWeights(NamedTuple):
    """Network weights. The gate axis holds the reset gates, update gates, then candidates."""

    inputs: np.ndarray  # [direction, token, gate]
    recurrent: np.ndarray  # [direction, gate, unit]
    outputs: np.ndarray  # [direction, label, unit]
    bias: np.ndarray  # [label, 1]


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(num_labels: int, units: int, rng: np.random.Generator) -> BiGRUWeights:
    """Initialize random weights, biasing the update gates to cover a range of time scales."""
    inputs = rng.normal(0, 0.5, (2, PAD + 1, 3 * units))
    inputs[:, :, units : 2 * units] += np.geomspace(1, 16, units) - 2
    recurrent = rng.normal(0, units**-0.5, (2, 3 * units, units))
    outputs = rng.normal(0, units**-0.5, (2, num_labels, units))
    weights = inputs, recurrent, outputs, np.zeros((num_labels, 1))
    return BiGRUWeights(*(array.astype(np.float32) for array in weights))


def predict_label_probabilities(
    network: BiGRUWeights, tokens: np.ndarray
) -> np.ndarray:
    """Return the label probabilities at each position, with shape ``[step, label, batch]``."""
    return _softmax(
        network, (step.state for step in _forward_pass(network, tokens)), tokens.shape
    )


def compute_loss_and_gradient(
    network: BiGRUWeights, tokens: np.ndarray, labels: np.ndarray
) -> tuple[float, BiGRUWeights]:
    """Return the mean cross-entropy loss over all non-padding positions, and its gradient.

    Each position is scored against its sequence's label. The gradient is computed by full
    backpropagation through time in both directions.
    """
    steps = list(_forward_pass(network, tokens))
    mask = tokens != PAD
    loss_weights = (mask / mask.sum()).astype(network.bias.dtype)
    batch_indices = np.arange(len(labels))
    d_logits = _softmax(network, (step.state for step in steps), tokens.shape)
    loss = -(np.log(d_logits[:, labels, batch_indices] + 1e-12) * loss_weights).sum()
    d_logits[:, labels, batch_indices] -= 1
    d_logits *= loss_weights[:, None]

    units = network.recurrent.shape[2]
    grads = BiGRUWeights(
        *map(np.zeros_like, network[:3]), d_logits.sum((0, 2))[:, None]
    )
    stacked_d_logits = _stack_directions(d_logits)
    stacked_mask = _stack_directions(mask)[:, :, None]
    d_input_proj = np.empty((len(steps), 2, 3 * units, len(labels)), d_logits.dtype)
    d_state = np.zeros_like(steps[0].state)
    for t, step in reversed(list(enumerate(steps))):
        grads.outputs[:] += stacked_d_logits[t] @ step.state.swapaxes(1, 2)
        d_state = (
            d_state + network.outputs.swapaxes(1, 2) @ stacked_d_logits[t]
        ) * stacked_mask[t]
        reset = step.gates[:, :units]
        update = step.gates[:, units:]
        d_candidate = d_state * (1 - update) * (1 - np.abs(step.candidate)) ** 2
        d_reset = d_candidate * step.recalled
        d_update = d_state * (step.before - step.candidate)
        d_gates = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_gates[:, : 2 * units] *= (1 - np.abs(2 * step.gates - 1)) ** 2 / 2
        d_input_proj[t] = d_gates
        d_gates[:, 2 * units :] *= reset
        grads.recurrent[:] += d_gates @ step.before.swapaxes(1, 2)
        d_state = d_state * update + network.recurrent.swapaxes(1, 2) @ d_gates
    for direction, flat_tokens in enumerate((tokens.ravel(), tokens[::-1].ravel())):
        for gate in range(3 * units):
            d_gates = d_input_proj[:, direction, gate].ravel()
            grads.inputs[direction, :, gate] = np.bincount(
                flat_tokens, d_gates, PAD + 1
            )
    return float(loss), grads


def _stack_directions(values: np.ndarray) -> np.ndarray:
    """Stack ``[step, ...]`` values with their time-reversed copy as ``[step, direction, ...]``."""
    return np.stack([values, values[::-1]], axis=1)


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _forward_pass(network: BiGRUWeights, tokens: np.ndarray) -> Iterator[_StepCache]:
    """Run both directions. The state is zeroed at padding, so padding never affects the result."""
    units = network.recurrent.shape[2]
    embeddings = network.inputs.reshape(-1, 3 * units)
    stacked_tokens = _stack_directions(tokens)
    padding_by_step = (stacked_tokens == PAD).any(axis=(1, 2))
    state = np.zeros((2, units, tokens.shape[1]), embeddings.dtype)
    for step_tokens, has_padding in zip(stacked_tokens, padding_by_step):
        input_proj = embeddings.take(step_tokens + [[0], [PAD + 1]], axis=0).swapaxes(
            1, 2
        )
        recurrent_proj = network.recurrent @ state
        gates = _softsign(recurrent_proj[:, : 2 * units] + input_proj[:, : 2 * units])
        gates += 1
        gates *= 0.5
        candidate = gates[:, :units] * recurrent_proj[:, 2 * units :]
        candidate += input_proj[:, 2 * units :]
        prev_state = state
        state = state - _softsign(candidate)
        state *= gates[:, units:]
        state += candidate
        if has_padding:
            state *= (step_tokens != PAD)[:, None].astype(state.dtype)
        yield _StepCache(
            prev_state, gates, recurrent_proj[:, 2 * units :], candidate, state
        )


def _softmax(
    network: BiGRUWeights, states: Iterator[np.ndarray], shape: tuple
) -> np.ndarray:
    scores = np.tile(network.bias, (shape[0], 1, shape[1]))
    for t, state in enumerate(states):
        forward, backward = network.outputs @ state
        scores[t] += forward
        scores[-1 - t] += backward
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
