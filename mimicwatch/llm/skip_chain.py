"""A conditional random field on a graph with cycles, solved by loopy belief propagation.

Nodes have categorical features, and each edge type has one score table over pairs of labels.
With edges between neighbouring tokens and between distant similar ones, this is the skip-chain
model of Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in
Information Extraction" (2004).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mimicwatch.llm.training import optimize_with_adam

MAX_ROUNDS = 20
_TOLERANCE = 0.02
_LOG_ZERO = -50.0


class Graph(NamedTuple):
    """CRF input graph. ``weights`` scales feature scores; ``fixed`` is the known label, or -1."""

    features: np.ndarray  # [node, slot]
    weights: np.ndarray  # [node, 1]
    fixed: np.ndarray
    ends: np.ndarray  # [endpoint (0 or 1), edge]
    kinds: np.ndarray  # [edge]


class Potentials(NamedTuple):
    """Node and edge log-potentials."""

    nodes: np.ndarray  # [feature, label]
    edges: np.ndarray  # [edge type, first endpoint label, second endpoint label]


def compute_marginals(potentials: Potentials, graph: Graph) -> np.ndarray:
    """Return each node's label marginals: exact on a tree, approximate on a graph with cycles."""
    return _normalise(_run_belief_propagation(potentials, graph)[0])


def fit(
    graph: Graph,
    labels: np.ndarray,
    initial_potentials: Potentials,
    trainable_edge_mask: np.ndarray,
    steps: int = 45,
    l2_penalty: float = 0.02,
) -> Potentials:
    """Maximise the likelihood of the labels, using beliefs to approximate the exact marginals.

    Edge potentials outside ``trainable_edge_mask`` stay frozen at their initial values.
    """
    potentials = Potentials(*map(np.copy, initial_potentials))
    one_hot = np.eye(potentials.nodes.shape[1], dtype=np.float32)[labels]
    true_pairs = one_hot[graph.ends[0], :, None] * one_hot[graph.ends[1], None, :]
    edge_types = np.eye(len(potentials.edges), dtype=np.float32)[graph.kinds]

    def compute_gradients() -> Potentials:
        beliefs, messages = _run_belief_propagation(potentials, graph)
        grads = Potentials(
            *(
                l2_penalty * (param - init)
                for param, init in zip(potentials, initial_potentials)
            )
        )
        residuals = (_normalise(beliefs) - one_hot) * graph.weights
        for feature_ids in graph.features.T:
            _scatter_add_rows(grads.nodes, feature_ids, residuals)
        src_cavity, dst_cavity = _normalise(beliefs[graph.ends] - messages)
        pair_probs = (
            src_cavity[:, :, None]
            * np.exp(potentials.edges)[graph.kinds]
            * dst_cavity[:, None, :]
        )
        pair_probs /= pair_probs.sum(axis=(1, 2), keepdims=True)
        grads.edges[:] += (
            np.tensordot(edge_types, pair_probs - true_pairs, (0, 0))
            * trainable_edge_mask
        )
        return grads

    optimize_with_adam(potentials, compute_gradients, steps, rate=0.25)
    return potentials


def _run_belief_propagation(
    potentials: Potentials, graph: Graph
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log beliefs and the log messages into both endpoints of each edge.

    An edge is updated again only if a message into one of its endpoints changed by more than the
    tolerance. Converged regions are skipped, and disconnected components converge independently.
    """
    beliefs = (
        sum(potentials.nodes[feature_ids] for feature_ids in graph.features.T)
        * graph.weights
    )
    observed = np.flatnonzero(graph.fixed >= 0)
    beliefs[observed] = _LOG_ZERO
    beliefs[observed, graph.fixed[observed]] = -_LOG_ZERO
    edge_factors = np.exp(potentials.edges)
    messages = np.zeros((*graph.ends.shape, beliefs.shape[1]), beliefs.dtype)

    active_edges = np.arange(len(graph.kinds))
    for _ in range(MAX_ROUNDS):
        endpoints = graph.ends[:, active_edges]
        old_msgs = messages[:, active_edges]
        cavities = _normalise(beliefs[endpoints] - old_msgs)
        new_msgs = np.empty_like(old_msgs)
        for edge_type, factor in enumerate(edge_factors):
            mask = graph.kinds[active_edges] == edge_type
            new_msgs[0, mask], new_msgs[1, mask] = (
                cavities[1, mask] @ factor.T,
                cavities[0, mask] @ factor,
            )
        messages[:, active_edges] = new_msgs = np.log(new_msgs / new_msgs[..., :1])
        _scatter_add_rows(beliefs, endpoints.ravel(), new_msgs - old_msgs)

        changed = np.zeros(len(beliefs), bool)
        changed[endpoints[np.abs(new_msgs - old_msgs).max(axis=2) > _TOLERANCE]] = True
        active_edges = np.flatnonzero(changed[graph.ends[0]] | changed[graph.ends[1]])
        if not len(active_edges):
            break
    return beliefs, messages


def _normalise(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=-1, keepdims=True), _LOG_ZERO))
    return weights / weights.sum(axis=-1, keepdims=True)


def _scatter_add_rows(
    target: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = row_indices[:, None] * target.shape[1] + np.arange(target.shape[1])
    np.add.at(target.reshape(-1), flat_indices.ravel(), values.ravel())
