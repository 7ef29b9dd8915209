"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

A batch of windows is an array of shape (steps, windows) with values 0 to 255, right-padded with
``PAD``. Both directions are computed together along a leading axis of length two.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256
_N_SYMBOLS = PAD + 1
_RESET, _UPDATE, _CANDIDATE = range(3)
# Padding saturates the update gate, so padded steps leave the hidden state unchanged.
_PAD_GATE_BIAS = 60.0


class Weights(NamedTuple):
    """The parameters of the network, or their gradients."""

    inputs: np.ndarray  # (gates, directions * symbols, units)
    recurrent: np.ndarray  # (gates, directions, units, units)
    output: np.ndarray  # (directions, classes, units)
    bias: np.ndarray  # (classes, 1)


def init_weights(n_units: int, n_classes: int, rng: np.random.Generator) -> Weights:
    """Initialize the network with small random weights."""
    scale = n_units**-0.5
    inputs = rng.normal(0, 0.3, (3, 2 * _N_SYMBOLS, n_units))
    inputs[_UPDATE, PAD::_N_SYMBOLS] = _PAD_GATE_BIAS
    recurrent = rng.uniform(-scale, scale, (3, 2, n_units, n_units))
    output = rng.uniform(-scale, scale, (2, n_classes, n_units))
    params = (inputs, recurrent, output, np.zeros((n_classes, 1)))
    return Weights(*(param.astype(np.float32) for param in params))


def predict_proba(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return the class probabilities of every position, shaped (steps, classes, windows)."""
    return _classify(
        weights, _compute_hidden_states(weights, _to_bidirectional_input(windows))
    )


def _to_bidirectional_input(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _N_SYMBOLS], axis=1).astype(np.intp)


def _compute_hidden_states(
    weights: Weights, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the forward pass and return the hidden states. Row 0 is the initial zero state.

    If given, ``cache`` collects the activations needed by the backward pass.
    """
    n_steps, *batch_shape = symbols.shape
    states = np.empty(
        (n_steps + 1, *batch_shape, weights.inputs.shape[-1]), weights.inputs.dtype
    )
    states[0] = 0
    for step in range(n_steps):
        gates = weights.inputs.take(symbols[step], axis=1)
        hidden_proj = states[step] @ weights.recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        _sigmoid_in_place(sigmoid_gates)
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        state = np.subtract(states[step], candidate, out=states[step + 1])
        state *= gates[_UPDATE]
        state += candidate
        if cache is not None:
            cache.append((gates, hidden_proj[_CANDIDATE]))
    return states


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _classify(weights: Weights, states: np.ndarray) -> np.ndarray:
    direction_logits = weights.output @ states[1:].swapaxes(-1, -2)
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean cross-entropy loss through time, excluding padded positions."""
    symbols = _to_bidirectional_input(windows)
    cache = []
    valid_mask = windows != PAD
    states = _compute_hidden_states(weights, symbols, cache)
    d_logits = _classify(weights, states)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= valid_mask[:, None] / valid_mask.sum()
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_output_states = d_direction_logits.swapaxes(-1, -2) @ weights.output

    d_gates = np.empty((3, *d_output_states.shape), states.dtype)
    d_recurrent = np.zeros_like(weights.recurrent)
    d_state = np.zeros_like(states[0])
    recurrent_transposed = np.ascontiguousarray(weights.recurrent.swapaxes(-1, -2))
    for step in reversed(range(len(windows))):
        (reset, update, candidate), hidden_proj = cache[step]
        d_state += d_output_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (states[step] - candidate) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_gates[:, step] = d_reset, d_update, d_candidate
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
        d_recurrent += states[step].swapaxes(-1, -2) @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(axis=0)

    _, n_rows, n_units = weights.inputs.shape
    flat_indices = (symbols[..., None] * n_units + np.arange(n_units)).ravel()
    d_inputs = np.stack(
        [
            np.bincount(flat_indices, d_gate.ravel(), n_rows * n_units)
            for d_gate in d_gates
        ]
    )
    return Weights(
        d_inputs.reshape(weights.inputs.shape).astype(states.dtype),
        d_recurrent,
        (d_direction_logits @ states[1:]).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update ``weights`` in place with one Adam step per batch of windows and labels."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step, (learning_rate, (windows, labels)) in enumerate(
        zip(learning_rates, batches), 1
    ):
        step_size = learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        grads = compute_gradients(weights, windows, labels)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
