"""Forward and backward passes of a single-layer LSTM, run by a task for each mini-batch.

The network centers each window on its last value and predicts the change from that value, so an
untrained network gives the naive last-value forecast. All weights are stored in one flat vector
for easy averaging.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 12
# Daily changes in a min-max scaled series are small; this rescales them to about unit magnitude.
_GAIN = 8.0
_MAX_MOVE = 1000.0
# Rows: hidden state, input value, bias. Columns: forget, input and output gates, cell candidate.
_GATE_SHAPE = (HIDDEN + 2, 4 * HIDDEN)


def initialize_weights(seed: int) -> np.ndarray:
    """Return random gate weights with a forget gate bias of 1, and an all-zero output layer."""
    gates = np.random.default_rng(seed).uniform(-1, 1, _GATE_SHAPE) / np.sqrt(HIDDEN)
    gates[-1, :HIDDEN] = 1.0
    return np.concatenate([gates.ravel(), np.zeros(HIDDEN)]).astype(np.float32)


def _without_candidate_bias(gates: np.ndarray) -> np.ndarray:
    """Zero the candidate bias so a constant series gets a zero cell state and constant forecast."""
    gates = gates.reshape(_GATE_SHAPE).copy()
    gates[-1, -HIDDEN:] = 0
    return gates


def _forward(
    weights: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    gates = _without_candidate_bias(weights[:-HIDDEN])
    hidden = cell = np.zeros((len(windows), HIDDEN), weights.dtype)
    ones = np.ones(len(windows), weights.dtype)
    cache = []
    deltas = (_GAIN * (windows - windows[:, -1:])).clip(-_MAX_MOVE, _MAX_MOVE)
    for value in deltas.astype(weights.dtype).T:
        inputs = np.column_stack([hidden, value, ones])
        activations = np.tanh(inputs @ gates)
        forget_gate, in_gate, out_gate = np.split(
            0.5 + 0.5 * activations[:, :-HIDDEN], 3, axis=1
        )
        prev_cell = cell
        cell = forget_gate * cell + in_gate * activations[:, -HIDDEN:]
        tanh_cell = np.tanh(cell)
        hidden = out_gate * tanh_cell
        cache.append(
            (inputs, activations, forget_gate, in_gate, out_gate, prev_cell, tanh_cell)
        )
    return windows[:, -1] + hidden @ weights[-HIDDEN:] / _GAIN, hidden, cache


def predict(weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Predict the next value for each window, whose values are ordered oldest first."""
    return _forward(weights, windows)[0]


def compute_gradient(
    weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the gradient of half the mean squared error, using backpropagation through time."""
    predictions, hidden, cache = _forward(weights, windows)
    gates = _without_candidate_bias(weights[:-HIDDEN])
    error = ((predictions - targets) / (_GAIN * len(targets))).astype(weights.dtype)
    d_gates = np.zeros_like(gates)
    d_hidden = np.outer(error, weights[-HIDDEN:])
    d_cell = 0.0
    for (
        inputs,
        activations,
        forget_gate,
        in_gate,
        out_gate,
        prev_cell,
        tanh_cell,
    ) in reversed(cache):
        d_cell = d_cell + d_hidden * out_gate * (1 - tanh_cell**2)
        d_sigmoids = [
            d_cell * prev_cell,
            d_cell * activations[:, -HIDDEN:],
            d_hidden * tanh_cell,
        ]
        d_preact = np.hstack([0.5 * np.hstack(d_sigmoids), d_cell * in_gate]) * (
            1 - activations**2
        )
        d_gates += inputs.T @ d_preact
        d_hidden = d_preact @ gates[:HIDDEN].T
        d_cell = d_cell * forget_gate
    return np.concatenate([_without_candidate_bias(d_gates).ravel(), error @ hidden])
