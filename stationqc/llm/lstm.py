"""A small bidirectional LSTM that outputs one logit per sequence element.

Sequences are concatenated into a single matrix. Each timestep advances all active sequences
in both directions at once, so no padding or truncation is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from stationqc.llm.words import counts_to_offsets

_DIRECTIONS = np.array([[0], [1]])


class Network(NamedTuple):
    """Parameters of the dense layer, both LSTM directions, and an output layer over their concatenated outputs."""

    dense: np.ndarray
    dense_bias: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_network(
    input_size: int, dense: int, hidden: int, random: np.random.Generator
) -> Network:
    """Initialize a network with random weights and a positive forget gate bias."""

    def init_weights(*shape: int) -> np.ndarray:
        return random.normal(0, shape[-2] ** -0.5, shape)

    gate_bias = np.tile(np.repeat([0.0, 2.0, 0.0, 0.0], hidden), (2, 1, 1))
    gates = [
        init_weights(2, dense, 4 * hidden),
        init_weights(2, hidden, 4 * hidden),
        gate_bias,
    ]
    params = [
        init_weights(input_size, dense),
        np.zeros(dense),
        *gates,
        init_weights(dense + 2 * hidden, 1)[:, 0],
        np.zeros(1),
    ]
    return Network(*(param.astype(np.float32) for param in params))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _iter_timestep_rows(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices for each timestep, longest sequences first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first = offsets[:-1][order]
    last = offsets[1:][order] - 1
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield np.stack([first[:n_active] + step, last[:n_active] - step])


def _forward(
    network: Network, inputs: np.ndarray, offsets: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the features fed to the output layer. If given, ``cache`` collects activations for the backward pass."""
    hidden = network.state_gates.shape[1]
    dense = np.maximum(inputs @ network.dense + network.dense_bias, 0)
    states = np.zeros((2, len(inputs), hidden), dense.dtype)
    state = cell = np.zeros((2, len(offsets) - 1, hidden), dense.dtype)
    for rows in _iter_timestep_rows(offsets):
        prev_state = state[:, : rows.shape[1]]
        prev_cell = cell[:, : rows.shape[1]]
        preacts = (
            dense[rows] @ network.input_gates
            + prev_state @ network.state_gates
            + network.gate_bias
        )
        gates = _sigmoid(preacts[..., : 3 * hidden])
        candidate = np.tanh(preacts[..., 3 * hidden :])
        in_gate = gates[..., :hidden]
        forget_gate = gates[..., hidden : 2 * hidden]
        out_gate = gates[..., 2 * hidden :]
        cell = forget_gate * prev_cell + in_gate * candidate
        tanh_cell = np.tanh(cell)
        states[_DIRECTIONS, rows] = state = out_gate * tanh_cell
        if cache is not None:
            cache.append(
                (
                    rows,
                    prev_state,
                    prev_cell,
                    in_gate,
                    forget_gate,
                    out_gate,
                    candidate,
                    tanh_cell,
                )
            )
    return np.hstack([dense, *states])


def compute_logits(
    network: Network, inputs: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return one logit per row of ``inputs``, where sequence ``i`` is ``inputs[offsets[i]:offsets[i + 1]]``."""
    return _forward(network, inputs, offsets) @ network.output + network.output_bias


def compute_gradients(
    network: Network, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute mean cross-entropy gradients by backpropagation through time. Negative labels mark unlabelled rows."""
    width = network.dense.shape[1]
    hidden = network.state_gates.shape[1]
    cache = []
    features = _forward(network, inputs, offsets, cache)
    d_logits = (_sigmoid(features @ network.output + network.output_bias) - labels) * (
        labels >= 0
    )
    d_logits = (d_logits / max(np.count_nonzero(labels >= 0), 1)).astype(features.dtype)
    d_dense, d_forward, d_backward = np.split(
        np.outer(d_logits, network.output), [width, width + hidden], axis=1
    )

    d_states = np.stack([d_forward, d_backward])
    d_preacts = np.zeros((2, len(inputs), 4 * hidden), features.dtype)
    prev_states = np.zeros_like(d_states)
    d_state_next, d_cell_next = np.zeros(
        (2, 2, len(offsets) - 1, hidden), features.dtype
    )
    for (
        rows,
        prev_state,
        prev_cell,
        in_gate,
        forget_gate,
        out_gate,
        candidate,
        tanh_cell,
    ) in reversed(cache):
        active = slice(rows.shape[1])
        d_state = d_states[_DIRECTIONS, rows] + d_state_next[:, active]
        d_cell = d_state * out_gate * (1 - tanh_cell**2) + d_cell_next[:, active]
        gate_grads = [
            d_cell * candidate * in_gate * (1 - in_gate),
            d_cell * prev_cell * forget_gate * (1 - forget_gate),
            d_state * tanh_cell * out_gate * (1 - out_gate),
            d_cell * in_gate * (1 - candidate**2),
        ]
        d_preacts[_DIRECTIONS, rows] = d_step = np.concatenate(gate_grads, axis=2)
        prev_states[_DIRECTIONS, rows] = prev_state
        d_state_next[:, active], d_cell_next[:, active] = (
            d_step @ network.state_gates.mT,
            d_cell * forget_gate,
        )

    dense = features[:, :width]
    d_dense = (d_dense + (d_preacts @ network.input_gates.mT).sum(axis=0)) * (dense > 0)
    d_gates = [
        dense.T @ d_preacts,
        prev_states.mT @ d_preacts,
        d_preacts.sum(axis=1, keepdims=True),
    ]
    return Network(
        inputs.T @ d_dense,
        d_dense.sum(axis=0),
        *d_gates,
        d_logits @ features,
        d_logits.sum(keepdims=True),
    )


def train(
    network: Network,
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    random: np.random.Generator,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> None:
    """Fit ``network`` in place to (inputs, labels) pairs using AdamW with linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        inputs, labels = zip(
            *(
                sequences[index]
                for index in random.integers(len(sequences), size=batch_size)
            )
        )
        offsets = counts_to_offsets(
            np.array([len(seq_labels) for seq_labels in labels])
        )
        grads = compute_gradients(
            network, np.concatenate(inputs), offsets, np.concatenate(labels)
        )
        step_size = learning_rate * (1 - (step - 1) / n_steps)
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            param -= step_size * (direction + 0.05 * param)
