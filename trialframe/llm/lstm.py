"""A small bidirectional LSTM for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from trialframe.llm.arrays import lengths_to_offsets, segment_ids


class BiLstm(NamedTuple):
    """Weights for an input layer, a forward and a backward LSTM, and an output layer.

    A skip connection feeds the input layer to the output layer, so the LSTMs only model context.
    """

    embed: np.ndarray
    to_gates: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    read_input: np.ndarray
    read_states: np.ndarray

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``features``, which holds the concatenated sequences."""
        return _ForwardPass(self, features, lengths).logits


def train_lstm(
    features: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    n_steps: int,
    width: int = 24,
    batch_size: int = 16,
    seed: int = 0,
) -> BiLstm:
    """Train a network on labelled sequences with Adam, using length-bucketed minibatches."""
    rng = np.random.default_rng(seed)
    gate_shape = (2, width, 4 * width)
    shapes = (
        (features[0].shape[1], width),
        gate_shape,
        gate_shape,
        (2, 1, 4 * width),
        (width,),
        (2, 1, width),
    )
    network = BiLstm(
        *[rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    )
    means, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    lengths = np.array([len(sequence) for sequence in labels])
    batches = np.array_split(
        lengths.argsort(kind="stable"), -(-len(lengths) // batch_size)
    )
    for step in range(1, n_steps + 1):
        batch = batches[rng.integers(len(batches))]
        forward = _ForwardPass(
            network, np.concatenate([features[i] for i in batch]), lengths[batch]
        )
        gradients = forward.gradients(np.concatenate([labels[i] for i in batch]))
        learning_rate = 0.03 * (1 - step / (n_steps + 1))
        for weights, gradient, mean, variance in zip(
            network, gradients, means, variances
        ):
            mean += 0.1 * (gradient - mean)
            variance += 0.01 * (gradient**2 - variance)
            update = (
                mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (update + 0.1 * weights)
    return network


class _ForwardPass:
    """A forward pass over a batch of sequences that caches activations for backpropagation.

    States are packed in time-major order, longest sequence first. This avoids padding, and the
    sequences active at each time step are a prefix of those active at the previous step.
    """

    def __init__(
        self, network: BiLstm, features: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.network, self.features = network, features
        seq_ids = segment_ids(lengths)
        timesteps = np.arange(len(seq_ids)) - lengths_to_offsets(lengths)[seq_ids]
        forward_order = np.lexsort((-lengths[seq_ids], timesteps))
        self.rows = np.stack(
            [
                forward_order,
                forward_order + (lengths[seq_ids] - 1 - 2 * timesteps)[forward_order],
            ]
        )
        offsets = lengths_to_offsets(np.bincount(timesteps)).tolist()
        self.steps = [
            (
                slice(start, end),
                (
                    None
                    if prev_start is None
                    else slice(prev_start, prev_start + end - start)
                ),
            )
            for prev_start, start, end in zip([None, *offsets], offsets, offsets[1:])
        ]

        self.inputs = np.tanh(features @ network.embed)
        self.gates = self.inputs[self.rows] @ network.to_gates + network.gate_bias
        self.cells, self.states = np.empty(
            (2, 2, *self.inputs.shape), self.inputs.dtype
        )
        for curr, prev in self.steps:
            gates = self.gates[:, curr]
            if prev:
                gates += self.states[:, prev] @ network.recurrent
            gates[:] = _sigmoid(gates)
            input_gate, forget_gate, output_gate, cell_gate = _split_gates(gates)
            cells = input_gate * (2 * cell_gate - 1) + (
                forget_gate * self.cells[:, prev] if prev else 0
            )
            self.cells[:, curr], self.states[:, curr] = cells, output_gate * np.tanh(
                cells
            )
        context = (self.states * network.read_states).sum(axis=2)
        self.logits = self.inputs @ network.read_input + self._by_row(context)

    def gradients(self, labels: np.ndarray) -> BiLstm:
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        network = self.network
        d_logits = (_sigmoid(self.logits) - labels) / len(labels)
        d_context = d_logits[self.rows][..., None]
        d_states = d_context * network.read_states
        d_cells = np.zeros_like(self.cells)
        d_gates = self.gates * (1 - self.gates)
        d_recurrent = np.zeros_like(network.recurrent)
        for curr, prev in reversed(self.steps):
            input_gate, forget_gate, output_gate, cell_gate = _split_gates(
                self.gates[:, curr]
            )
            cell_tanh = np.tanh(self.cells[:, curr])
            d_cell = d_cells[:, curr] + d_states[:, curr] * output_gate * (
                1 - cell_tanh**2
            )
            d_input_gate, d_forget_gate, d_output_gate, d_cell_gate = _split_gates(
                d_gates[:, curr]
            )
            d_input_gate *= d_cell * (2 * cell_gate - 1)
            d_forget_gate *= d_cell * self.cells[:, prev] if prev else 0
            d_output_gate *= d_states[:, curr] * cell_tanh
            d_cell_gate *= 2 * d_cell * input_gate
            if prev:
                d_cells[:, prev] += d_cell * forget_gate
                d_states[:, prev] += d_gates[:, curr] @ network.recurrent.swapaxes(1, 2)
                d_recurrent += self.states[:, prev].swapaxes(1, 2) @ d_gates[:, curr]

        d_inputs = self._by_row(d_gates @ network.to_gates.swapaxes(1, 2))
        d_inputs += np.outer(d_logits, network.read_input)
        return BiLstm(
            embed=self.features.T @ (d_inputs * (1 - self.inputs**2)),
            to_gates=self.inputs[self.rows].swapaxes(1, 2) @ d_gates,
            recurrent=d_recurrent,
            gate_bias=d_gates.sum(axis=1, keepdims=True),
            read_input=self.inputs.T @ d_logits,
            read_states=(self.states * d_context).sum(axis=1, keepdims=True),
        )

    def _by_row(self, values: np.ndarray) -> np.ndarray:
        """Sum the values from both directions, restoring the row order of the input features."""
        total = np.empty_like(values[0])
        total[self.rows[0]] = values[0]
        total[self.rows[1]] += values[1]
        return total


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    width = gates.shape[2] // 4
    return [gates[..., start : start + width] for start in range(0, 4 * width, width)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
