"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

Window arrays have shape (position, window). Both directions are computed in the same array operations, and their
weights are indexed by (gate, direction), with the gates ordered as update, reset and candidate.
The update and reset gates use a hard sigmoid (clipping to [0, 1]), which costs a tenth of the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. This byte never occurs in UTF-8.
PADDING = 0xFF

_GATE_ROW_OFFSETS = 256 * np.arange(6).reshape(3, 2, 1)


class ByteGru(NamedTuple):
    """GRU weights. Each byte's rows in ``inputs`` combine its embedding, input weights and bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_hidden: int, n_classes: int, rng: np.random.Generator) -> ByteGru:
        """Initialize small random weights, with the update and reset gates biased to 0.5."""
        shapes = [
            (3 * 2 * 256, n_hidden),
            (3, 2, n_hidden, n_hidden),
            (2, n_classes, n_hidden),
            (n_classes, 1),
        ]
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        network.inputs[: 2 * 2 * 256] += 0.5
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (position, class, window)."""
        return self._classify(self._states(windows))

    def _states(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return hidden states indexed by (step, direction, window), starting with the all-zero initial state."""
        symbols = np.stack([windows, windows[::-1]], axis=1)
        states = np.zeros(
            (len(windows) + 1, 2, windows.shape[1], self.inputs.shape[1]),
            self.inputs.dtype,
        )
        for step_bytes, state, next_state in zip(symbols, states, states[1:]):
            rows = step_bytes + _GATE_ROW_OFFSETS
            gates = self.inputs.take(rows, axis=0)
            hidden_proj = state @ self.recurrent
            gates[:2] += hidden_proj[:2]
            gates[:2].clip(0, 1, out=gates[:2])
            update, reset, candidate = gates
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if tape is not None:
                tape.append((rows, update, reset, candidate, hidden_proj[2]))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states[1:].mT
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute the gradient of the mean cross-entropy over non-padding bytes by backpropagation through time."""
        tape: list = []
        states = self._states(windows, tape)
        d_logits = self._classify(states)
        is_text = windows != PADDING
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= is_text[:, None] / is_text.sum()
        d_steps = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_from_output = d_steps.mT @ self.output
        d_state = np.zeros_like(states[0])
        d_recurrent = np.zeros_like(self.recurrent)
        d_gates = []
        for step in reversed(range(len(windows))):
            _, update, reset, candidate, hidden_proj = tape[step]
            d_state = d_state + d_from_output[step]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (states[step] - candidate) * _gate_derivative(update)
            d_reset = d_candidate * hidden_proj * _gate_derivative(reset)
            d_gates.append(np.stack([d_update, d_reset, d_candidate]))
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += states[step].mT @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ self.recurrent.mT).sum(axis=0)
        rows = np.ravel([entry[0] for entry in reversed(tape)])
        d_units = np.reshape(d_gates, (len(rows), -1)).T
        d_inputs = np.stack(
            [np.bincount(rows, d_unit, len(self.inputs)) for d_unit in d_units], axis=1
        )
        return ByteGru(
            d_inputs,
            d_recurrent,
            (d_steps @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step (Kingma and Ba, 2015) per learning rate, each on a batch of windows and labels."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
            for weights, grad, m, v in zip(
                self, self.gradient(*batch), first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                weights -= (
                    lr * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return (gate > 0) & (gate < 1)
