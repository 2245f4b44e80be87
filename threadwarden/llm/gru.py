"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window.

Arrays have shape (position, direction, unit, window), so that one NumPy call advances both
directions of thousands of windows by one byte.
"""

from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8, so it is safe for padding short windows.
PADDING = 0xFF


class BiGru(NamedTuple):
    """Bidirectional GRU weights. Gate rows are ordered update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_units: int, n_labels: int, rng: np.random.Generator) -> "BiGru":
        """Initialise small random weights, biasing update gates to retain the previous state."""
        inputs = rng.normal(0, 0.1, (2, 3 * n_units, 256))
        inputs[:, :n_units] += 1
        recurrent = rng.normal(0, n_units**-0.5, (2, 3 * n_units, n_units))
        outputs = rng.normal(0, n_units**-0.5, (2, n_labels, n_units))
        weights = inputs, recurrent, outputs, np.zeros((n_labels, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes (window, position) to probabilities (position, label, window); 0 on padding."""
        probabilities = self._softmax(self._run(_stack_bidirectional(windows))[1:])
        probabilities *= (windows.T != PADDING)[:, None]
        return probabilities

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "BiGru":
        """Backpropagate the mean cross-entropy loss through time, ignoring padded positions."""
        symbols, cache = _stack_bidirectional(windows), []
        states = self._run(symbols, cache)
        valid_mask = windows.T != PADDING
        d_logits = self._softmax(states[1:])
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= valid_mask[:, None] / valid_mask.sum()
        d_logits = np.stack((d_logits, d_logits[::-1]), axis=1)
        d_state_from_logits = self.outputs.mT @ d_logits

        n = states.shape[2]
        d_inputs = np.empty((len(symbols), 2, 3 * n, len(labels)), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(symbols))):
            update, reset, candidate, hidden_proj = cache[t]
            d_state += d_state_from_logits[t]
            d_new = d_state * (1 - update)
            d_candidate = d_new * (1 - candidate * candidate)
            d_inputs[t, :, :n] = d_new * (states[t] - candidate) * update
            d_inputs[t, :, n : 2 * n] = d_candidate * hidden_proj * reset * (1 - reset)
            d_inputs[t, :, 2 * n :] = d_candidate
            d_hidden_proj = d_inputs[t].copy()
            d_hidden_proj[:, 2 * n :] *= reset
            d_recurrent += d_hidden_proj @ states[t].mT
            d_state = d_state * update + self.recurrent.mT @ d_hidden_proj

        d_outputs = (d_logits @ states[1:].mT).sum(axis=0)
        d_bias = d_logits[:, 0].sum(axis=(0, 2))[:, None]
        return BiGru(_sum_by_byte(d_inputs, symbols), d_recurrent, d_outputs, d_bias)

    def _run(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial and per-byte hidden states; append gate activations to ``cache``."""
        n = self.recurrent.shape[2]
        states = np.zeros(
            (len(symbols) + 1, 2, n, symbols.shape[2]), self.recurrent.dtype
        )
        input_proj = np.empty((2, 3 * n, symbols.shape[2]), states.dtype)
        for t, current in enumerate(symbols):
            for direction in range(2):
                self.inputs[direction].take(
                    current[direction], axis=1, out=input_proj[direction], mode="wrap"
                )
            hidden_proj = self.recurrent @ states[t]
            gates = _sigmoid_in_place(hidden_proj[:, : 2 * n] + input_proj[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            candidate = np.tanh(
                input_proj[:, 2 * n :] + reset * hidden_proj[:, 2 * n :]
            )
            np.add(candidate, update * (states[t] - candidate), out=states[t + 1])
            if cache is not None:
                cache.append((update, reset, candidate, hidden_proj[:, 2 * n :]))
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        scores = (
            self.outputs[0] @ states[:, 0]
            + self.outputs[1] @ states[::-1, 1]
            + self.bias
        )
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        return np.divide(scores, scores.sum(axis=1, keepdims=True), out=scores)


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack((windows.T, windows.T[::-1]), axis=1).astype(np.intp, order="C")


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _sum_by_byte(d_inputs: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    totals = np.empty((2, d_inputs.shape[2], 256), d_inputs.dtype)
    for direction, gate in np.ndindex(totals.shape[:2]):
        gradients = d_inputs[:, direction, gate].ravel()
        totals[direction, gate] = np.bincount(
            symbols[:, direction].ravel(), gradients, 256
        )
    return totals
