"""The forward-backward algorithm for hidden Markov models, vectorised across sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from threadwarden.llm import ragged


class Hmm(NamedTuple):
    """HMM probabilities or expected counts, shaped (state), (state, next state), (symbol, state)."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_rows(cls, rows: np.ndarray) -> "Hmm":
        """Unpack a model from the ``np.vstack`` of its three arrays, with one column per state."""
        n_states = rows.shape[1]
        return cls(rows[0], rows[1 : n_states + 1], rows[n_states + 1 :])

    def normalised(self, symbol_prior: np.ndarray) -> "Hmm":
        """Convert counts to probabilities, splitting each symbol's prior by state occupancy."""
        initial = self.initial + 1
        transitions = self.transitions + 1
        occupancy = self.emissions.sum(axis=0) + 1
        emissions = self.emissions + np.outer(symbol_prior, occupancy / occupancy.sum())
        return Hmm(
            initial / initial.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each sequence's log10 likelihood over all paths from its scaling factors."""
        scales = np.empty(len(symbols))
        for indices, _, _, scale in self._forward(symbols, lengths):
            scales[indices] = scale
        return ragged.sums(np.log10(scales, out=scales), lengths)

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> "Hmm":
        """Run the Baum-Welch E-step using the scaled forward-backward algorithm."""
        steps = list(self._forward(symbols, lengths))
        transition_sums = np.zeros(self.transitions.shape)
        weighted_beta = np.empty((0, len(self.initial)), self.initial.dtype)
        for _, emission_probs, alpha, scale in reversed(steps):
            active = slice(len(weighted_beta))
            beta = weighted_beta @ self.transitions.T
            transition_sums += alpha[active].T @ weighted_beta
            # From here on, alpha holds the state posteriors.
            alpha[active] *= beta
            emission_probs[active] *= beta
            weighted_beta = emission_probs / scale[:, None]
        observed = symbols[np.concatenate([step[0] for step in steps])].astype(np.intp)
        posteriors = np.concatenate([step[2] for step in steps])
        emissions = [
            np.bincount(observed, gamma, len(self.emissions)) for gamma in posteriors.T
        ]
        return Hmm(
            steps[0][2].sum(axis=0),
            transition_sums * self.transitions,
            np.column_stack(emissions),
        )

    def _forward(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield symbol indices, emission probabilities, scaled alpha and scale for each position.

        Sequences are sorted longest first, so those still active are always the leading rows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = ragged.lengths_to_offsets(lengths)[order]
        n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        ones = np.ones_like(self.initial)
        predicted = np.broadcast_to(self.initial, (len(lengths), len(self.initial)))
        for position, n in enumerate(n_active.tolist()):
            indices = starts[:n] + position
            emission_probs = self.emissions.take(symbols.take(indices), axis=0)
            alpha = predicted[:n] * emission_probs
            scale = alpha.dot(ones)
            alpha /= scale[:, None]
            predicted = alpha.dot(self.transitions)
            yield indices, emission_probs, alpha, scale
