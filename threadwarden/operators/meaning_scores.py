"""Vectorized batch scoring for the abbreviation model.

Spark interprets lambdas one element at a time, and the model needs one evaluation per (feature,
meaning) pair. This module instead stores each feature as a row of a weight matrix. Summation order
is the same as in Spark, so the scores are bitwise identical.
"""

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadwarden.operators.lookup import group_into_lists
from threadwarden.operators.tfidf import Term

_SCORES_AT_ONCE = 1 << 20


class _SparseFeatures(NamedTuple):
    """Weight matrix row indices and feature values, sorted by text or span index (``owners``)."""

    owners: np.ndarray
    rows: np.ndarray
    values: np.ndarray


class MeaningMatrix:
    """A weight matrix with one row per feature and one column per meaning."""

    def __init__(
        self,
        meanings: Sequence[str],
        weights: Mapping[str, Sequence[float]],
        bias: str,
        terms: Sequence[Term],
        term_prefix: str,
    ):
        self._meanings = pa.array(meanings, pa.string())
        self._keys = pa.array(list(weights), pa.string())
        # Features without weights map to the trailing all-zero row.
        self._matrix = np.array([*weights.values(), [0.0] * len(meanings)])
        self._bias = np.array(weights.get(bias, self._matrix[-1]))
        self._terms = pa.array([t.term for t in terms], pa.string())
        self._indexes = np.array([t.term_index for t in terms], np.int64)
        self._idf = np.array([t.idf for t in terms])
        term_keys = pa.array([term_prefix + t.term for t in terms], pa.string())
        self._term_rows = self._rows_of(term_keys)

    def best(self, terms: pa.ListArray, span_keys: pa.ListArray) -> pa.ListArray:
        """Predict each span's ``origin`` and ``score`` from its feature keys and its text's terms."""
        spans = span_keys.flatten()
        text_indices = _parent_indices(span_keys)
        row_indices = self._rows_of(spans.flatten())
        span_features = _SparseFeatures(
            _parent_indices(spans), row_indices, np.ones(len(row_indices))
        )
        context_features = self._context(terms)
        best_indices = np.zeros(len(spans), np.int64)
        best_scores = np.zeros(len(spans))
        batch_size = max(1, _SCORES_AT_ONCE // len(self._meanings))
        for start in range(0, len(spans), batch_size):
            batch = np.arange(start, min(start + batch_size, len(spans)))
            unique_texts, inverse_indices = np.unique(
                text_indices[batch], return_inverse=True
            )
            context_scores = self._plus(
                np.tile(self._bias, (len(unique_texts), 1)),
                unique_texts,
                context_features,
            )
            scores = self._plus(context_scores[inverse_indices], batch, span_features)
            best_indices[batch], best_scores[batch] = scores.argmax(axis=1), scores.max(
                axis=1
            )
        fields = [self._meanings.take(best_indices), pa.array(best_scores)]
        predictions = pa.StructArray.from_arrays(fields, ["origin", "score"])
        return group_into_lists(predictions, text_indices, len(span_keys))

    def _rows_of(self, keys: pa.Array) -> np.ndarray:
        return pc.index_in(keys, self._keys).fill_null(len(self._keys)).to_numpy()

    def _context(self, terms: pa.ListArray) -> _SparseFeatures:
        """Compute the L2-normalized TF-IDF vector of each text."""
        positions = pc.index_in(terms.flatten(), self._terms).fill_null(-1).to_numpy()
        is_known = positions >= 0
        n_terms = len(self._terms)
        text_term_keys = (
            _parent_indices(terms)[is_known] * n_terms
            + self._indexes[positions[is_known]]
        )
        unique_keys, counts = np.unique(text_term_keys, return_counts=True)
        text_indices, term_indices = np.divmod(unique_keys, n_terms)
        tfidf = counts * self._idf[term_indices]
        norms = np.sqrt(sys.float_info.min + np.bincount(text_indices, tfidf * tfidf))
        return _SparseFeatures(
            text_indices, self._term_rows[term_indices], tfidf / norms[text_indices]
        )

    def _plus(
        self, scores: np.ndarray, owners: np.ndarray, features: _SparseFeatures
    ) -> np.ndarray:
        """Add each text's or span's weighted features to ``scores`` in place, in feature order."""
        cursors, ends = (
            np.searchsorted(features.owners, owners, side) for side in ("left", "right")
        )
        active = np.flatnonzero(cursors < ends)
        while len(active):
            positions = cursors[active]
            scores[active] += (
                self._matrix[features.rows[positions]]
                * features.values[positions, None]
            )
            cursors[active] += 1
            active = active[positions + 1 < ends[active]]
        return scores


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
