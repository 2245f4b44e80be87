"""Exact Jaccard search with set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

A set is represented by its size and its weighted tokens in a global order. Its remaining elements
are unique to it and are treated as sorting first. Each pair is checked once: the later set, by size
and then id, probes an index containing the earlier one.

*Index-level skipping.* Each token's inverted list is partitioned into blocks by set size, and each
block is sorted by token position. Once an entry's position is too large to reach the required
overlap, the same holds for all later entries, so the rest of the block is skipped.

*Answer-level skipping.* Similar sets probe consecutively, so a probe's overlaps can be updated
incrementally from the previous probe's by adding the inverted lists of added tokens and subtracting
those of removed tokens. This is done whenever it is cheaper than recomputing them.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from threadwarden.llm import ragged


class TokenSet(NamedTuple):
    """A weighted token set representing ``n_copies`` documents."""

    id: int
    size: int
    n_copies: int
    tokens: np.ndarray
    weights: np.ndarray

    def weight_from(self) -> np.ndarray:
        """Return the suffix sums of the weights, which bound the overlap from each token onward."""
        return np.cumsum(self.weights[::-1], dtype=np.int64)[::-1]


def min_required_overlap(sizes, other_sizes, threshold: Fraction):
    """Return the minimum overlap for sets of these sizes to reach the Jaccard threshold."""
    return -(
        -(sizes + other_sizes)
        * threshold.numerator
        // sum(threshold.as_integer_ratio())
    )


class SkipIndex:
    """An inverted index over a bounded number of sets that supports any number of probes.

    ``n_skipped`` counts skipped list entries; ``n_derived`` counts incrementally computed overlaps.
    """

    def __init__(self, sets: Sequence[TokenSet], threshold: Fraction):
        self.threshold = threshold
        self.n_skipped = self.n_derived = 0
        self.ids, self.sizes, self.n_copies = np.array(
            [token_set[:3] for token_set in sets]
        ).T
        self._n_tokens = np.array([len(token_set.tokens) for token_set in sets])
        self._first_token = ragged.lengths_to_offsets(self._n_tokens)
        tokens = np.concatenate([token_set.tokens for token_set in sets])
        self._vocabulary, self._tokens, self._n_holders = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._weights = np.zeros(len(self._vocabulary), np.int64)
        self._weights[self._tokens] = np.concatenate(
            [token_set.weights for token_set in sets]
        )
        set_indices = ragged.parent_indices(self._n_tokens)
        self._holders = set_indices[np.argsort(self._tokens, kind="stable")]
        self._first_holder = ragged.lengths_to_offsets(self._n_holders)
        self._build_blocks(
            set_indices, np.concatenate([token_set.weight_from() for token_set in sets])
        )

        self._held = np.zeros(len(self._vocabulary), np.int64)
        self._last_tokens = np.empty(0, np.int64)
        self._last_overlaps = np.full(len(sets), -1)

    def similar_earlier(self, probe: TokenSet) -> np.ndarray:
        """Return the indices of sets that precede the probe and meet the similarity threshold."""
        vocab_indices = np.searchsorted(self._vocabulary, probe.tokens)
        in_vocab = self._vocabulary.take(vocab_indices, mode="clip") == probe.tokens
        tokens = vocab_indices[in_vocab]
        candidates = self._candidates(probe, tokens, probe.weight_from()[in_vocab])
        if not len(candidates):
            return candidates
        min_overlaps = min_required_overlap(
            self.sizes[candidates], probe.size, self.threshold
        )
        return candidates[self._overlaps(tokens, candidates) >= min_overlaps]

    def _build_blocks(
        self, set_indices: np.ndarray, suffix_weights: np.ndarray
    ) -> None:
        sizes = self.sizes[set_indices]
        prefix = np.flatnonzero(
            suffix_weights >= min_required_overlap(sizes, sizes, self.threshold)
        )
        block_keys = (self._tokens << 32 | sizes)[prefix]
        positions = (sizes - suffix_weights)[prefix]
        order = np.lexsort((positions, block_keys))
        self._first_entry, self._n_entries = ragged.find_runs(block_keys[order])
        self._block_keys = block_keys[order][self._first_entry]
        self._entry_keys = (
            ragged.parent_indices(self._n_entries) << 32 | positions[order]
        )
        self._entry_sets = set_indices[prefix][order]

    def _candidates(
        self, probe: TokenSet, tokens: np.ndarray, suffix_weights: np.ndarray
    ) -> np.ndarray:
        """Return the indices of sets that pass the length, prefix and position filters."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_size = -(-probe.size * numerator // denominator)
        max_sizes = np.minimum(
            suffix_weights * (numerator + denominator) // numerator - probe.size,
            probe.size,
        )
        tokens = tokens[max_sizes >= min_size]
        max_sizes = max_sizes[max_sizes >= min_size]
        start_blocks = np.searchsorted(self._block_keys, tokens << 32 | min_size)
        end_blocks = np.searchsorted(
            self._block_keys, tokens << 32 | max_sizes, side="right"
        )
        blocks = ragged.concat_ranges(start_blocks, end_blocks - start_blocks)

        sizes = self._block_keys[blocks] & 0xFFFFFFFF
        max_positions = sizes - min_required_overlap(sizes, probe.size, self.threshold)
        starts = self._first_entry[blocks]
        n_read = (
            np.searchsorted(self._entry_keys, blocks << 32 | max_positions, "right")
            - starts
        )
        self.n_skipped += int((self._n_entries[blocks] - n_read).sum())
        candidates = np.flatnonzero(
            np.bincount(self._entry_sets[ragged.concat_ranges(starts, n_read)])
        )
        return candidates[
            (self.sizes[candidates] < probe.size) | (self.ids[candidates] < probe.id)
        ]

    def _overlaps(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        added = tokens[self._held[tokens] == 0]
        self._held[self._last_tokens] = 0
        self._held[tokens] = self._weights[tokens]
        removed = self._last_tokens[self._held[self._last_tokens] == 0]
        changed = np.concatenate((added, removed))

        overlaps = self._last_overlaps[candidates]
        is_derived = overlaps >= 0
        n_postings = self._n_holders[changed]
        if n_postings.sum() < self._n_tokens[candidates[is_derived]].sum():
            postings = self._holders[
                ragged.concat_ranges(self._first_holder[changed], n_postings)
            ]
            weight_deltas = np.concatenate(
                (self._weights[added], -self._weights[removed])
            )
            overlap_deltas = np.bincount(
                postings, np.repeat(weight_deltas, n_postings), len(self.ids)
            )
            overlaps += overlap_deltas[candidates].astype(np.int64)
            self.n_derived += int(is_derived.sum())
        else:
            is_derived[:] = False
        overlaps[~is_derived] = self._count_held(candidates[~is_derived])

        self._last_tokens = tokens
        self._last_overlaps[:] = -1
        self._last_overlaps[candidates] = overlaps
        return overlaps

    def _count_held(self, set_indices: np.ndarray) -> np.ndarray:
        n_tokens = self._n_tokens[set_indices]
        tokens = self._tokens[
            ragged.concat_ranges(self._first_token[set_indices], n_tokens)
        ]
        return ragged.sums(self._held[tokens], n_tokens)
