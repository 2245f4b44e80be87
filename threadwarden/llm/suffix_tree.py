"""Word-level sparse suffix trees for finding repeated substrings.

Finding repeats of ``width`` words requires only a sample of the suffixes. Each window of that width
has an *anchor*: the start of its minimizer, the seed (a third as many words) with the smallest
fingerprint. The anchor depends only on the window's words, so it has the same offset in every
occurrence. Only suffixes that start at anchors become leaves, and adjacent windows share a leaf.

A leaf stores the words of its windows: those from the anchor onward are its path in the tree, and
those before it are its left context. Leaves below an internal node at depth ``d`` share ``d``
words. Those that also share ``width - d`` words of left context belong to a maximal repeat of at
least ``width`` words, and a longer repeat is a chain of such leaves. Matching compares the words
themselves rather than fingerprints.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from threadwarden.llm import ragged
from threadwarden.llm.words import RollingHash, split_words, window_starts


def seed_length(width: int) -> int:
    """Return the number of words, starting at the anchor, that every window of a leaf contains."""
    return max(width // 3, 1)


class Leaves(NamedTuple):
    """Per-leaf text index, anchor, first window and window count.

    ``anchor`` and ``first_window`` are offsets into the flattened word array.
    """

    text: np.ndarray
    anchor: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray


def sample_suffixes(
    rolling_hash: RollingHash, n_words: np.ndarray, width: int
) -> Leaves:
    """Sample suffixes by minimizer and return leaves that cover every window of the texts."""
    windows, n_windows = window_starts(n_words, width)
    seed_len = seed_length(width)
    seed_hashes = rolling_hash.of(
        np.arange(max(n_words.sum() - seed_len + 1, 0)), seed_len
    )
    # The low 32 bits of each key hold the seed's offset, so ties resolve to the leftmost seed.
    min_keys = (seed_hashes >> 32 << 32) | np.arange(len(seed_hashes), dtype=np.uint64)
    n_covered = 1
    seeds_per_window = width - seed_len + 1
    while n_covered < seeds_per_window:
        step = min(n_covered, seeds_per_window - n_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_covered += step
    anchors = (min_keys[windows] & 0xFFFFFFFF).astype(np.int64)
    run_starts, run_lengths = ragged.find_runs(anchors)
    return Leaves(
        ragged.parent_indices(n_windows)[run_starts],
        anchors[run_starts],
        windows[run_starts],
        run_lengths,
    )


class Subtree:
    """A compacted trie, stored as sorted leaves and their longest common prefix (LCP) array.

    An internal node of depth ``d`` is a maximal run of leaves with an LCP of at least ``d``.
    """

    def __init__(self, paths: np.ndarray):
        """Build the trie from one row of symbols per leaf, each ending with at least one 0."""
        rows = (
            np.ascontiguousarray(paths)
            .view(f"V{paths.shape[1] * paths.itemsize}")
            .ravel()
        )
        self.leaves = np.argsort(rows)
        sorted_paths = paths[self.leaves]
        self.parting_depths = (
            (sorted_paths[1:] == sorted_paths[:-1]) & (sorted_paths[1:] > 0)
        ).argmin(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor at least ``depth`` deep, or of the leaf."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = ragged.lengths_to_offsets(self.parting_depths < depth)
        return node_ids


def find_duplicate_spans(leaves: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the span of each leaf's windows that also occur under a smaller ``doc_id``.

    ``leaves`` must contain complete subtrees. A leaf's ``passage`` begins at word ``start`` of its
    document and has ``n_left`` words before the anchor. All its windows contain the anchor, so the
    duplicate windows form one contiguous span.
    """
    words, n_words = split_words(leaves["passage"])
    symbols = words.dictionary_encode().indices.to_numpy() + 1
    doc_ids = leaves["doc_id"].to_numpy()
    n_left = leaves["n_left"].to_numpy()
    anchors = ragged.lengths_to_offsets(n_words)[:-1] + n_left
    n_right = n_words - n_left
    suffixes = Subtree(_read_path_symbols(symbols, anchors, n_right, 1))
    contexts = Subtree(_read_path_symbols(symbols, anchors - 1, n_left, -1))

    min_depth = np.full(len(doc_ids), width)
    max_depth = np.zeros(len(doc_ids), int)
    source_ids = doc_ids.copy()
    for depth in range(seed_length(width), width + 1):
        eligible = np.flatnonzero((n_right >= depth) & (n_left >= width - depth))
        window_keys = (
            suffixes.nodes_at(depth)[eligible] * len(doc_ids)
            + contexts.nodes_at(width - depth)[eligible]
        )
        order = np.argsort(window_keys)
        eligible = eligible[order]
        run_starts, n_occurrences = ragged.find_runs(window_keys[order])
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids[eligible], run_starts), n_occurrences
        )
        source_ids[eligible] = np.minimum(source_ids[eligible], min_doc_ids)
        duplicates = eligible[min_doc_ids < doc_ids[eligible]]
        min_depth[duplicates] = np.minimum(min_depth[duplicates], depth)
        max_depth[duplicates] = depth

    anchor_in_doc = leaves["start"].to_numpy() + n_left
    spans = {
        "doc_id": doc_ids,
        "start": (anchor_in_doc + min_depth - width).astype(np.int32),
        "end": (anchor_in_doc + max_depth).astype(np.int32),
        "source_id": source_ids,
    }
    return pa.record_batch(spans).filter(max_depth > 0)


def _read_path_symbols(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
) -> np.ndarray:
    depths = np.arange(lengths.max() + 1)
    path_symbols = symbols.take(starts[:, None] + step * depths, mode="clip")
    return np.where(depths < lengths[:, None], path_symbols, 0)
