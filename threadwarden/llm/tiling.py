"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from threadwarden.llm import ragged
from threadwarden.llm.words import RollingHash

_INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A run of tokens shared by an item and a document, with zero-based start offsets."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask of the free tokens, those not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        n_free = ragged.lengths_to_offsets(self.free)
        starts = np.flatnonzero(n_free[length:] - n_free[:-length] == length)
        return starts, self._rolling.of(starts, length)


def greedy_string_tiling(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of free tokens, down to length ``min_match``.

    Ties are broken by lowest item offset, then lowest document offset. Each pass uses fingerprints
    to find matches of at least the search length, then halves that length.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while item.free.sum() >= min_match:
        queue = sorted(_find_maximal_matches(item, doc, search_length))
        while queue:
            _, match = heapq.heappop(queue)
            item_slice = slice(match.item_start, match.item_start + match.length)
            doc_slice = slice(match.doc_start, match.doc_start + match.length)
            both_free = item.free[item_slice] & doc.free[doc_slice]
            if both_free.all():
                item.free[item_slice] = doc.free[doc_slice] = False
                tiles.append(match)
                continue
            for offset, length in np.column_stack(ragged.find_runs(both_free)).tolist():
                if both_free[offset] and length >= search_length:
                    submatch = Tile(
                        match.item_start + offset, match.doc_start + offset, length
                    )
                    heapq.heappush(queue, (-length, submatch))
        if search_length == min_match:
            break
        search_length = max(search_length // 2, min_match)
    return tiles


def _find_maximal_matches(
    item: _TokenSequence, doc: _TokenSequence, search_length: int
) -> Iterator[tuple[int, Tile]]:
    """Yield ``(-length, tile)`` for each common run of at least ``search_length`` free tokens."""
    item_starts, item_hashes = item.free_windows(search_length)
    if not len(item_starts):
        return
    item_starts_by_hash = defaultdict(list)
    for start, fingerprint in zip(
        item_starts.tolist(), item_hashes.tolist(), strict=True
    ):
        item_starts_by_hash[fingerprint].append(start)
    doc_starts, doc_hashes = doc.free_windows(search_length)
    hits = np.isin(doc_hashes, item_hashes)
    for d, fingerprint in zip(
        doc_starts[hits].tolist(), doc_hashes[hits].tolist(), strict=True
    ):
        for i in item_starts_by_hash[fingerprint]:
            both_free_before = i and d and item.free[i - 1] and doc.free[d - 1]
            if both_free_before and item.tokens[i - 1] == doc.tokens[d - 1]:
                continue
            max_length = min(len(item.tokens) - i, len(doc.tokens) - d)
            is_match = item.tokens[i : i + max_length] == doc.tokens[d : d + max_length]
            is_match &= item.free[i : i + max_length] & doc.free[d : d + max_length]
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= search_length:
                yield -length, Tile(i, d, length)
