"""Vectorized word tokenization and hashing over Arrow batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from threadwarden.llm import ragged

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# SplitMix64 finalizer multipliers, and an odd base for rolling hashes modulo 2^64.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15

_LONG_WORD_BYTES = 64


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words in order as a flat array, and the word count per text. Texts must be non-null."""
    data, n_bytes = ragged.from_binary(texts)
    return split_bytes(data, n_bytes, ~is_space(data))


def split_bytes(
    data: np.ndarray, n_bytes: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Like :func:`split_words`, but treat each run of bytes selected by ``word_mask`` as a word."""
    text_offsets = ragged.lengths_to_offsets(n_bytes)
    is_continuation = np.concatenate(
        ([False], word_mask[1:] & word_mask[:-1], [False])
    )[: len(data) + 1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    words = ragged.to_binary(data[word_mask], ends - starts).view(pa.string())
    return words, np.diff(np.searchsorted(starts, text_offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty word, processing eight bytes of all words per step."""
    data, lengths = ragged.from_binary(words)
    starts = ragged.lengths_to_offsets(lengths)[:-1]
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    prefix_masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
    active = slice(None)
    for offset in range(0, min(lengths.max(initial=0), _LONG_WORD_BYTES), 8):
        chunk = uint64_view[starts[active] + offset]
        chunk &= prefix_masks[np.minimum(lengths[active] - offset, 8)]
        hashes[active] = mix(hashes[active] ^ chunk)
        active = np.flatnonzero(lengths > offset + 8)
    for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


class RollingHash:
    """Rabin-Karp rolling hash that hashes any contiguous subsequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(symbols) + 1)
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers(_HASH_BASE, len(symbols)), out=self._prefixes[1:])

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the subsequences of ``length`` symbols that begin at ``starts``."""
        shifted = self._prefixes[starts + length] - self._prefixes[starts]
        return mix(shifted * self._inverse_powers[starts])


def window_starts(n_words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``width``-word window's start in the flat word array, and the window count per text."""
    n_windows = np.maximum(n_words - width + 1, 0)
    return (
        ragged.concat_ranges(ragged.lengths_to_offsets(n_words)[:-1], n_windows),
        n_windows,
    )


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))
