"""Batch text encoding with the tokenizers library, tokenizing each distinct word once."""

import json
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadwarden.llm import ragged
from threadwarden.llm.words import hash_words, is_space

_CACHE_BYTES = 40 << 20
_CACHE_SLOTS = 1 << 22
_WORDS_PER_CALL = 128

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class TextEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A plain byte-level BPE never merges across word boundaries, so texts are split into words and
    their token ids are kept in a bounded cache. Other tokenizers, and texts containing an added
    token, fall back to full-text encoding. Any configured truncation and padding are disabled.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._bytes_per_id = (
            _bytes_per_id(config) if _is_plain_byte_level(config) else None
        )
        self._memory: _TokenCache | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Texts must not be null."""
        needs_fallback = pa.repeat(self._bytes_per_id is None, len(texts))
        for token in self._added_tokens:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(texts, token))
        ids = self._encode_by_word(pc.if_else(needs_fallback, "", texts))
        if needs_fallback.true_count:
            fallback_texts = texts.filter(needs_fallback).to_pylist()
            encoded = self._tokenizer.encode_batch_fast(
                fallback_texts, add_special_tokens=False
            )
            packed = pa.array(
                [np.array(encoding.ids, np.int32).tobytes() for encoding in encoded]
            )
            ids = pc.replace_with_mask(ids, needs_fallback, packed)
        return ragged.from_binary(ids, np.int32)

    def _encode_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        data, n_bytes = ragged.from_binary(texts)
        text_starts = ragged.lengths_to_offsets(n_bytes)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_starts[:-1][n_bytes > 0]] = True
        word_starts = np.flatnonzero(is_boundary)
        words = ragged.to_binary(data, np.diff(word_starts, append=len(data))).view(
            pa.string()
        )

        dict_encoded = words.dictionary_encode()
        ids_per_word = self._recall_or_ask(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        ids, n_ids = ragged.from_binary(ids_per_word, np.int32)
        n_words = np.diff(np.searchsorted(word_starts, text_starts))
        return ragged.to_binary(ids, ragged.sums(n_ids, n_words))

    def _recall_or_ask(self, words: pa.StringArray) -> pa.BinaryArray:
        self._memory = self._memory or _TokenCache()
        ids = self._memory.recall(words)
        if not ids.null_count:
            return ids
        uncached_words = words.filter(ids.is_null())
        new_ids = self._ask_library(uncached_words)
        self._memory.learn(uncached_words, new_ids)
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _ask_library(self, words: pa.StringArray) -> pa.BinaryArray:
        """Tokenize words in batches, then split the ids by word using token byte lengths."""
        encode = self._tokenizer.encode_batch_fast
        id_lists = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        word_starts = ragged.lengths_to_offsets(pc.binary_length(words).to_numpy())
        token_offsets = np.searchsorted(
            ragged.lengths_to_offsets(self._bytes_per_id[ids]), word_starts
        )
        return ragged.to_binary(ids, np.diff(token_offsets))


class _TokenCache:
    """A cache of token ids by word. Entries are never evicted, which favours frequent words."""

    def __init__(self):
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.nulls(1, pa.binary())

    def recall(self, words: pa.StringArray) -> pa.BinaryArray:
        entries = self._slots[hash_words(words) % _CACHE_SLOTS]
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(entries), words), entries, 0)
        )

    def learn(self, words: pa.StringArray, ids: pa.BinaryArray) -> None:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            return
        slots = hash_words(words) % _CACHE_SLOTS
        insert_indices = np.flatnonzero(self._slots[slots] == 0)
        self._slots[slots[insert_indices]] = len(self._words) + np.arange(
            len(insert_indices)
        )
        self._words = pa.concat_arrays([self._words, words.take(insert_indices)])
        self._ids = pa.concat_arrays([self._ids, ids.take(insert_indices)])


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether texts are split only by the byte-level regex and every byte has a token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _bytes_per_id(config: dict) -> np.ndarray:
    vocabulary = config["model"]["vocab"]
    n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return n_bytes


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer splits in any context.

    These are whitespace after non-whitespace, an ASCII non-letter after an ASCII letter, and an
    ASCII letter after a single newline.
    """
    space = is_space(data)
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    maybe_space = space.copy()
    for byte in _MULTIBYTE_SPACE_BYTES:
        maybe_space[1:] |= data[:-1] == byte
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = space[1:] & ~maybe_space[:-1]
    is_boundary[1:] |= is_boundary[:-1] & (data[:-1] == ord("\n")) & letter[1:]
    is_boundary[1:] |= letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    return is_boundary
