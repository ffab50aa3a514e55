"""Encode texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.arrays import lengths_to_bounds, concat_ranges, run_bounds
from millrace.llm.texts import TextBatch, WordSpans, byte_class

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The tokenizer uses over 100 bytes of memory per token, so keep the input to each call small.
_BYTES_PER_CALL = 64 * 1024
_WORDS_PER_STRING = 64

# An encoder clears its cache once the cached words and token ids exceed this size.
_CACHE_BYTES = 48 * 1024**2

_BLANKS, _STOPS = " \n", ".,;:!?"
_WHITESPACE_OR_STOP = byte_class(f"[{_BLANKS}{_STOPS}]".encode())
_WHITESPACE = np.frombuffer(byte_class(f"[{_BLANKS}]".encode()), bool)
_ALPHANUMERIC = np.frombuffer(byte_class(rb"[A-Za-z0-9]"), bool)
_VISIBLE_ASCII = np.frombuffer(byte_class(rb"[!-~]"), bool)
# Two-byte UTF-8 characters with these lead bytes are never whitespace.
_TWO_BYTE_LETTER_LEAD = np.frombuffer(byte_class(rb"[\xC3-\xDF]"), bool)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Caching encoder whose output exactly matches tokenizing each full text without adding special tokens."""

    def __init__(self, definition: str, max_cache_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._remembered_bytes = max_cache_bytes
        self._forget()

    def encode(self, texts: TextBatch) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Texts must be valid UTF-8.

        A byte-level token never spans from a visible character into whitespace, or from a letter or digit into
        punctuation. Texts are therefore split at those boundaries, and only uncached words are tokenized.
        """
        if self._token_bytes is None:
            yield from (np.array(ids, np.uint32) for ids in self._encode_whole(texts))
            return
        is_split = _find_safe_split_points(texts)
        is_split[texts.bounds] = True
        offsets = np.flatnonzero(is_split)
        cache_indices = self._look_up(TextBatch(texts.data, offsets).to_arrow())
        for lo, hi in pairwise(np.searchsorted(offsets, texts.bounds).tolist()):
            starts = self._bounds.take(cache_indices[lo:hi])
            ends = self._bounds[1:].take(cache_indices[lo:hi])
            yield self._ids.take(concat_ranges(starts, ends - starts))

    def _forget(self) -> None:
        """Reset the cache to just the empty word. Word i of `_words` has token ids _ids[_bounds[i]:_bounds[i + 1]].

        `_hashes` is sorted, and `_numbers` maps each hash to its word index. The empty word is a sentinel with the
        maximum hash, so every binary search lands in bounds.
        """
        self._words = pa.array([b""], pa.large_binary())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(2, np.int64)
        self._hashes, self._numbers = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any missing words to the cache.

        The hash lookup only finds a candidate. If its bytes differ, the word is treated as a cache miss.
        """
        cache_arrays = (
            self._words,
            self._ids,
            self._bounds,
            self._hashes,
            self._numbers,
        )
        if sum(array.nbytes for array in cache_arrays) > self._remembered_bytes:
            self._forget()
        encoded = words.dictionary_encode()
        distinct = TextBatch.of(encoded.dictionary)
        hashes = WordSpans(
            distinct,
            distinct.bounds[:-1],
            distinct.bounds[1:],
            np.arange(len(distinct) + 1),
        ).hashes()
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.empty(len(distinct), np.int32)
        cache_indices[order] = self._numbers[slots]
        is_new = pc.not_equal(
            self._words.take(cache_indices), encoded.dictionary
        ).to_numpy(zero_copy_only=False)[order]
        misses, slots = order[is_new], slots[is_new]
        cache_indices[misses] = self._remember(encoded.dictionary.take(misses))
        self._hashes = np.insert(self._hashes, slots, hashes[misses])
        self._numbers = np.insert(self._numbers, slots, cache_indices[misses])
        return cache_indices[encoded.indices.to_numpy()]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Tokenize and cache new words, and return their cache indices."""
        num_cached = len(self._words)
        ids, bounds = self._encode_words(TextBatch.of(words))
        self._bounds = np.append(self._bounds, len(self._ids) + bounds[1:])
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.append(
            self._ids, ids
        )
        return np.arange(num_cached, len(self._words))

    def _encode_words(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word offsets. Words are concatenated to reduce per-string overhead."""
        can_concat = _find_safe_split_points(words)[words.bounds]
        can_concat[::_WORDS_PER_STRING] = False
        concatenated = TextBatch(words.data, words.bounds[~can_concat])
        ids = np.fromiter(
            chain.from_iterable(self._encode_whole(concatenated)), np.uint32
        )
        return ids, np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), words.bounds
        )

    def _encode_whole(self, texts: TextBatch) -> Iterator[list[int]]:
        bounds = texts.bounds.tolist()
        for start_row, end_row in pairwise(
            run_bounds(texts.bounds[:-1] // _BYTES_PER_CALL)
        ):
            strings = [
                texts.data[start:end].decode()
                for start, end in pairwise(bounds[start_row : end_row + 1])
            ]
            yield from (
                encoded.ids
                for encoded in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_plain_byte_bpe = (
        isinstance(tokenizer.model, BPE)
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
        and all(
            set(token.content).isdisjoint(_BLANKS + _STOPS)
            for token in added_tokens.values()
        )
    )
    if not is_plain_byte_bpe:
        return None
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _find_safe_split_points(texts: TextBatch) -> np.ndarray:
    """Return a mask over all byte boundaries, including both ends, that is True only where no token can cross."""
    codes = texts.codes
    candidates = 2 + np.flatnonzero(
        np.frombuffer(texts.data.translate(_WHITESPACE_OR_STOP), bool)[2:]
    )
    prev_codes = codes[candidates - 1]
    after_visible = (
        _VISIBLE_ASCII[prev_codes] | _TWO_BYTE_LETTER_LEAD[codes[candidates - 2]]
    )
    is_split = np.zeros(len(codes) + 1, bool)
    is_split[candidates] = (
        _ALPHANUMERIC[prev_codes] | _WHITESPACE[codes[candidates]] & after_visible
    )
    return is_split
