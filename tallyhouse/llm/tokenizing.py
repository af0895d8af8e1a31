"""Encode text as token ids within a Spark task, using the `tokenizers` library."""

from __future__ import annotations

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrow_text import is_space, get_utf8_buffers

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 48 << 20
_PUNCTUATION = ".,;:!?#$%&*)"
# Latin or Cyrillic letters with an optional leading space, which a byte-level pre-tokenizer does not split.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# Byte-level models map bytes that are not printable in Latin-1 to code points starting at U+0100.
_NON_PRINTABLE_BYTES = (
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
)
_BYTE_TO_CODEPOINT = {byte: byte for byte in range(256)} | {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets that no byte-level token crosses: where whitespace starts, and between a letter and punctuation."""
    previous, current = data[:-1], data[1:]
    # The second-to-last byte of every non-ASCII space is one of these. A whitespace run may continue after one.
    after_multibyte_space = np.zeros(len(current), bool)
    non_ascii_indices = np.flatnonzero(previous >= 0x80)
    after_multibyte_space[non_ascii_indices] = np.isin(
        data[non_ascii_indices - 1], (0xC2, 0x80, 0x81, 0x9A, 0xA0)
    )
    starts_whitespace = is_space(current) & (previous > 0x20) & ~after_multibyte_space
    punctuation_after_letter = np.isin(
        np.arange(256), list(_PUNCTUATION.encode())
    ).take(current) & ((previous | 0x20) - ord("a") < 26)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = starts_whitespace | punctuation_after_letter
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_piecewise_encoding(definition: dict) -> bool:
    """Return whether encoding piece by piece is guaranteed to give the same ids, as with plain byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not definition["normalizer"]
    )
    has_boundary_sensitive_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].isalpha()
        or set(token["content"]) & set(string.whitespace + _PUNCTUATION)
        for token in definition["added_tokens"]
    )
    return (
        is_plain
        and not pre_tokenizer["add_prefix_space"]
        and not has_boundary_sensitive_tokens
    )


class TextEncoder:
    """Encodes texts as token ids, caching the ids of each distinct word when that does not change the result."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._piecewise = _supports_piecewise_encoding(json.loads(definition))
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = pa.array([], _TOKEN_IDS_TYPE)

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, 1000).to_pylist() for start in range(0, len(texts), 1000)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            (encoding.ids for batch in encoded for encoding in batch), _TOKEN_IDS_TYPE
        )

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize plain words directly with the model, which takes a third as long as the full pipeline."""
        tokenize = self._tokenizer.model.tokenize
        byte_level_words = (
            word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            for word in words.to_pylist()
        )
        return pa.array(
            ([token.id for token in tokenize(word)] for word in byte_level_words),
            _TOKEN_IDS_TYPE,
        )

    def _recall(self, distinct_pieces: pa.Array) -> pa.Array:
        """Look up each piece's token ids in the cache, tokenizing any misses.

        The hash table is built on the few incoming pieces rather than on the much larger cache.
        """
        matches = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.asarray(
            pc.match_substring_regex(distinct_pieces.take(misses), _PLAIN_WORD_PATTERN)
        )
        words = distinct_pieces.take(misses[is_word])
        non_words = distinct_pieces.take(misses[~is_word])
        cache_indices[np.concatenate([misses[is_word], misses[~is_word]])] = len(
            self._pieces
        ) + np.arange(len(misses))
        pieces = pa.concat_arrays([self._pieces, words, non_words])
        piece_ids = pa.concat_arrays(
            [self._piece_ids, self._tokenize_words(words), self._tokenize(non_words)]
        )
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if pieces.nbytes + piece_ids.nbytes <= _MAX_CACHE_BYTES:
            self._pieces, self._piece_ids = pieces, piece_ids
        return piece_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's end offset. Null text produces no tokens."""
        if not self._piecewise:
            encoded = self._tokenize(texts.fill_null(""))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:]
        data, offsets = get_utf8_buffers(texts)
        boundaries = _find_piece_boundaries(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        encoded = self._recall(pieces.dictionary).take(pieces.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets[1:])],
        )
