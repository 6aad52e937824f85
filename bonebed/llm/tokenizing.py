"""Tokenize texts into little-endian uint32 token IDs using a Hugging Face ``tokenizers`` definition."""

from __future__ import annotations

import re
import string
import struct
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bonebed.llm.word_table import MAX_WORD_BYTES, WordTable, word_keys

# Latin letters, whose normalization does not depend on adjacent characters.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]

# UTF-8 bytes of code points below the combining marks. Lowercasing such text does not affect how it normalizes.
_LATIN_BYTES = bytes(range(0xCC))

_PROBE_TEXTS = [
    " It's  a Test,\tisn't it?\nOf e.g. SPACING, naïve Words... 12.5 and\r\nunbelievableness.\n\n".encode(),
    " ".join(f"word{mark}s café{mark}{mark}" for mark in string.punctuation).encode(),
]

_CACHE_BYTES_PER_WORD = 32
_MAX_MISSES_PER_CACHED_WORD = 20


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder(
    definition: str, remembered_words: int = 1_000_000
) -> Callable[[Sequence[bytes]], list[bytes]]:
    """Return a function that encodes UTF-8 texts as packed IDs, without adding special tokens, truncating or padding.

    Tokenizers that ignore whitespace and case encode each word independently, so token IDs can be cached per word,
    which is many times faster. Probe texts are used to detect such tokenizers; all others encode the full texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    uncached = partial(_encode_full_texts, tokenizer)
    cached = _CachedWordEncoder(tokenizer, remembered_words).encode
    has_plain_added_tokens = any(
        re.search(rb"^[a-z]+$|\s", token) for token in _added_tokens(tokenizer)
    )
    return (
        cached
        if not has_plain_added_tokens and cached(_PROBE_TEXTS) == uncached(_PROBE_TEXTS)
        else uncached
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: Sequence[bytes]) -> list[bytes]:
    return [
        pack_token_ids(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )
        for text in texts
    ]


class _CachedWordEncoder:
    """Caches token IDs per word until full. Resets once misses far exceed capacity, as the vocabulary may drift."""

    def __init__(self, tokenizer: Tokenizer, capacity: int):
        self._tokenizer = tokenizer
        self._split_word = tokenizer.model.tokenize
        self._capacity = capacity
        self._spellings = _build_letter_mapping(tokenizer)
        self._is_spelled = frozenset(map(chr, self._spellings)).issuperset
        self._added = _added_tokens(tokenizer)
        self._spaces = _byte_flags(string.whitespace.encode())
        self._marks = _byte_flags(
            string.punctuation.encode().translate(None, b"".join(self._added))
        )
        self._ends_letter = _letter_endings(map(chr, self._spellings))
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        joined = b" ".join([b" ", *map(self._lowered, texts), b""])
        starts, lengths = self._words(joined)
        keys = word_keys(joined, starts, lengths)
        word_ids = self._table.find(keys)
        first_new_id = len(self._bounds) - 1
        misses = np.flatnonzero(word_ids == 0)
        word_ids[misses] = self._learn(joined, starts[misses], lengths[misses])

        word_offsets = np.searchsorted(
            starts, np.cumsum([2, *[len(text) + 1 for text in texts]])
        )
        tokens_by_text = pa.LargeListArray.from_arrays(
            word_offsets, self._ids_of(word_ids)
        )
        encoded = pc.binary_join(
            tokens_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

        if (
            len(self._bounds) <= self._capacity
            and len(self._ids) <= self._capacity * _CACHE_BYTES_PER_WORD
        ):
            cacheable = misses[lengths[misses] <= MAX_WORD_BYTES]
            new_word_ids, first_indices = np.unique(
                word_ids[cacheable], return_index=True
            )
            self._table.add(keys[:, cacheable[first_indices]], new_word_ids)
        elif self._misses < self._capacity * _MAX_MISSES_PER_CACHED_WORD:
            del (
                self._ids[self._bounds[first_new_id] :],
                self._bounds[first_new_id + 1 :],
            )
        else:
            self._forget()
        return encoded

    def _forget(self) -> None:
        # The packed token IDs of word ID n are _ids[_bounds[n]:_bounds[n + 1]]. Word ID 0 is reserved for a cache miss.
        self._table, self._ids, self._bounds = (
            WordTable(self._capacity),
            bytearray(),
            array("q", [0, 0]),
        )
        self._misses = 0

    def _lowered(self, text: bytes) -> bytes:
        """Lowercase ASCII letters, unless doing so could change the text's token IDs."""
        lowered = text.lower()
        is_latin = text.isascii() or not text.translate(None, _LATIN_BYTES)
        return (
            lowered
            if is_latin and not any(token in lowered for token in self._added)
            else text
        )

    def _words(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return word offsets and lengths in space-padded text, split at whitespace or punctuation after a letter."""
        data = np.frombuffer(text, np.uint8)
        is_space = np.frombuffer(text.translate(self._spaces), bool)
        punct_offsets = np.flatnonzero(np.frombuffer(text.translate(self._marks), bool))
        is_boundary = np.diff(is_space, prepend=True)
        is_boundary[
            punct_offsets[
                self._ends_letter[data[punct_offsets - 2], data[punct_offsets - 1]]
            ]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(~is_space.take(boundaries))
        return boundaries.take(start_indices), np.diff(boundaries).take(start_indices)

    def _learn(self, text: bytes, starts: np.ndarray, lengths: np.ndarray) -> list[int]:
        """Encode each distinct word once, append its token IDs to the buffer, and return a word ID per input word."""
        first_new_id = len(self._bounds) - 1
        new_words = {}
        spans = zip(starts.tolist(), (starts + lengths).tolist())
        word_ids = [
            new_words.setdefault(text[start:end], first_new_id + len(new_words))
            for start, end in spans
        ]
        packed_ids = list(map(self._encode_word, new_words))
        self._bounds.extend(
            accumulate(map(len, packed_ids), initial=self._bounds.pop())
        )
        self._ids += b"".join(packed_ids)
        self._misses += len(new_words)
        return word_ids

    def _encode_word(self, word: bytes) -> bytes:
        if self._is_spelled(decoded := word.decode(errors="replace")):
            return pack_token_ids(
                [
                    token.id
                    for token in self._split_word(decoded.translate(self._spellings))
                ]
            )
        return _encode_full_texts(self._tokenizer, [word])[0]

    def _ids_of(self, word_ids: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._ids)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._bounds) - 1, buffers
        ).take(word_ids)


def _added_tokens(tokenizer: Tokenizer) -> list[bytes]:
    return [
        token.content.encode().lower()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]


def _byte_flags(flagged_bytes: bytes) -> bytes:
    return bytes(byte in flagged_bytes for byte in range(256))


def _letter_endings(letters: Iterable[str]) -> np.ndarray:
    """Build a 256x256 lookup table of the UTF-8 byte pairs that end one of the given Latin letters."""
    endings = np.zeros((256, 256), bool)
    for *lead_bytes, last_byte in map(str.encode, letters):
        endings[lead_bytes or slice(None), last_byte] = True
    return endings


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letters to their normalized, pre-tokenized form. Words of only these letters can go straight to the model."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    pre_tokens = {
        ord(letter): pre_tokenize(normalize(letter)) for letter in _LATIN_LETTERS
    }
    return {
        code_point: parts[0][0]
        for code_point, parts in pre_tokens.items()
        if len(parts) == 1
    }
