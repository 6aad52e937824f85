"""Shared executor-side helpers for character arrays and sliding window hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import AnyStr

import numpy as np
import pyarrow as pa
import xxhash

# Character kinds. The first three are letters; a letter without case, as in Chinese or Arabic, is CASELESS.
LOWER, UPPER, CASELESS, MARK, DIGIT, CURRENCY, SPACE, PUNCTUATION, SYMBOL = range(9)

_KIND_OF_CATEGORY = {
    "Ll": LOWER,
    "Lu": UPPER,
    "Lt": UPPER,
    "L": CASELESS,
    "M": MARK,
    "N": DIGIT,
    "Sc": CURRENCY,
    "P": PUNCTUATION,
}

# Unicode has no letters or digits beyond its first four planes.
_CHAR_TABLE_SIZE = 0x40000


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode an array of UTF-8 byte strings. Invalid bytes become replacement characters."""
    return (text.as_py().decode(errors="replace") for text in texts)


def decode_in_chunks(texts: pa.Array, chars_per_chunk: int) -> Iterator[list[str]]:
    """Decode texts in chunks of about ``chars_per_chunk`` characters to bound the size of downstream arrays."""
    return chunk_by_length(decode_texts(texts), chars_per_chunk)


def chunk_by_length(
    texts: Iterable[AnyStr], target_length: int
) -> Iterator[list[AnyStr]]:
    """Group texts into chunks, yielding each chunk once its total length reaches ``target_length``."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= target_length:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def get_char_kinds(characters: np.ndarray) -> np.ndarray:
    return _character_tables()[0].take(characters, mode="clip")


def to_lowercase(characters: np.ndarray) -> np.ndarray:
    return _character_tables()[1].take(characters, mode="clip")


def doubling_offsets(width: int) -> Iterator[int]:
    """Yield the offsets that grow a span from 1 to ``width`` by pairwise merging. The last pair may overlap."""
    span = 1
    while span < width:
        offset = min(span, width - span)
        yield offset
        span += offset


def hash_multiplier(seed: int) -> np.uint64:
    """Return a deterministic odd multiplier with well-mixed bits for the given seed."""
    return np.uint64(xxhash.xxh64_intdigest(b"", seed) | 1)


def window_hashes(
    values: np.ndarray, width: int, dtype: type = np.uint64
) -> np.ndarray:
    """Hash each sliding window of ``width`` values to an unsigned ``dtype``. The high bits are the best mixed."""
    hashes = values.astype(dtype) * hash_multiplier(0).astype(dtype)
    for step, offset in enumerate(doubling_offsets(width), 1):
        shifted = hashes[offset:]
        hashes = hashes[:-offset] * hash_multiplier(step).astype(dtype)
        hashes += shifted
    return hashes


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    def classify(character: str) -> int:
        category = unicodedata.category(character)
        fallback = SPACE if character.isspace() else SYMBOL
        return _KIND_OF_CATEGORY.get(
            category, _KIND_OF_CATEGORY.get(category[0], fallback)
        )

    characters = [chr(code_point) for code_point in range(_CHAR_TABLE_SIZE)]
    lowercase = [ord(character.lower()[0]) for character in characters]
    return np.array(
        [classify(character) for character in characters], np.uint8
    ), np.array(lowercase, np.uint32)
