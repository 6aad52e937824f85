"""Fixed-capacity hash table that maps short words to integer IDs, with vectorized lookups."""

from __future__ import annotations

import numpy as np

from bonebed.llm.arrays import hash_multiplier

_KEY_PARTS = 3
MAX_WORD_BYTES = 8 * _KEY_PARTS - 1

# Bitmasks that select a word's bytes, indexed by key part and word length.
_MASKS = np.array(
    [
        [
            256 ** min(max(size - 8 * part, 0), 8) - 1
            for size in range(8 * _KEY_PARTS + 1)
        ]
        for part in range(_KEY_PARTS)
    ],
    np.uint64,
)


def word_keys(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack the leading bytes of each word into a column of 64-bit integers.

    Space is encoded as zero and never occurs within a word, so keys are unique for words of up to MAX_WORD_BYTES.
    """
    encoded = np.frombuffer(text + bytes(8 * _KEY_PARTS), np.uint8) ^ ord(" ")
    windows = np.ndarray(len(encoded) - 7, "<u8", encoded, strides=1)
    parts = [
        windows[8 * part :][starts] & masks.take(lengths, mode="clip")
        for part, masks in enumerate(_MASKS)
    ]
    return np.array(parts)


class WordTable:
    """Open-addressing hash table of full keys, with a maximum load factor of 0.5. IDs range from 1 to ``capacity``."""

    def __init__(self, capacity: int):
        self._slot_bits = (2 * capacity - 1).bit_length()
        self._numbers = np.zeros(2**self._slot_bits, np.int32)
        self._keys = np.zeros((capacity + 1, _KEY_PARTS), np.uint64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the word ID for each key, or 0 if the key is not found."""
        slots = self._first_slots(keys)
        word_ids = self._numbers.take(slots)
        pending = np.flatnonzero(self._belong_to_others(word_ids, keys))
        while len(pending):
            slots[pending] += 1
            word_ids[pending] = probed_ids = self._numbers.take(
                slots[pending], mode="wrap"
            )
            pending = pending[self._belong_to_others(probed_ids, keys[:, pending])]
        return word_ids

    def add(self, keys: np.ndarray, word_ids: np.ndarray) -> None:
        """Insert keys with their word IDs. Both must be distinct and not already in the table."""
        self._keys[word_ids], slots = keys.T, self._first_slots(keys)
        while len(word_ids):
            is_free = self._numbers[slots] == 0
            self._numbers[slots[is_free]] = word_ids[is_free]
            collided = self._numbers[slots] != word_ids
            word_ids = word_ids[collided]
            slots = (slots[collided] + 1) % len(self._numbers)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = sum(part * hash_multiplier(index) for index, part in enumerate(keys))
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)

    def _belong_to_others(self, word_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        mismatches = [
            stored_part != part
            for stored_part, part in zip(self._keys.take(word_ids, axis=0).T, keys)
        ]
        return np.any(mismatches, axis=0) & (word_ids != 0)
