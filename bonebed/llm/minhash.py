"""Shingling, tensored MinHash signatures, and a bitmap-based upper bound on Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

from bonebed.llm.arrays import hash_multiplier, window_hashes

_SHINGLES_PER_CHUNK = 2048
_BITMAP_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class MinHashConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    Standard banding computes independent minhashes for each of its L tables. Tensoring uses two collections of sqrt(L)
    half keys, and each pair in their Cartesian product is the key of one table (Christiani 2019). The number of half
    keys is the minimum for which a pair exactly at the threshold is missed with probability at most ``miss_rate``; more
    similar pairs are missed far less often. A threshold of 0.85 gives 256 tables from 128 minhashes instead of 2,048.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minhashes_per_half: int = 4
    miss_rate: float = 2e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @cached_property
    def halves_per_collection(self) -> int:
        mismatch_probability = max(
            1 - self.threshold**self.minhashes_per_half, self.miss_rate / 2
        )
        return math.ceil(math.log(self.miss_rate / 2, mismatch_probability))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct word shingles, ASCII-lowercased. A too-short text has one; a blank text has none."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = np.sort(
            window_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def half_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the LSH half keys of the first collection, followed by those of the second."""
        high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
        chunks = (
            high_bits[i : i + _SHINGLES_PER_CHUNK]
            for i in range(0, len(hashes), _SHINGLES_PER_CHUNK)
        )
        minhashes = np.min(
            [
                np.multiply.outer(self._permutations, chunk).min(axis=1)
                for chunk in chunks
            ],
            axis=0,
        )
        return (
            (minhashes * self._weights)
            .reshape(-1, self.minhashes_per_half)
            .sum(axis=1)
            .view(np.int64)
        )

    def is_reached(
        self, intersection: int | np.ndarray, union: int | np.ndarray
    ) -> bool | np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        return intersection * self._ratio.denominator >= union * self._ratio.numerator

    def links(self, text: bytes, other_text: bytes) -> bool:
        left = self.shingles(text)
        right = self.shingles(other_text)
        intersection = len(left & right)
        return intersection > 0 and self.is_reached(
            intersection, len(left) + len(right) - intersection
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _weights(self) -> np.ndarray:
        num_minhashes = 2 * self.halves_per_collection * self.minhashes_per_half
        return np.array([hash_multiplier(1000 + i) for i in range(num_minhashes)])

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit values."""
        return (self._weights >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length by toggling one bit per shingle.

    Shared shingles cancel out under XOR, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference (Sandes, Teodoro and Melo 2020), even after folding the longer bitmap to match.
    """
    num_bits = max(64, 1 << (len(hashes) * _BITMAP_BITS_PER_SHINGLE - 1).bit_length())
    flip_counts = np.bincount(
        (hashes >> np.uint64(32)).astype(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def fold_bitmaps(bitmaps: list[bytes], size: int) -> np.ndarray:
    """XOR-fold equal-length bitmaps to ``size`` bytes and return them as the rows of a uint64 matrix."""
    return np.bitwise_xor.reduce(
        np.frombuffer(b"".join(bitmaps), np.uint64).reshape(
            len(bitmaps), -1, size // 8
        ),
        1,
    )
