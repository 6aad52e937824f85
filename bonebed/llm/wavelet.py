"""Wavelet matrix (Claude, Navarro and Ordóñez 2015): an ID sequence stored as bit planes and queried without decoding.

The first plane holds the most significant bit of each ID. The IDs are then stably partitioned by that bit, zeros first,
to build the next plane. Rank queries (counting bits) map a position down through the planes, and select queries
(finding the n-th bit) map it back up. A rank directory of cumulative counts, 1/16 of the planes' size, speeds up both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 512
_WORDS_PER_BLOCK = _BLOCK_BITS // 64
_SELECTS_PER_CHUNK = 4096


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes`` holds 64-bit words by (level, block, word); ``directory`` counts a level's ones before each block."""

    length: int
    planes: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros(
            (max_id.bit_length(), _num_blocks(len(ids)) * _BLOCK_BITS // 8), np.uint8
        )
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            bits = ids & (1 << shift) != 0
            packed = np.packbits(bits, bitorder="little")
            plane[: len(packed)] = packed
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        words = planes.view("<u8").reshape(len(planes), -1, _WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(words).sum(axis=2)
        return cls(
            len(ids), words, (np.cumsum(popcounts, axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, directory: bytes) -> WaveletMatrix:
        words = np.frombuffer(planes, "<u8").reshape(
            -1, _num_blocks(length), _WORDS_PER_BLOCK
        )
        return cls(
            length, words, np.frombuffer(directory, "<u4").reshape(len(words), -1)
        )

    def decode(self) -> np.ndarray:
        """Reconstruct the ID sequence by inverting each plane's stable partition, starting from the last plane."""
        dtype = np.min_scalar_type(2 ** len(self.planes) - 1)
        ids = np.zeros(self.length, dtype)
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            zero_positions = np.flatnonzero(~bits)
            restored = np.empty_like(ids)
            restored[zero_positions] = ids[: len(zero_positions)]
            restored[np.flatnonzero(bits)] = ids[len(zero_positions) :] | (1 << shift)
            ids = restored
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the IDs at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
            ids = 2 * ids + bits
            positions = self._descend(level, positions, bits)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in the range ``[start, end)``."""
        lower, upper = self._bottom_range(
            token, start, self.length if end is None else end
        )
        return upper - lower

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        positions = np.arange(*self._bottom_range(token, 0, self.length))
        for offset in range(0, len(positions), _SELECTS_PER_CHUNK):
            chunk = positions[offset : offset + _SELECTS_PER_CHUNK]
            for shift, level in enumerate(reversed(range(len(self.planes)))):
                bit = token >> shift & 1
                chunk[:] = self._select(level, bit, chunk - bit * self._zeros(level))
        return positions

    def _bottom_range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Map the token's occurrences in ``[start, end)`` to a range in the bottom level, where equal IDs are adjacent."""
        if not 0 <= token < 2 ** len(self.planes):
            return 0, 0
        bounds = np.array([start, end])
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            bounds = self._descend(level, bounds, token >> shift & 1)
        return int(bounds[0]), int(bounds[1])

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ranks = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ranks, positions - ranks)

    def _zeros(self, level: int) -> int:
        return self.length - int(self._rank(level, np.array([self.length]))[0])

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        widths = (
            (offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK))
            .clip(0, 64)
            .astype(np.uint64)
        )
        masks = np.where(
            widths == 64,
            ~np.uint64(0),
            (np.uint64(1) << widths % np.uint64(64)) - np.uint64(1),
        )
        popcounts = np.bitwise_count(self.planes[level, blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.directory[level, blocks] + popcounts

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` (zero-based) for each n in ``ranks``."""
        ones_before = self.directory[level].astype(np.int64)
        block_ranks = (
            ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(ones_before)) - ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(blocks, return_inverse=True)
        rows, offsets = np.nonzero(
            np.unpackbits(
                self.planes[level, unique_blocks].view(np.uint8), 1, bitorder="little"
            )
            == bit
        )
        return (
            blocks * _BLOCK_BITS
            + offsets[np.searchsorted(rows, inverse) + ranks - block_ranks[blocks]]
        )


def _num_blocks(length: int) -> int:
    """Return the number of blocks needed to cover all IDs plus the one-past-the-end position."""
    return length // _BLOCK_BITS + 1
