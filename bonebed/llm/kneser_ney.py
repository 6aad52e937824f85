"""An interpolated Kneser-Ney character language model, backed by sorted arrays of hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bonebed.llm.arrays import hash_multiplier

# Alphabet size of the uniform base distribution, which gives unseen characters a nonzero probability.
_ALPHABET = 2**16


@dataclass(frozen=True)
class HashTable:
    """Values keyed by n-gram hash and looked up by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities (``shares``) and context backoff weights for each order, starting at 1."""

    shares: tuple[HashTable, ...]
    backoffs: tuple[HashTable, ...]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """Estimate a model from the distinct highest-order n-grams, one per row, and their counts.

        Lower orders use continuation counts: the number of distinct characters preceding each n-gram. Each order's
        discount is estimated from the number of n-grams with counts of one and two (Chen and Goodman 1998).
        """
        discounted_probs, backoffs = [], []
        keys, first_indices = np.unique(hash_ngrams(ngrams), return_index=True)
        ngrams = ngrams[first_indices]
        counts = counts[first_indices]
        while ngrams.shape[1]:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_indices, successor_counts = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts)
            discounted_probs.insert(
                0,
                HashTable(
                    keys,
                    ((counts - discount) / totals[context_indices]).astype(np.float32),
                ),
            )
            backoffs.insert(
                0,
                HashTable(
                    contexts, (discount * successor_counts / totals).astype(np.float32)
                ),
            )
            keys, first_indices, counts = np.unique(
                hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(tuple(discounted_probs), tuple(backoffs))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given the preceding characters."""
        probability = np.full(len(ngrams), 1 / _ALPHABET)
        for order, (discounted_probs, backoffs) in enumerate(
            zip(self.shares, self.backoffs), 1
        ):
            backoff_weight = backoffs.get(hash_ngrams(ngrams[:, -order:-1]), 1.0)
            probability = (
                discounted_probs.get(hash_ngrams(ngrams[:, -order:]), 0.0)
                + backoff_weight * probability
            )
        return -np.log2(probability)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of characters."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for position, characters in enumerate(ngrams.T):
        hashes += characters * hash_multiplier(position)
    return hashes
