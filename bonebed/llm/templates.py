"""Normalize texts into templates: lowercase tokens with typed placeholders for numbers, names and units."""

from __future__ import annotations

from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from bonebed.llm import arrays

# Token kinds. Every kind except WORD becomes a placeholder in a template.
WORD, NUMBER, NAME, UNIT = range(4)

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, speed, temperature and currency.
_UNIT_WORDS = """
    mm cm m km meter meters metre metres centimeter centimeters centimetre centimetres kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
    ml l liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots degree degrees celsius fahrenheit percent
    cent cents dollar dollars euro euros yen rupee rupees peso pesos usd eur gbp
"""

# Words that commonly start English sentences and questions. They are not treated as names when capitalized.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for from given he her
    his how i if in is it its let no now of on or she so some suppose that the their then there these they this to
    was we what when where which while who why with you
"""

# Caseless letters from this code point up belong to scripts written without spaces, so each is its own token.
_FIRST_IDEOGRAPHIC = 0x2E80


class Tokens(NamedTuple):
    """Parallel arrays with one entry per token in a batch of texts. ``value`` is the hash of the lowercased token."""

    text_no: np.ndarray
    position: np.ndarray
    kind: np.ndarray
    value: np.ndarray

    def template(self) -> np.ndarray:
        return np.where(self.kind == WORD, self.value, self.kind)


def tokenize_texts(texts: list[str]) -> Tokens:
    """Split texts into words, numbers, and currency or percent signs, ignoring whitespace and other punctuation.

    A capitalized word is classified as a name unless it is a number, a unit or a common sentence starter.
    """
    starts, first_char_kinds, hashes = _split_tokens(" ".join(texts))
    lexicon_hashes, lexicon_kinds = _build_lexicon()
    indices = np.searchsorted(lexicon_hashes, hashes).clip(max=len(lexicon_hashes) - 1)
    kind_by_first_char = np.full(arrays.SYMBOL + 1, WORD, np.uint8)
    kind_by_first_char[[arrays.DIGIT, arrays.UPPER, arrays.CURRENCY]] = (
        NUMBER,
        NAME,
        UNIT,
    )
    kinds = np.where(
        lexicon_hashes[indices] == hashes,
        lexicon_kinds[indices],
        kind_by_first_char[first_char_kinds],
    )

    token_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(token_offsets))
    return Tokens(
        text_indices,
        np.arange(len(starts)) - token_offsets[text_indices],
        kinds,
        hashes,
    )


def _split_tokens(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, first character kind and hash of each token."""
    code_points = arrays.code_points(f" {text} ")
    kinds = arrays.get_char_kinds(code_points)
    kinds[code_points == ord("%")] = arrays.CURRENCY
    in_number = kinds == arrays.DIGIT
    is_sign = kinds == arrays.CURRENCY
    is_separator = (code_points == ord(".")) | (code_points == ord(","))
    in_number[1:-1] |= is_separator[1:-1] & in_number[:-2] & in_number[2:]
    in_token = (kinds <= arrays.MARK) | in_number | is_sign
    standalone = is_sign | (kinds == arrays.CASELESS) & (
        code_points >= _FIRST_IDEOGRAPHIC
    )
    is_boundary = (
        (in_token[1:] != in_token[:-1])
        | (in_number[1:] != in_number[:-1])
        | standalone[1:]
        | standalone[:-1]
    )
    starts = np.flatnonzero(is_boundary & in_token[1:])
    ends = np.flatnonzero(is_boundary & in_token[:-1])

    # Polynomial hash: the difference of two prefix sums, normalized by the inverse power at the token's start.
    powers, inverse_powers = _hash_powers(len(code_points).bit_length())
    prefix_sums = np.cumsum(
        arrays.to_lowercase(code_points) * powers[: len(code_points)]
    )
    return (
        starts,
        kinds[starts + 1],
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts],
    )


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    vocab = {WORD: _SENTENCE_STARTERS, NUMBER: _NUMBER_WORDS, UNIT: _UNIT_WORDS}
    hashes, kinds = zip(
        *sorted(
            (value, kind)
            for kind, words in vocab.items()
            for value in _split_tokens(words)[2]
        )
    )
    return np.array(hashes, np.uint64), np.array(kinds, np.uint8)


@lru_cache(maxsize=2)
def _hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(arrays.hash_multiplier(0))
    return tuple(
        np.cumprod(np.full(2**bits, factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
