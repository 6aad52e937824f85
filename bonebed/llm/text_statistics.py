"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from bonebed.llm import arrays
from bonebed.llm.frames import make_arrow_udf, text_bytes

_SENTENCE_ENDS = (".", "!", "?", "。")
_ORDINARY_PUNCTUATION = ".,;:!?'\"()-"


class TextStatistics(NamedTuple):
    """Statistics for a single text. Ratios and means are 0 when the denominator is 0."""

    words: float
    mean_word_length: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    repeated_trigram_share: float
    words_per_line: float
    repeated_line_share: float
    finished_line_share: float
    sentences_per_word: float
    commas_per_word: float
    letter_share: float
    upper_case_share: float
    digit_share: float
    symbol_share: float


def compute_statistics(text: str) -> TextStatistics:
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    code_points = arrays.code_points(text)
    kind_counts = np.bincount(
        arrays.get_char_kinds(code_points), minlength=arrays.SYMBOL + 1
    ).tolist()
    n_letters = sum(kind_counts[: arrays.MARK])
    n_symbols = (
        kind_counts[arrays.CURRENCY]
        + kind_counts[arrays.PUNCTUATION]
        + kind_counts[arrays.SYMBOL]
    )
    n_trigrams = max(len(words) - 2, 0)
    return TextStatistics(
        words=float(len(words)),
        mean_word_length=_ratio(len(text) - kind_counts[arrays.SPACE], len(words)),
        short_word_share=_ratio(
            sum(count for word, count in word_counts.items() if len(word) <= 3),
            len(words),
        ),
        distinct_word_share=_ratio(len(word_counts), len(words)),
        top_word_share=_ratio(max(word_counts.values(), default=0), len(words)),
        repeated_trigram_share=_ratio(
            n_trigrams - len(set(zip(words, words[1:], words[2:]))), n_trigrams
        ),
        words_per_line=_ratio(len(words), len(lines)),
        repeated_line_share=_ratio(len(lines) - len(set(lines)), len(lines)),
        finished_line_share=_ratio(
            sum(line.endswith(_SENTENCE_ENDS) for line in lines), len(lines)
        ),
        sentences_per_word=_ratio(sum(map(text.count, _SENTENCE_ENDS)), len(words)),
        commas_per_word=_ratio(text.count(","), len(words)),
        letter_share=_ratio(n_letters, len(text)),
        upper_case_share=_ratio(kind_counts[arrays.UPPER], n_letters),
        digit_share=_ratio(kind_counts[arrays.DIGIT], len(text)),
        symbol_share=_ratio(
            n_symbols - sum(map(text.count, _ORDINARY_PUNCTUATION)), len(text)
        ),
    )


def text_statistics(spark: SparkSession) -> Column:
    """Return a struct column with the statistics of the ``text`` column."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct(dict.fromkeys(TextStatistics._fields, pa.float64()))
        return pa.array(
            [compute_statistics(text) for text in arrays.decode_texts(texts)],
            struct_type,
        )

    return make_arrow_udf(
        spark,
        compute_batch,
        ", ".join(f"{name} double" for name in TextStatistics._fields),
    )(text_bytes())


def _ratio(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0
