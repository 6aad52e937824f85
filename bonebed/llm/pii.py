"""PII detection using only built-in DataFrame functions.

A regular expression finds candidate spans, a validator such as a checksum filters them, and context keywords raise or
lower their scores. The patterns never backtrack over a run or restart within one, so runtime is linear in text length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from bonebed.llm.frames import bind, text_or_empty

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, -0.2

# Keywords that suggest a match is a placeholder or a non-PII number.
_NEGATIVE_CONTEXT_PATTERN = (
    "example|sample|dummy|version|serial|invoice|order|isbn|checksum"
)


def passes_luhn(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    reversed_digits = reverse(regexp_extract_all(number, lit("[0-9]"), 0))
    return (
        aggregate(
            transform(reversed_digits, weight_digit),
            lit(0),
            lambda acc, x: (acc + x) % 10,
        )
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and check mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _count_digits(value: Column) -> Column:
    return regexp_count(value, lit("[0-9]"))


@dataclass(frozen=True)
class Detector:
    """Detector for one PII type. ``supporting_words`` is a regex; ``score`` is the base score without context."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting_words: str


# High-confidence detectors: negative context cannot lower their scores below the default threshold.
BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.9,
        "e-?mail|mailto|contact|courriel|correo",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda address: address.rlike(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
        ),
        0.7,
        "ip|address|host|server|client",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        lambda number: (_count_digits(number) <= 19) & passes_luhn(number),
        0.7,
        "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: _count_digits(number).between(9, 15),
        0.7,
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
)

# In this group, detectors without a checksum need a nearby context keyword to reach the default threshold.
EXTENDED_DETECTORS = (
    Detector(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        passes_mod_97,
        0.8,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Detector(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda number: ~number.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        "ssn|social security|taxpayer",
    ),
    Detector(
        "local_phone",
        r"[(0-9](?<![0-9+(].)(?<![0-9)][ .-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        lambda number: _count_digits(number).between(10, 11),
        0.3,
        BASE_DETECTORS[-1].supporting_words,
    ),
    Detector(
        "credential",
        r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+",
        lambda token: token.rlike("[A-Za-z]"),
        0.3,
        "password|passwd|passwort|secret|token|api[ _-]?key|access[ _-]?key|bearer",
    ),
)

DETECTORS = (*BASE_DETECTORS, *EXTENDED_DETECTORS)


def detect_pii(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Add ``pii_spans``, an array of (kind, start, end, score) sorted by start offset and then by detector order.

    Offsets are in code points, zero-based and end-exclusive. Matches of one kind are leftmost and non-overlapping;
    substrings of an invalid match are not retried. Different kinds may overlap. Null and empty texts have no spans.
    """
    candidates = concat(
        *[
            _detect_spans(text_or_empty(), detector, order)
            for order, detector in enumerate(detectors)
        ]
    )
    spans = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    fields = ("kind", "start", "end", "score")
    return docs.withColumn(
        "pii_spans",
        transform(spans, lambda span: struct(*[span[f].alias(f) for f in fields])),
    )


def redact(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, replacing spans with ``[kind]``. Overlaps use the first span's kind."""
    text, spans = text_or_empty(), col("pii_spans")

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            gap = F.slice(chars, max_ends[index] + 1, span["start"] - max_ends[index])
            return when(
                span["start"] >= max_ends[index],
                concat_ws("", gap, lit("["), span["kind"], lit("]")),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            substr(text, element_at(max_ends, -1) + 1),
        )

    ends = _prefix_scan(array_prepend(spans["end"], 0), greatest)
    redacted = bind(
        split(text, ""),
        lambda chars: bind(ends, lambda max_ends: replace_spans(chars, max_ends)),
    )
    with_spans = detect_pii(docs, detectors, min_score)
    return with_spans.withColumn(
        "redacted_text", when(size(spans) > 0, redacted).otherwise(text)
    )


def _detect_spans(text: Column, detector: Detector, order: int) -> Column:
    """Return a detector's validated spans, deriving offsets and context from the gaps between matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            sides = right(gaps[index], lit(CONTEXT_CHARACTERS)), left(
                gaps[index + 1], lit(CONTEXT_CHARACTERS)
            )
            fields = {
                "start": end - length(matches[index]),
                "order": lit(order),
                "end": end,
                "kind": lit(detector.kind),
                "score": _score_context(concat_ws(" ", *sides), detector),
            }
            return when(
                detector.confirms(matches[index]),
                struct(*[c.alias(name) for name, c in fields.items()]),
            )

        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return array_compact(transform(_prefix_scan(segment_lengths, add), build_span))

    def locate_matches(matches: Column) -> Column:
        spans = bind(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)


def _score_context(context: Column, detector: Detector) -> Column:
    score = lit(detector.score)
    for keywords, adjustment in (
        (detector.supporting_words, SUPPORT),
        (_NEGATIVE_CONTEXT_PATTERN, DOUBT),
    ):
        score += when(
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"), adjustment
        ).otherwise(0.0)
    return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 2)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array with doubling strides. Appending would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    return bind(
        values,
        lambda arr: aggregate(sequence(lit(0), floor(log2(size(arr)))), arr, scan_step),
    )
