"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

from bonebed.llm.pii import BASE_DETECTORS, detect_pii, redact
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

CARD = "4111 1111 1111 1111"


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 12 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_detectors_match_reference_rules_on_random_and_edge_case_rows(spark):
    rng = random.Random(17)
    fragments = [
        *"..@@+-_ (a𠁌\n٣",
        "0",
        "1.",
        "25",
        "255.",
        "256",
        "007.",
        "b.c",
        "@d.e",
        "1234",
    ]
    fragments += [CARD, "+49 30 ", "example "]
    rows = [
        *[
            (i, "".join(rng.choices(fragments, k=rng.randrange(40))))
            for i in range(4000)
        ],
        *edge_case_rows(),
    ]
    result = detect_pii(
        with_clashing_columns(documents(spark, rows), "pii_spans"), BASE_DETECTORS
    ).collect()
    assert len(result) == len(rows)
    assert {span.kind for row in result for span in row.pii_spans} == set(
        REFERENCE_RULES
    )
    for row in result:
        assert [span[:3] for span in row.pii_spans] == brute_force(row.text), row.text
    assert_clashing_columns_kept(result)


def test_detects_additional_pii_types_using_checksums_and_context(spark):
    cases = {
        "Pay to DE89 3704 0044 0532 0130 00 soon.": "Pay to [iban] soon.",
        "Pay to GB83WEST12345698765432.": None,
        "My SSN: 123-45-6789.": "My SSN: [ssn].",
        "Part 123-45-6789.": None,
        "SSN 666-45-6789.": None,
        "Call (202) 555-0143!": "Call [local_phone]!",
        "Call +1 (202) 555-0143!": "Call [phone]!",
        "password=abc123def456gh and more": "password=[credential] and more",
        "the hash abc123def456gh": None,
        "𠁌 a@1.2.3.4.org, b@c.de": "𠁌 [email], [email]",
    }
    for row in redact(documents(spark, enumerate(cases))).collect():
        assert row.redacted_text == (cases[row.text] or row.text)


def test_context_raises_or_lowers_score(spark):
    texts = [
        f"Card {CARD}",
        CARD,
        f"{CARD} is the invoice",
        f"card{' ' * 50}{CARD}",
        f"discard {CARD}",
    ]
    result = detect_pii(documents(spark, enumerate(texts))).collect()
    assert [row.pii_spans[0].score for row in result] == [1.0, 0.7, 0.5, 0.7, 0.7]


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 500_000,
        "1 " * 250_000,
        "a" * 500_000,
        "a@" + "b." * 200_000 + "c",
        "é x@y.zz " * 20_000,
    ]
    result = redact(documents(spark, enumerate(texts))).collect()
    assert [len(row.pii_spans) for row in result] == [0, 0, 0, 1, 20_000]
    assert result[-1].redacted_text == "é [email] " * 20_000


def test_empty_table(spark):
    assert redact(documents(spark, [])).count() == 0
