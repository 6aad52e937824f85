import random
import re
from collections import Counter

import pytest

from bonebed.llm.anchors import find_candidate_segments
from bonebed.llm.frames import build_keyed_texts
from bonebed.llm.suffix_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    counts = Counter(
        text[start : start + min_length]
        for _, text in texts
        for start in range(len(text) - min_length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def assert_equals_brute_force(result, rows, min_length):
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    ]
    assert_same_rows(actual, brute_force(rows, min_length))


def test_passages_near_length_threshold_and_edge_case_rows(spark):
    rng = random.Random(3)
    texts = ["a" * 200, "b" * 201, "xy" * 300, "é" * 150, generate_text(rng, 50) * 2]
    for length in (150, 199, 200, 201, 224, 225, 700):
        passage = generate_text(rng, 200)[:length]
        texts += [
            f"{generate_text(rng, 30)}<{passage}>{generate_text(rng, 30)}",
            f"{passage}]",
            f"[{passage}",
        ]
    original = generate_text(rng, 600)
    split_passage = generate_text(rng, 200)[:300]
    texts += [
        original,
        original,
        split_passage,
        split_passage[:150],
        split_passage[150:],
    ]
    for _ in range(12):
        texts.append(
            "".join(
                "#" if rng.random() < 0.004 else character for character in original
            )
        )
    rows = [*enumerate(texts), *edge_case_rows()]
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows), "kept_bytes")
    ).collect()
    assert_equals_brute_force(result, rows, 200)
    assert_clashing_columns_kept(result)


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(1, "abcdefghijklmnopqrstuvwxyz"), (19, "ab"), (41, "aaaaaaab")],
)
def test_random_texts_with_many_repeated_substrings(
    spark, as_if_large, length, alphabet
):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(6 * length))))
        for doc_id in range(25)
    ]
    assert_equals_brute_force(
        remove_repeated_passages(documents(spark, rows), length).collect(), rows, length
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_periodic_text_does_not_produce_one_segment_per_period(spark):
    texts = build_keyed_texts(
        documents(spark, [(1, "=" * 50_000), (2, "tick tock " * 5_000)])
    )
    segments = find_candidate_segments(
        texts.withColumnRenamed("text", "bytes"), 200
    ).collect()
    assert len(segments) <= 6
    assert max(row.start + row.reach + len(row.bytes) for row in segments) == 50_000


def test_passages_in_varying_contexts_and_periodic_text_with_gaps(spark):
    rng = random.Random(5)
    texts = ["=" * 400 + "gap" + "=" * 400, "=" * 200, "ab" * 150 + "." + "ab" * 99]
    for num_copies in (2, 3, 8, 9, 30):
        passage = generate_text(rng, 200)[:195]
        contexts = [
            "".join(rng.choices("aaab", k=rng.randrange(30)))
            for _ in range(2 * num_copies)
        ]
        texts += [
            prefix + passage + suffix
            for prefix, suffix in zip(contexts[::2], contexts[1::2])
        ]
    rows = list(enumerate(texts))
    assert_equals_brute_force(
        remove_repeated_passages(documents(spark, rows)).collect(), rows, 200
    )
