import random
import re
from itertools import combinations

import numpy as np
import pytest

from bonebed.llm import near_dedup
from bonebed.llm.minhash import MinHashConfig, fold_bitmaps, parity_bitmap
from bonebed.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    edge_case_rows,
    with_clashing_columns,
    words,
)


def brute_force(rows, threshold_pct):
    def extract_shingles(text):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        } - {()}

    shingle_sets = [extract_shingles(row[1]) for row in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    for (doc_id, *_), shingles, component in zip(rows, shingle_sets, components):
        component_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def extract_dedup_results(rows):
    return [(row.doc_id, row.n_shingles, row.component_id, row.kept) for row in rows]


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return " ".join(edited)


def test_matches_brute_force_for_thresholds_chains_short_texts_and_edge_cases(spark):
    tokens = [f"w{i}" for i in range(400)]
    boundary_texts = [
        " ".join(tokens[:104]),
        " ".join(tokens[:89]),
        " ".join(tokens[::-1][:104]),
        " ".join(tokens[::-1][:88]),
    ]
    chain = [" ".join(tokens[start : start + 100]) for start in range(150, 300, 6)]
    short_texts = ["one two", "ONE\ttwo ", "one two three", "É", "é", "one\u00a0two"]
    rows = [
        *enumerate([*boundary_texts, *chain, *short_texts]),
        (None, chain[3]),
        *edge_case_rows(),
    ]
    marked = mark_near_duplicates(
        with_clashing_columns(documents(spark, rows), "kept"), MinHashConfig(0.85)
    ).collect()
    assert_same_rows(extract_dedup_results(marked), brute_force(rows, 85))
    assert_clashing_columns_kept(marked)


def test_clusters_near_threshold_match_brute_force_with_small_blocks_and_quota(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_FIRST_QUOTA", 2)
    rng = random.Random(4)
    originals = [words(rng, length) for length in (120, 131, 260)]
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 4))
        for original in originals
        for _ in range(25)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    marked = mark_near_duplicates(
        documents(spark, rows), MinHashConfig(0.8), block_rows=8
    ).collect()
    assert_same_rows(extract_dedup_results(marked), brute_force(rows, 80))
    assert 3 < sum(row.kept for row in marked) < 60


def test_keeps_exactly_one_row_per_cluster(spark):
    text = " ".join(words(random.Random(5), 80))
    rows = [
        (7, text, "b"),
        (7, text, "a"),
        (7, text + " more", "a"),
        (9, text),
        (None, text),
        (1, None),
        (2, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.lang) for row in deduplicated],
        [(7, "a"), (1, None), (2, None)],
    )
    assert_clashing_columns_kept(deduplicated)


def test_empty_table(spark):
    assert mark_near_duplicates(documents(spark, [])).count() == 0


def test_half_key_collision_rate_matches_theoretical_probability():
    config = MinHashConfig(0.85)
    rng = random.Random(6)
    collisions = []
    for _ in range(300):
        tokens = [str(rng.random()) for _ in range(104)]
        left, right = (
            config.shingle_hashes(" ".join(doc_tokens).encode())
            for doc_tokens in (tokens, tokens[:89])
        )
        collisions.append(
            (config.half_keys(left) == config.half_keys(right)).reshape(2, -1)
        )
    assert config.halves_per_collection == 16
    assert np.mean(collisions) == pytest.approx(0.85**4, abs=0.02)
    assert np.any(collisions, axis=2).all()


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    rng = np.random.default_rng(7)
    for _ in range(200):
        hashes = rng.integers(0, 2**64, 300, np.uint64)
        left = hashes[: rng.integers(1, 300)]
        right = hashes[rng.integers(0, 50) :]
        size = min(len(parity_bitmap(left)), len(parity_bitmap(right)))
        distance = np.bitwise_count(
            fold_bitmaps([parity_bitmap(left)], size)
            ^ fold_bitmaps([parity_bitmap(right)], size)
        ).sum()
        assert distance <= len(np.setxor1d(left, right))
