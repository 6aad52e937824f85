import random
from collections import Counter

import numpy as np
import pytest

from bonebed.llm.kneser_ney import KneserNey
from bonebed.llm.language_id import fit_language_models, identify_languages
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

TRAINED_LANGUAGES = ("aa", "bb", "cc")


def as_matrix(ngrams):
    return np.array(
        [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
    )


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / 2**16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    text = generate_text(random.Random(11), 200)
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = KneserNey.from_counts(as_matrix(counts), np.array(list(counts.values())))
    ngrams = ["kal", "a k", "kaz", "zka", "zzz", "okk"]
    assert 2 ** -model.bits(as_matrix(ngrams)) == pytest.approx(
        [reference_probability(counts, g) for g in ngrams], 1e-5
    )
    for context in ("ka", "zk", "zz"):
        all_continuations = as_matrix(
            context + chr(code_point) for code_point in range(2**16)
        )
        assert np.sum(2 ** -model.bits(all_continuations)) == pytest.approx(1, abs=1e-5)


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(12)
    rows = [
        (i, generate_text(rng, rng.randint(20, 200), lang), lang)
        for lang in TRAINED_LANGUAGES
        for i in range(250)
    ]
    return fit_language_models(
        with_clashing_columns(documents(spark, [*rows, *edge_case_rows()])),
        max_docs_per_language=200,
    )


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, models):
    rng = random.Random(13)
    rows = [
        (i, generate_text(rng, rng.randint(8, 200), lang), lang)
        for lang in (*TRAINED_LANGUAGES, "dd")
        for i in range(40)
    ]
    rows += [
        (i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz  ", k=400)), "noise")
        for i in range(10)
    ]
    for row in identify_languages(documents(spark, rows), models).collect():
        assert row.rejected == (row.lang not in TRAINED_LANGUAGES) == (row.score < 0.5)
        assert (
            row.lang_pred == row.lang
            or row.rejected
            and row.lang_pred in TRAINED_LANGUAGES
        )


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, models):
    rng = random.Random(14)
    text = f"{generate_text(rng, 500, 'bb')} {generate_text(rng, 5000, 'cc')}"
    single_result = identify_languages(documents(spark, [(0, text)]), models).first()
    batch_results = identify_languages(
        documents(spark, [(1, "ka"), (0, text), (2, "")]).coalesce(1), models
    ).collect()
    assert single_result.lang_pred == "cc" and batch_results[1] == single_result


def test_edge_case_rows(spark, models):
    rows = [*edge_case_rows(), (1, "12 + 3 = 15 \u0301")]
    predictions = identify_languages(
        with_clashing_columns(documents(spark, rows), "score"), models
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            0 <= row.score <= 1
            if has_letter
            else (row.score, row.rejected) == (0, True)
        )
        assert (
            (row.lang_pred in TRAINED_LANGUAGES)
            == has_letter
            == (row.lang_pred != "und")
        )
    assert_clashing_columns_kept(predictions)


def test_empty_tables(spark, models):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, models).count() == 0
    assert (
        identify_languages(
            documents(spark, [(1, "kalo")]), fit_language_models(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )
