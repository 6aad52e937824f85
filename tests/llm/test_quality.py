import random

import numpy as np
import pytest
from pyspark.sql.functions import struct

from bonebed.llm.quality import fit_quality_rules, score_quality
from bonebed.llm.rule_ensemble import fit_rule_ensemble
from bonebed.llm.text_statistics import compute_statistics
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"

# Transformations that corrupt a text to produce low-quality examples.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " $$ "),
    lambda text: f"{text[:60]}\n" * 12,
)


def test_computes_statistics_for_short_text():
    stats = compute_statistics("A b, a B #1.\n\nsame\nsame")
    assert (stats.words, stats.top_word_share, stats.repeated_line_share) == (
        7,
        2 / 7,
        1 / 3,
    )
    assert (stats.upper_case_share, stats.symbol_share, stats.finished_line_share) == (
        2 / 12,
        1 / 23,
        1 / 3,
    )
    assert not any(compute_statistics(""))


def test_ensemble_learns_conjunction_as_one_rule_and_compiles_to_equivalent_expression(
    spark,
):
    features = dict(zip("xyz", np.random.default_rng(15).random((3, 2000))))
    labels = (features["x"] > 0.6) & (features["y"] <= 0.5)
    ensemble = fit_rule_ensemble(
        features, labels.astype(float), trees=20, depth=3, penalty=0.01
    )
    expected_rule = (
        ("x", True, pytest.approx(0.6, abs=0.01)),
        ("y", False, pytest.approx(0.5, abs=0.01)),
    )
    assert list(ensemble.weights) == [expected_rule] and " and y <= " in str(ensemble)

    log_odds = ensemble.intercept
    for rule, weight in ensemble.weights.items():
        log_odds += weight * np.all(
            [condition.holds(features) for condition in rule], axis=0
        )
    features_df = spark.createDataFrame(
        np.column_stack(list(features.values())).tolist(), list(features)
    )
    probabilities = np.array(
        features_df.select(ensemble.probability(struct(*features))).collect()
    ).ravel()
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((probabilities > 0.5) == labels) > 0.99


def test_classifies_held_out_texts_despite_edge_case_labels(spark):
    rng = random.Random(16)
    texts = [
        generate_text(rng, rng.randint(30, 150), rng.choice(["aa", "cc"]))
        for _ in range(600)
    ]
    rows = [
        (i, text if i % 4 else rng.choice(TEXT_CORRUPTIONS)(text))
        for i, text in enumerate(texts)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(450)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (9999, 1),
        (-5, 1),
        (-1, 0),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, *edge_case_rows()]), "score", "label"
    )
    rules = fit_quality_rules(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_labelled_rows=400
    )
    scored = score_quality(docs, rules).collect()
    assert len(scored) == len(rows) + len(edge_case_rows()) and all(
        0 < row.score < 1 for row in scored
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 4 > 0)
        for row in scored
        if row.doc_id in range(450, 600)
    )
    assert_clashing_columns_kept(scored, "label")


def test_empty_tables_and_single_class_labels(spark):
    docs = documents(spark, [(1, "Ka lo."), (2, "Mi.")])
    labels = spark.createDataFrame([(1, 1), (2, 1)], LABELS_SCHEMA)
    untrained_model = fit_quality_rules(docs, labels.limit(0))
    assert score_quality(docs, untrained_model).first().score == 0.5
    assert score_quality(docs.limit(0), untrained_model).count() == 0
    assert score_quality(
        docs, fit_quality_rules(docs, labels)
    ).first().score == pytest.approx(0.75)
