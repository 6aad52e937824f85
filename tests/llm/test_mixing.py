import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bonebed.llm.mixing import (
    MAX_FRAME_SLOTS,
    earliest_deadline_first,
    mix_sources,
    compute_temperature_weights,
    quantize_weights,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    edge_case_rows,
    with_clashing_columns,
)


def assert_within_one_block(order, weights):
    block_counts = Counter()
    for num_slots, source in enumerate(order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - Fraction(w * num_slots, sum(weights.values()))) < 1
            for name, w in weights.items()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=7))
def test_schedule_keeps_each_source_within_one_block_of_target(weights):
    assert_within_one_block(
        [source for source, _ in earliest_deadline_first(weights)] * 2,
        dict(enumerate(weights)),
    )


def test_mix_follows_weights_until_a_source_is_exhausted(spark, as_if_large):
    sources = ["hot"] * 600 + ["small"] * 60 + [None] * 100 + ["unwanted"] * 5
    docs = documents(
        spark,
        [
            (doc_id, f"{doc_id:05}", None, source)
            for doc_id, source in enumerate(sources)
        ],
    )
    weights = {"hot": 5, "small": 3, None: 2}
    rows = mix_sources(docs, {**weights, "unwanted": 0}, block_characters=10).collect()
    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.mix_position
    )
    assert [row.mix_position for row in selected_rows] == list(range(0, 1000, 5))
    assert Counter(row.source for row in selected_rows) == {
        "hot": 100,
        "small": 60,
        None: 40,
    }
    assert_within_one_block([row.source for row in selected_rows[::2]], weights)
    assert len(rows) == len(sources)
    for row in rows:
        assert (
            row.slot is None
            if row.source == "unwanted"
            else row.release <= row.slot < row.deadline
        )


def test_edge_case_rows_get_unique_positions_independent_of_partitioning(
    spark, configure
):
    rng = random.Random(8)
    rows = [
        *edge_case_rows(),
        *[
            (doc_id, "x" * rng.randrange(300), None, rng.choice("ab"))
            for doc_id in range(80)
        ],
    ]
    docs = with_clashing_columns(documents(spark, rows), "slot")
    weights = compute_temperature_weights(docs)
    mixed = mix_sources(
        docs, weights, sum(weights.values()), block_characters=256
    ).collect()
    assert len({row.mix_position for row in mixed}) == len(rows)
    assert all(row.selected for row in mixed if row.source != "odd")
    assert_clashing_columns_kept(mixed)
    configure("spark.sql.shuffle.partitions", 3)
    assert_same_rows(
        mix_sources(
            docs.repartition(5), weights, sum(weights.values()), block_characters=256
        ),
        mixed,
    )


def test_temperature_scaling_applies_only_to_sources_above_mean_size(spark):
    docs = documents(
        spark,
        [(0, "x" * 16, None, "large"), *[(i, "x", None, str(i)) for i in range(1, 5)]],
    )
    assert compute_temperature_weights(docs) == {
        "large": 8,
        "1": 1,
        "2": 1,
        "3": 1,
        "4": 1,
    }


def test_quantization_preserves_simple_ratios_and_keeps_tiny_weights_nonzero():
    assert quantize_weights({"a": 1 / 3, "b": 2 / 3, "c": 0}) == {"a": 1, "b": 2}
    quantized = quantize_weights({"a": 1e-9, "b": 2**0.5, "c": 1})
    assert quantized["a"] == 1 and sum(quantized.values()) <= MAX_FRAME_SLOTS
    with pytest.raises(ValueError, match="negative"):
        quantize_weights({"a": -1})


def test_empty_table(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, compute_temperature_weights(docs)).count() == 0
