"""Tests for skewed tables, where many duplicates of one row (same ID and text) create a hot key."""

import random
from itertools import accumulate

import pytest

from bonebed.llm.decontamination import mark_contamination
from bonebed.llm.exact_dedup import mark_exact_duplicates
from bonebed.llm.frames import (
    join_results,
    find_hot_keys,
    build_keyed_texts,
    row_key,
    stored,
)
from bonebed.llm.mixing import mix_sources
from bonebed.llm.near_dedup import drop_near_duplicates
from bonebed.llm.suffix_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text
from tests.test_joins import largest_task_share

COPIES, OTHERS = 3000, 300
TEXT = generate_text(random.Random(1), 50, "bb")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(None, TEXT)] * COPIES + [
        (doc_id, generate_text(rng, 20)) for doc_id in range(OTHERS)
    ]
    return documents(spark, rows).repartition(16)


def test_only_duplicate_rows_form_a_hot_key(spark, docs):
    assert build_keyed_texts(docs, copies_needed=2).count() == OTHERS + 2
    assert (
        find_hot_keys(
            documents(spark, [(None, str(i)) for i in range(COPIES)]), row_key()
        )
        == []
    )


def test_join_spreads_hot_key_across_tasks(docs, as_if_large):
    joined = join_results(
        docs, stored(build_keyed_texts(docs).selectExpr("row_key", "1 AS result"))
    )
    assert joined.filter("result = 1").count() == COPIES + OTHERS
    assert largest_task_share(joined) < 0.5


def test_mixing_assigns_hot_key_rows_consecutive_positions_across_tasks(
    docs, as_if_large
):
    mixed = mix_sources(docs, {None: 1})
    rows = sorted(mixed.collect(), key=lambda row: row.mix_position)
    assert [row.mix_position for row in rows] == [
        0,
        *accumulate(len(row.text) for row in rows[:-1]),
    ]
    hot_key_indices = [i for i, row in enumerate(rows) if row.doc_id is None]
    assert hot_key_indices == list(
        range(hot_key_indices[0], hot_key_indices[0] + COPIES)
    )
    assert largest_task_share(mixed.filter("mix_position >= 0")) < 0.5


def test_exact_dedup_counts_all_hot_key_rows(docs, as_if_large):
    assert_same_rows(
        mark_exact_duplicates(docs).groupBy("group_size").count(),
        [(COPIES, COPIES), (1, OTHERS)],
    )


def test_suffix_dedup_removes_passage_from_all_hot_key_rows(docs):
    emptied = remove_repeated_passages(docs).selectExpr(
        "length(kept_bytes) = 0 AS emptied"
    )
    assert_same_rows(
        emptied.groupBy("emptied").count(), [(True, COPIES), (False, OTHERS)]
    )


def test_decontamination_flags_all_hot_key_rows(spark, docs):
    marked = mark_contamination(
        docs, spark.createDataFrame([(1, TEXT)], "item_id long, text string")
    )
    assert_same_rows(
        marked.groupBy("contaminated").count(), [(True, COPIES), (False, OTHERS)]
    )


def test_near_dedup_keeps_one_hot_key_row(docs):
    assert_same_rows(
        drop_near_duplicates(docs).select("doc_id"),
        [(doc_id,) for doc_id in (None, *range(OTHERS))],
    )
