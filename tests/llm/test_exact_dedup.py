import random

import pytest
from pyspark.sql.functions import col

from bonebed.llm.exact_dedup import (
    build_chunk_manifests,
    content_defined_chunks,
    mark_exact_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force(rows):
    for doc_id, text, *_ in rows:
        matching_ids = [
            other_id
            for other_id, other_text, *_ in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_groups_match_brute_force_despite_fingerprint_collisions(
    spark, as_if_large, fingerprint_bits
):
    text = generate_text(random.Random(1), 400)
    texts = [
        text,
        text,
        text + " ",
        text.lower(),
        text[:-1] + "!",
        "A. B.",
        " B.A.",
        "A.",
        "A.A.",
        "B.",
        "é",
        "é",
    ]
    rows = [*enumerate(texts), (None, text), *edge_case_rows()]
    marked = mark_exact_duplicates(
        with_clashing_columns(documents(spark, rows), "kept"), 2, fingerprint_bits
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.keep_id, row.group_size, row.kept) for row in marked],
        brute_force(rows),
    )
    assert_clashing_columns_kept(marked)


def test_chunking_is_lossless_and_edits_only_affect_nearby_chunks(spark):
    text = generate_text(random.Random(2), 2000)
    docs = documents(
        spark, enumerate([text, "Something new. " + text, "x" * 999, "...\n\n"])
    )
    chunks = [
        row[0] for row in docs.select(content_defined_chunks(col("text"), 4)).collect()
    ]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == [
        row.text for row in docs.collect()
    ]
    assert len(chunks[0]) > 20 and len(set(chunks[0]) - set(chunks[1])) <= 2


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates(spark):
    docs = spark.sql(
        "SELECT * FROM VALUES (1, CAST(x'41FF' AS string)), (2, CAST(x'41FE' AS string)) t(doc_id, text)"
    )
    assert [
        row.kept for row in mark_exact_duplicates(docs).select("kept").collect()
    ] == [True, True]


def test_handles_empty_table_and_plan_has_no_python_udfs(spark):
    docs = documents(spark, [])
    assert mark_exact_duplicates(docs).count() == 0
    plan = (
        build_chunk_manifests(documents(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan
