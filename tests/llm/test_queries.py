"""Validate the queries against reference SQL or brute-force results, or by held-out accuracy. All PII is synthetic."""

import random
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bonebed.llm import queries
from bonebed.llm.tokenizing import pack_token_ids
from tests.comparing import assert_same_rows
from tests.llm import test_near_dedup, test_pii, test_suffix_dedup, test_token_shards
from tests.llm.corpus import generate_text, table

TEXT = generate_text(random.Random(21), 200, "cc")
TEXTS = [
    TEXT,
    None,
    "",
    f"{TEXT} a@b.cd 10.0.0.1",
    f"token=abc123def456 {test_pii.CARD} +49 30 1234567",
    TEXT[:300],
]
ROWS = [(doc_id, text, None, "ab"[doc_id % 2]) for doc_id, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("texts")
    pq.write_table(table(ROWS[::-1]), data_dir / "documents.parquet")
    return str(data_dir)


def test_repeated_passages(spark, few_rows):
    expected = []
    for doc_id, spans, kept_bytes in test_suffix_dedup.brute_force(ROWS, 200):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + num_removed,
                num_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, few_rows), expected)


def test_near_duplicates(spark, few_rows):
    assert_same_rows(
        queries.near_copies(spark, few_rows), test_near_dedup.brute_force(ROWS, 85)
    )


def test_token_stream(spark, few_rows):
    tokenizer = Tokenizer.from_str(test_token_shards.read_tokenizer_definition())
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in TEXTS
    ]
    expected = [
        (i, sum(map(len, encoded[:i])), len(ids), crc32(pack_token_ids(ids)))
        for i, ids in enumerate(encoded)
    ]
    assert_same_rows(queries.token_stream(spark, few_rows), expected)


def test_pii_detection(spark, few_rows):
    expected = []
    for doc_id, spans in enumerate(map(test_pii.brute_force, TEXTS)):
        base_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in test_pii.REFERENCE_RULES
        ]
        extra_spans = "credential:6:18," if doc_id == 4 else ""
        expected.append(
            (
                doc_id,
                *counts,
                sha256(base_spans.encode()).hexdigest(),
                extra_spans + base_spans,
            )
        )
    assert_same_rows(queries.personal_data(spark, few_rows), expected)


def test_source_mix(spark, medium_data):
    rows = queries.source_mix(spark, medium_data).collect()
    assert (
        len({row.mix_position for row in rows})
        == queries.read_table(spark, medium_data, "documents").count()
    )
    assert all(abs(row.block_no - row.target_weight * row.slot) < 1 for row in rows)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
    result = query(spark, medium_data)
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_language_id_held_out_accuracy(spark, medium_data):
    predictions = queries.document_languages(spark, medium_data).filter("held_out")
    rows = predictions.join(
        queries.read_table(spark, medium_data, "documents"), "doc_id"
    ).collect()
    assert (
        sum(row.lang_pred == row.lang and not row.rejected for row in rows)
        > 0.98 * len(rows)
        > 0
    )


def test_quality_held_out_accuracy(spark, medium_data):
    predictions = queries.document_quality(spark, medium_data).filter("held_out")
    rows = predictions.join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    ).collect()
    assert sum(row.predicted == row.quality for row in rows) > 0.93 * len(rows) > 0


def test_flags_every_document_containing_a_benchmark_item(spark, medium_data):
    items = [
        row.text
        for row in queries.read_table(spark, medium_data, "benchmark").collect()
    ]
    docs = queries.read_table(spark, medium_data, "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_data)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.3 * len(verbatim_ids)
    )
