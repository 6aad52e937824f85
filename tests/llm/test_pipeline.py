import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bonebed.llm.token_shards import TokenShards
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

# Synthetic benchmark item.
BENCHMARK_ITEM = generate_text(random.Random(19), 30)
RESULT_COLUMNS = (
    "score",
    "rejected",
    "kept",
    "contaminated",
    "selected",
    "mix_position",
)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_processes_previous_stage_output(spark, folder, configure):
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "20k")
    rng = random.Random(20)
    sources = ["hot"] * 300 + list("abcdef") * 10
    rows = [
        (doc_id, generate_text(rng, 300), "aa", source)
        for doc_id, source in enumerate(sources)
    ]
    foreign_text = generate_text(rng, 99, "dd")
    near_duplicate = rows[301][1] + " Lo."
    contaminated_text = f"{generate_text(rng, 99)} {BENCHMARK_ITEM}"
    rows += [
        (1001, foreign_text, None, "a"),
        (1002, near_duplicate, "aa", "a"),
        (1003, contaminated_text, "aa", "a"),
        *edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows), *RESULT_COLUMNS)

    ids_by_stage = {"input": Counter(row[0] for row in rows)}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(folder))
        result.write.parquet(f"{folder}/{name}")
        assert name == "token_ids" or result.dtypes == docs.dtypes
        assert_clashing_columns_kept(docs.take(1), *RESULT_COLUMNS)
        docs = spark.read.parquet(f"{folder}/{name}")
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert ids_by_stage["input"] - ids_by_stage["language_id"] == Counter(
        [1001, -1, -2, -3, None, 2**63 - 1]
    )
    assert ids_by_stage["language_id"] - ids_by_stage["near_dedup"] == Counter(
        [1002, -5]
    )
    assert ids_by_stage["near_dedup"] - ids_by_stage["decontamination"] == Counter(
        [1003]
    )
    unselected_ids = ids_by_stage["decontamination"] - ids_by_stage["mixing"]
    assert 100 < len(unselected_ids) < 200 and not unselected_ids.keys() & range(
        300, 360
    )

    mix_files = sorted(folder.glob("mixing/*.parquet"))
    mix_order = [
        doc_id
        for file in mix_files
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    shard_docs = TokenShards(spark, docs.first().shards).documents().orderBy("start")
    assert (
        len(mix_files) > 1 and [row.doc_id for row in shard_docs.collect()] == mix_order
    )


@pytest.mark.parametrize(
    ("name", "least", "most"),
    [
        ("near_dedup", 10, 10),
        ("decontamination", 11, 11),
        ("mixing", 4, 11),
        ("token_ids", 11, 11),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, folder, name, least, most
):
    docs = with_clashing_columns(documents(spark, edge_case_rows()), *RESULT_COLUMNS)
    assert (
        least
        <= len(dict(corpus_pipeline.STAGES)[name](spark, docs, str(folder)).collect())
        <= most
    )


def test_pipeline_handles_empty_table(spark, folder):
    pq.write_table(table([]), folder / "documents.parquet")
    assert corpus_pipeline.run(spark, str(folder)).count() == 0
