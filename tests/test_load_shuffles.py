"""Tests for the shuffle volume of load jobs when no table is small enough to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import xxhash64

from bonebed.fossils.inputs import clean_rows
from bonebed.fossils.star import FACT, STAR, load_order_key
from bonebed.operators import dimensions, joins
from bonebed.plans import maintenance, recovery
from tests.comparing import assert_same_rows
from tests.samples import find

NUM_OCCURRENCES = 2000


@pytest.fixture
def shuffled(as_if_large, configure, monkeypatch) -> Counter:
    """Track, for each column, the row count of the largest shuffle that includes it during Parquet writes."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 2)
    max_rows = Counter()
    original_write = DataFrameWriter.parquet

    def record_shuffle_metrics(node) -> None:
        if node.nodeName() == "Exchange":
            for name in node.schema().fieldNames():
                max_rows[name] = max(
                    max_rows[name],
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
        for index in range(node.children().size()):
            record_shuffle_metrics(node.children().apply(index))

    def write_with_metrics(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        record_shuffle_metrics(execution.executedPlan())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return max_rows


@pytest.fixture
def data(data_folder) -> str:
    """Write inputs where ID 0 is duplicated, 1 has conflicting rows, 2 is already loaded and -1 is only in the fact table."""
    dinos = [*map(find, range(NUM_OCCURRENCES)), find(0), find(1, cc="FR")]
    return data_folder(
        dinos=dinos, stored_fact=[dict(occurrence_no=2), dict(occurrence_no=-1)]
    )


def test_append_shuffles_full_rows_only_for_possible_duplicates(spark, data, shuffled):
    facts = maintenance.append_download_to_star(spark, data)
    assert_same_rows(
        facts.select("occurrence_no"), [(i,) for i in (0, *range(3, NUM_OCCURRENCES))]
    )
    assert 0 < shuffled["formation"] < NUM_OCCURRENCES / 10


def test_saturated_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 8)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS k")
    keys = spark.range(200).selectExpr("CAST(nullif(id, 0) AS int) AS k")
    unmatched, candidates = joins.split_by_key_membership(df, keys, "k")
    assert_same_rows(unmatched.union(candidates), df)
    assert (
        unmatched.filter("k IS NULL OR k < 200").isEmpty()
        and 0 < unmatched.count() < 800
    )


def test_dimension_members_get_distinct_keys_despite_hash_collisions(
    spark, data_folder, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        dimensions, "_tuple_hash", lambda table: xxhash64(*table.attributes) % 1
    )
    data_dir = data_folder(
        dinos=[
            find(1, lat=None, lng=1.0),
            find(2, lat=1.0, lng=None),
            find(3, lat=None, lng=1.0),
        ]
    )
    facts = dimensions.build_star(clean_rows(spark, data_dir), STAR, load_order_key())[
        FACT.name
    ]
    assert_same_rows(
        facts.select("occurrence_no", "location_key"), [(1, 1), (2, 2), (3, 1)]
    )


def test_reconciliation_joins_only_ids_present_on_both_sides(
    spark, data, shuffled, tmp_path
):
    recovery.reconcile_star_with_downloads(spark, data).write.parquet(
        f"{tmp_path}/report"
    )
    status_counts = spark.read.parquet(f"{tmp_path}/report").groupBy("status").count()
    assert_same_rows(
        status_counts, [("new", NUM_OCCURRENCES - 2), ("changed", 1), ("gone", 1)]
    )
    assert 0 < max(shuffled["accepted_name"], shuffled["fresh"]) < NUM_OCCURRENCES / 10
