"""Test the warehouse, output overwrites, the scratch folder and the catalog."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from bonebed.fossils.star import COLLECTION
from bonebed.schema import Table
from bonebed.session import run_concurrently
from bonebed.sources import catalog, files, warehouse
from bonebed.sources.keyed_table import KeyedTable
from bonebed.sources.scratch import materialize, get_shared_folder, temporary_tables
from tests.comparing import assert_same_rows

NUMBERS = Table.of("numbers", {"id": "bigint"})
VERSIONS = KeyedTable(
    Table.of("versions", {"id": "bigint", "version": "int"}), ["id"], ["version"]
)


@pytest.fixture
def store(spark, tmp_path):
    return warehouse.Warehouse(spark, f"{tmp_path}/a store", [NUMBERS, VERSIONS.table])


def test_load_is_visible_only_after_commit(spark, store):
    load = store.start_load()
    load.replace("numbers", spark.range(3))
    assert store.has_unfinished_load() and store.read("numbers").count() == 0
    load.finish()
    assert not store.has_unfinished_load() and store.read("numbers").count() == 3


def test_different_source_does_not_resume_abandoned_load(spark, store):
    store.start_load("monday").replace("numbers", spark.range(3))
    load = store.start_load("tuesday")
    load.replace("numbers", spark.range(5))
    load.finish()
    assert store.read("numbers").count() == 5
    assert ["monday" in folder for folder in store.unused_folders()] == [True]


def test_failed_write_can_be_retried(spark, store):
    with pytest.raises(Exception, match="made to fail"):
        store.start_load("monday").replace(
            "numbers", spark.range(3).filter("raise_error('made to fail') IS NULL")
        )
    load = store.start_load("monday")
    assert not load.written()
    load.replace("numbers", spark.range(3))
    load.finish()
    assert store.read("numbers").count() == 3


def test_second_concurrent_load_fails_to_commit(store):
    first_load = store.start_load()
    second_load = store.start_load()
    first_load.finish()
    with pytest.raises(FileExistsError):
        second_load.finish()


def test_fragmented_tables_are_compacted_without_data_loss(spark, store, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_FOLDERS", 2)
    for i, version in enumerate([1, 4, 2, 3]):
        load = store.start_load()
        load.append("numbers", spark.range(i, i + 1))
        VERSIONS.upsert(
            load, spark.range(i + 1).selectExpr("id", f"{version} AS version")
        )
        load.finish()
    assert all(len(folders) <= 2 for folders in store.last_receipt().folders.values())
    assert_same_rows(store.read("numbers"), zip(range(4)))
    assert_same_rows(
        VERSIONS.current(store.read_all()), [(0, 4), (1, 4), (2, 3), (3, 3)]
    )


def test_compacting_small_appends_skips_large_folder(spark, store, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_FOLDERS", 3)
    for source, row_count in {"bulk": 100_000, "a": 1, "b": 1, "c": 1, "d": 1}.items():
        load = store.start_load(source)
        load.append("numbers", spark.range(row_count))
        load.finish()
    first_folder, *later_folders = store.last_receipt().folders["numbers"]
    assert "bulk" in first_folder and len(later_folders) == 2
    assert (
        store.read("numbers").count() == 100_004
        and load.written()["numbers"].count() == 1
    )


def test_temporary_tables_use_shared_folder_and_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(1))
    with temporary_tables():
        (temp_df,) = run_concurrently(spark, materialize, [spark.range(1)])
        path = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            urlparse(files.qualify_path(spark, get_shared_folder(spark))).path
        )
    assert not path.exists() and outer_df.count() == 1


def test_catalog_tables_have_defaults_and_creation_is_idempotent(spark):
    catalog.create_tables(spark, "made_in_test", [COLLECTION])
    spark.sql(
        "INSERT INTO made_in_test.dim_collection (collection_no, formation) VALUES (1, NULL)"
    )
    catalog.create_tables(spark, "made_in_test", [COLLECTION])
    assert_same_rows(spark.table("made_in_test.dim_collection"), [(1, None, "Unknown")])
    replacement_df = spark.createDataFrame([(2, "a", "b")], COLLECTION.columns)
    assert_same_rows(
        catalog.refresh_table(replacement_df, "made_in_test", COLLECTION),
        replacement_df,
    )
