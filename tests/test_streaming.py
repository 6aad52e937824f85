"""Test the streaming jobs with late, duplicate and replayed input."""

import os
import uuid

import pyarrow.parquet as pq
import pytest

from bonebed.fossils.inputs import read_star_tables
from bonebed.fossils.star import FACT
from bonebed.sources.warehouse import Load
from bonebed.sql_definitions import get_sql_definition
from bonebed.streaming import downloads, revisions
from tests.comparing import assert_same_rows
from tests.samples import arrow_table, make_deletion, find, make_revision


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/target"


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Return a function that writes rows to the input directory and runs a streaming job to completion."""

    def write_and_run(start_job, mtime=None, **tables):
        for name in ("dinos", "plants", "revisions"):
            (tmp_path / "inbox" / name).mkdir(parents=True, exist_ok=True)
        for name, rows in tables.items():
            path = tmp_path / "inbox" / name / f"{uuid.uuid4()}.parquet"
            pq.write_table(arrow_table(name, rows), path)
            if mtime:
                os.utime(path, (mtime, mtime))
        start_job(spark, f"{tmp_path}/inbox", target).awaitTermination()

    return write_and_run


@pytest.fixture
def forget_commit(tmp_path):
    """Return a function that deletes a batch's checkpoint commit to simulate a crash just after the write."""

    def delete_commit(batch_id: int):
        for name in (f"{batch_id}", f"{batch_id}.crc", f".{batch_id}.crc"):
            (tmp_path / "target" / "_checkpoint" / "commits" / name).unlink(
                missing_ok=name.endswith(".crc")
            )

    return delete_commit


def test_replayed_batch_is_not_appended_twice(spark, deliver, forget_commit, target):
    deliver(downloads.start_cleaning, dinos=[find(1), find(1)])
    forget_commit(0)
    deliver(downloads.start_cleaning, plants=[find(2), find(3, cc=None)])
    assert_same_rows(
        spark.read.parquet(f"{target}/clean").select("occurrence_no"),
        [(1,), (1,), (2,)],
    )


def test_timeline_recovers_from_crashes_before_and_after_load_commit(
    spark, deliver, forget_commit, target, monkeypatch
):
    deliver(downloads.start_timeline, dinos=[find(1), find(1)])
    forget_commit(0)
    deliver(downloads.start_timeline)

    def fail_commit(load):
        raise OSError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(Load, "finish", fail_commit)
        deliver(downloads.start_timeline, dinos=[find(1), find(2)])
    deliver(downloads.start_timeline, dinos=[find(2), find(3, genus="Beta")])
    assert_same_rows(downloads.read_timeline(spark, target), [("Dinosauria", 66, 3, 2)])


def test_shared_site_is_emitted_once_when_second_group_arrives(spark, deliver, target):
    deliver(
        downloads.start_co_presence, dinos=[find(1)], plants=[find(2, max_ma=150.0)]
    )
    deliver(downloads.start_co_presence, plants=[find(3)])
    deliver(downloads.start_co_presence, dinos=[find(4)])
    assert_same_rows(
        downloads.read_announcements(spark, target), [(10, "Cretaceous", 2)]
    )
    assert_same_rows(
        downloads.read_shared_sites(spark, target), [(10, "Cretaceous", 2, 1)]
    )


def test_daily_counts_include_late_revisions_and_ignore_duplicates(
    spark, deliver, target
):
    first_revision = make_revision(1, 1, hour=23)
    deliver(
        revisions.start_daily_counts,
        revisions=[first_revision, make_revision(2, 1, hour=2000)],
    )
    deliver(
        revisions.start_daily_counts,
        revisions=[first_revision, make_deletion(3, 1, hour=1, delay=5000)],
        mtime=10**9,
    )
    daily_counts_df = revisions.read_daily_counts(spark, target)
    assert_same_rows(
        daily_counts_df.filter("change_day = '2024-01-01'").drop("change_day"),
        [("dinos", 1, 1, 1)],
    )


def test_star_load_ignores_stale_revisions_and_preserves_surrogate_keys(
    spark, deliver, target
):
    incomplete = make_revision(6, 3, hour=6, accepted_name=None)
    deliver(
        revisions.start_star_load,
        revisions=[*[make_revision(i, i, hour=5) for i in (1, 2, 3)], incomplete],
    )
    initial_taxa = set(
        revisions.read_streamed_star(spark, target)["dim_taxon"].collect()
    )
    deliver(
        revisions.start_star_load, revisions=[make_deletion(7, 2, hour=7), incomplete]
    )
    deliver(
        revisions.start_star_load,
        revisions=[make_revision(10 + i, i, hour=4, genus="Aaa") for i in (1, 2, 3, 4)],
    )

    star_tables = revisions.read_streamed_star(spark, target)
    assert_same_rows(
        star_tables[FACT.name].select("occurrence_no", "taxon_key"), [(1, 1), (4, 2)]
    )
    assert_same_rows(read_star_tables(spark, target)[FACT.name], star_tables[FACT.name])
    assert initial_taxa < set(star_tables["dim_taxon"].collect())
    assert_same_rows(
        star_tables["quarantine"].select("revision_no", "reason"),
        [(6, "null_accepted_name")],
    )


def test_rerun_ingests_new_files_once_and_rejects_modified_files(
    spark, tmp_path, target
):
    def write_occurrences(relative_path: str, *ids: int) -> None:
        pq.write_table(
            arrow_table("dinos", [find(i) for i in ids]), tmp_path / relative_path
        )

    def ingest_and_read_ids():
        return downloads.stream_clean_occurrences(spark, str(tmp_path), target).select(
            "occurrence_no", "dataset_type"
        )

    (tmp_path / "dinos.parquet").mkdir()
    write_occurrences("dinos.parquet/monday.parquet", 1)
    write_occurrences("plants.parquet", 2)
    assert_same_rows(ingest_and_read_ids(), [(1, "Dinosauria"), (2, "Plantae")])
    assert (tmp_path / "target" / "_checkpoint" / "commits" / "1").exists()
    write_occurrences("dinos.parquet/tuesday.parquet", 3)
    for _ in range(2):
        assert_same_rows(
            ingest_and_read_ids(),
            [(1, "Dinosauria"), (2, "Plantae"), (3, "Dinosauria")],
        )
    write_occurrences("plants.parquet", 2, 4)
    with pytest.raises(FileExistsError, match="plants.parquet changed"):
        ingest_and_read_ids()
