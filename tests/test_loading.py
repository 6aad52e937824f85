"""Tests for load job output after interruptions, reruns, rejected loads, appends and merges."""

import gzip
from pathlib import Path

import pytest

from bonebed.fossils.inputs import clean_rows, read_clean_files, read_table
from bonebed.plans import charts, end_to_end, maintenance
from tests.comparing import assert_same_rows
from tests.samples import EDGE_CASE_STRINGS, csv_lines, find


def collect_tables(tables) -> dict[str, list]:
    return {name: sorted(table.collect(), key=repr) for name, table in tables.items()}


def assert_clean_files_compact_and_complete(
    spark, clean_dir: Path, data_dir: str
) -> None:
    """Assert that the clean files are gzipped to under a third of their original size and contain exactly the clean rows."""
    part_files = list(clean_dir.glob("*_clean.csv/part-*"))
    assert {part_file.suffix for part_file in part_files} == {".gz"}
    compressed = [part_file.read_bytes() for part_file in part_files]
    assert 3 * sum(map(len, compressed)) < sum(
        len(gzip.decompress(content)) for content in compressed
    )
    assert_same_rows(
        read_clean_files(spark, str(clean_dir)),
        clean_rows(spark, data_dir),
        tolerance=0,
    )


@pytest.mark.parametrize("job", [charts.chart_data_export])
def test_job_compresses_intermediate_clean_files(spark, data_folder, tmp_path, job):
    occurrences = [
        find(i, state=EDGE_CASE_STRINGS[i % len(EDGE_CASE_STRINGS)]) for i in range(500)
    ]
    data_dir = data_folder(dinos=occurrences[:200], plants=occurrences[200:])
    job(spark, data_dir, str(tmp_path))
    assert_clean_files_compact_and_complete(spark, tmp_path / "clean", data_dir)


def test_pipeline_compresses_clean_files_losslessly(spark, tmp_path):
    for name, ids in {"dinos": range(200), "plants": range(200, 500)}.items():
        (tmp_path / "exports" / name).mkdir(parents=True)
        (tmp_path / "exports" / name / "monday.csv").write_text(
            "\n".join(csv_lines(list(map(find, ids))))
        )
    end_to_end.csv_to_dashboard(spark, str(tmp_path), f"{tmp_path}/out")
    assert_clean_files_compact_and_complete(
        spark, tmp_path / "out" / "clean", f"{tmp_path}/out/raw"
    )


def test_applying_raw_revisions_is_idempotent(spark, odd_data):
    upserted = maintenance.upsert_raw_revisions(spark, odd_data)
    assert_same_rows(
        maintenance.apply_raw_revisions(
            upserted, read_table(spark, odd_data, "revisions")
        ),
        upserted,
    )
