"""Tests for reading and writing CSV. All file contents are synthetic, and some are intentionally malformed."""

import csv
import io
import json
import random

import pytest
from pyspark.errors import PySparkException

from bonebed.fossils.inputs import read_downloads, export_records, read_clean_files
from bonebed.operators.cleaning import MissingColumnsError
from bonebed.plans import exploration
from bonebed.plans.cleaning import CleaningReport, run_cleaning
from bonebed.plans.end_to_end import csv_to_dashboard
from bonebed.plans.ingestion import run_ingestion
from bonebed.sources.csv_files import read_csv, read_written_csv, write_csv
from bonebed.sources.csv_records import read_records
from tests.comparing import assert_same_rows
from tests.samples import (
    EDGE_CASE_STRINGS,
    HEADER,
    csv_line,
    csv_lines,
    make_export_records,
    find,
)


def test_columns_resolve_by_name_and_null_markers_are_configurable(spark, tmp_path):
    path = tmp_path / "finds.csv"
    path.write_text(
        'note,cc,age\r\n"a ""b"", c\nd",NA,1.5\r\nn/a,US,NaN\r\n', newline=""
    )
    assert_same_rows(
        read_csv(spark, str(path), {"age": "double"}),
        [('a "b", c\nd', None, 1.5), (None, "US", None)],
    )
    assert_same_rows(
        read_csv(spark, str(path), {}, null_words={"cc": [""]}).select("cc"),
        [("NA",), ("US",)],
    )
    with pytest.raises(PySparkException, match="cc holds a value that is no bigint"):
        read_csv(spark, str(path), {"cc": "bigint"}).collect()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c,d\n" + "1,1,1,\n" * 500 + "NA,1e3,x,\n")
    assert [dtype for _, dtype in read_csv(spark, f"{tmp_path}/t.csv").dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (text, 0.1 + i / 3, i % 2 == 0)
        for i, text in enumerate([*EDGE_CASE_STRINGS, "", None, "\r", '"', "\uffff"])
    ]
    write_csv(
        spark.createDataFrame(rows, "t string, d double, b boolean"), f"{tmp_path}/out"
    )
    assert_same_rows(
        read_written_csv(
            spark, [f"{tmp_path}/out"], {"t": "string", "d": "double", "b": "boolean"}
        ),
        rows,
    )


def test_records_stay_intact_across_input_splits(
    spark, tmp_path, as_if_large, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    files = [
        [csv_line([file_no, i, 'one\n\n"two"\n' * (i % 3)]) for i in range(150)]
        for file_no in (1, 2)
    ]
    for name, lines in zip("ab", files):
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(lines) + "\n\n", encoding="utf-8-sig"
        )
    expected = [
        (file_no, *record)
        for file_no, lines in enumerate(files, 1)
        for record in enumerate(lines)
    ]
    assert_same_rows(
        read_records(spark, [str(tmp_path)]).select("file_no", "record_no", "csv_text"),
        expected,
    )


@pytest.mark.parametrize("block_bytes", [23, 400])
def test_record_boundaries_match_sequential_parser(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    rng = random.Random(block_bytes)
    fields = [
        "",
        "a",
        '5" bed',
        '"x\r\ny\rz"',
        '"\n\n,""\n"',
        '"\n"',
        '"' + "long\n" * 20 + '"',
        '""',
    ]
    records = [",".join(rng.choices(fields, k=3)) for _ in range(40)]
    text = "".join(record + rng.choice(["\n", "\r\n", "\n\r\n"]) for record in records)
    assert sum(map(bool, csv.reader(io.StringIO(text, newline="")))) == len(records)
    (tmp_path / "a.csv").write_text(text, newline="")
    assert_same_rows(
        read_records(spark, [str(tmp_path)]).select("record_no", "csv_text"),
        enumerate(records),
    )


def test_single_large_file_is_parsed_in_parallel(
    spark, tmp_path, as_if_large, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    rows = [(i, f"line\r\nbreak {i}") for i in range(1000)]
    (tmp_path / "t.csv").write_text(
        "\n".join(map(csv_line, [("id", "note"), *rows])), newline=""
    )
    df = read_csv(spark, f"{tmp_path}/t.csv")
    assert_same_rows(df, rows)
    assert len(df.inputFiles()) > 4


def test_raises_when_field_count_differs_from_header(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(PySparkException, match="record 1 of .*t.csv"):
        read_csv(spark, f"{tmp_path}/t.csv")


def test_quarantines_only_records_with_stray_or_unclosed_quotes(spark, tmp_path):
    states = ["a", "STRAY", "b", "UNCLOSED", "c"]
    text = "\n".join(
        csv_lines([find(i, state=state) for i, state in enumerate(states)])
    )
    (tmp_path / "exports" / "dinos").mkdir(parents=True)
    (tmp_path / "exports" / "dinos" / "a.csv").write_text(
        text.replace("STRAY", '5" bed').replace("UNCLOSED", '"cut')
    )
    ingestion = run_ingestion(export_records(spark, str(tmp_path)), f"{tmp_path}/raw")
    assert_same_rows(ingestion.raw["dinos"].select("state"), ["a", "b", "c"])
    assert_same_rows(ingestion.quarantine.select("reason"), [("stray_quote",)] * 2)


def test_profiling_ingested_data_includes_duplicates_and_all_columns(
    spark, data_folder, tmp_path
):
    lines = csv_lines(
        [find(1, member="Upper"), find(1, member="Upper"), find(2), find(3)],
        [*HEADER, "member"],
    )
    run_ingestion(
        export_records(
            spark, data_folder(export_records=make_export_records(1, "dinos", lines))
        ),
        str(tmp_path),
    )
    parquet_dir = data_folder(
        dinos=[find(1, member="Upper"), find(1, member="Upper"), find(2), find(3)]
    )
    for report in (
        exploration.exploration_summary,
        exploration.missing_by_country,
        exploration.missing_value_audit,
    ):
        assert_same_rows(report(spark, str(tmp_path)), report(spark, parquet_dir))


def test_every_record_is_accepted_or_quarantined_with_raw_text(
    spark, data_folder, tmp_path
):
    complete_lines = csv_lines([find(1), find(2, lat="47N")])
    missing_column_lines = csv_lines([find(3)], HEADER[:-1])
    records = [
        *make_export_records(1, "dinos", [*complete_lines, "4,5"]),
        *make_export_records(2, "plants", missing_column_lines),
    ]
    records += make_export_records(3, "plants", ["lost", "6"])[1:]
    ingestion = run_ingestion(
        export_records(spark, data_folder(export_records=records)), str(tmp_path)
    )
    assert ingestion.counts == {"dinos": 1, "plants": 0, "quarantine": 4}
    expected_reasons = {
        complete_lines[2]: "unreadable_lat",
        "4,5": "field_count",
        missing_column_lines[1]: "missing_column_genus",
        "6": "missing_header",
    }
    assert_same_rows(
        ingestion.quarantine.select("csv_text", "reason"), expected_reasons.items()
    )


def test_cleaning_returns_reports_and_overwrites_output(spark, data_folder, tmp_path):
    run_cleaning(
        read_downloads(spark, data_folder(dinos=[find(9)], plants=[find(8)])),
        str(tmp_path),
    )
    raw = read_downloads(
        spark, data_folder(dinos=[find(1), find(2, lat=None), find(3, cc=None)])
    )
    reports = run_cleaning(raw, str(tmp_path))
    assert reports == {
        "Dinosauria": CleaningReport(3, 2, {"lat": 1}),
        "Plantae": CleaningReport(0, 0, {}),
    }
    assert_same_rows(
        read_clean_files(spark, str(tmp_path)).select("occurrence_no"), [(1,), (2,)]
    )
    (part_file,) = (tmp_path / "dinos_clean.csv").glob("*.csv")
    assert (
        part_file.read_text().splitlines()[0]
        == ",".join(HEADER) + ",mid_ma,period_group,has_valid_coords,dataset_type"
    )


def test_cleaning_writes_nothing_when_column_is_missing(spark, small_data, tmp_path):
    raw = read_downloads(spark, small_data)
    with pytest.raises(
        MissingColumnsError, match="Plantae download lacks the columns genus"
    ):
        run_cleaning({**raw, "Plantae": raw["Plantae"].drop("genus")}, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_pipeline_runs_end_to_end_from_csv_and_is_idempotent(spark, tmp_path):
    lines_by_dataset = {
        "dinos": csv_lines([find(1), find(1), find(2, cc="NA"), find(None)]),
        "plants": csv_lines(
            [find(3), find(4, genus=None, collection_no=11)],
            HEADER[::-1],
            csv.QUOTE_ALL,
        ),
    }
    for name, lines in lines_by_dataset.items():
        (tmp_path / "exports" / name).mkdir(parents=True)
        (tmp_path / "exports" / name / "monday.csv").write_text("\n".join(lines))
    for _ in range(2):
        assert_same_rows(
            csv_to_dashboard(spark, str(tmp_path), f"{tmp_path}/out"),
            [("US", "Cretaceous", 1, 2, 2, 2)],
        )

    def read_report(stage: str) -> dict:
        first, second = (
            json.loads(path.read_text())
            for path in tmp_path.glob(f"out/{stage}/_reports/*.json")
        )
        assert first == second
        return first

    assert read_report("raw") == {"dinos": 4, "plants": 2, "quarantine": 0}
    assert read_report("clean")["Dinosauria"] == {
        "raw_rows": 4,
        "clean_rows": 3,
        "remaining_nulls": {"occurrence_no": 1},
    }
    assert [
        read_report("warehouse")[name] for name in ("fact_occurrence", "quarantine")
    ] == [3, 1]
