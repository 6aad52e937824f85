import logging

import pytest

from bonebed.cli import main
from tests.samples import find


@pytest.fixture(autouse=True)
def quiet_again():
    yield
    logging.getLogger("bonebed").setLevel(logging.NOTSET)


def test_list_command_prints_jobs(capsys):
    main(["list"])
    assert "genus_richness" in capsys.readouterr().out


def test_ddl_includes_constraints(capsys):
    main(["database-ddl"])
    statements = capsys.readouterr().out
    assert "state VARCHAR(150) DEFAULT 'Unknown' NOT NULL" in statements
    assert "FOREIGN KEY (time_key) REFERENCES dim_time (time_key)" in statements


def test_clean_then_load_then_query(spark, data_folder, tmp_path):
    data_dir = data_folder(dinos=[find(1)], plants=[find(2, cc="CN")])
    main(["run", "clean_occurrences", "--data", data_dir, "--target", str(tmp_path)])
    main(
        ["load", "--clean", f"{tmp_path}/clean", "--warehouse", f"{tmp_path}/warehouse"]
    )
    query = "SELECT cc FROM fact_occurrence JOIN dim_location USING (location_key) WHERE occurrence_no = 2"
    main(
        [
            "sql",
            query,
            "--data",
            f"{tmp_path}/warehouse",
            "--output",
            f"{tmp_path}/answer.csv",
        ]
    )
    assert spark.read.csv(f"{tmp_path}/answer.csv", header=True).first().cc == "CN"


def test_order_by_option_sorts_report(spark, small_data, capsys):
    main(
        [
            "run",
            "period_counts",
            "--data",
            small_data,
            "--order-by",
            "dataset_type:desc,period_no",
            "--rows",
            "1",
        ]
    )
    assert (
        capsys.readouterr()
        .out.splitlines()[3]
        .replace(" ", "")
        .startswith("|Plantae|Triassic|1|")
    )


def test_missing_input_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="bonebed: .*dinos.parquet"):
        main(["run", "period_counts", "--data", str(tmp_path)])
