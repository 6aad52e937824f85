"""Tests for chained jobs, inputs with missing columns, and query plans for a large star schema."""

import pyarrow.parquet as pq
import pytest

from bonebed.cli import main
from bonebed.fossils.inputs import read_star_tables
from bonebed.fossils.star import STAR
from bonebed.operators.dimensions import count_facts
from bonebed.plans import charts, dashboard, recovery
from bonebed.sources.warehouse import Warehouse
from bonebed.streaming import downloads
from tests.comparing import assert_same_rows
from tests.samples import find


def test_report_reads_cleaning_stream_output(spark, small_data, tmp_path):
    downloads.stream_clean_occurrences(spark, small_data, str(tmp_path))
    assert_same_rows(
        charts.genus_richness(spark, str(tmp_path)),
        charts.genus_richness(spark, small_data),
    )


def test_republishing_refreshes_existing_database(spark, data_folder, tmp_path):
    for ids in ([1, 2], [3]):
        data_dir = data_folder(
            stored_fact=[dict(occurrence_no=i, dataset_type=f"type{i}") for i in ids]
        )
        main(
            [
                "run",
                "publish_star_to_catalog",
                "--data",
                data_dir,
                "--database",
                "twice",
                "--target",
                str(tmp_path),
            ]
        )
        assert_same_rows(
            spark.table("twice.fact_occurrence").select("occurrence_no"), zip(ids)
        )


def test_repair_records_rejection_reasons_and_is_idempotent(spark, odd_data, tmp_path):
    first_result = recovery.repair_stored_star(spark, odd_data, str(tmp_path))
    rejected = Warehouse(
        spark, f"{tmp_path}/warehouse", recovery.REJECT_TABLES.values()
    ).read("rejected_fact_occurrence")
    assert {"null_collection_no", "null_dataset_type"} <= {
        row.reason for row in rejected.collect()
    }
    assert_same_rows(
        recovery.repair_stored_star(
            spark, f"{tmp_path}/warehouse", f"{tmp_path}/again"
        ),
        first_result,
    )
    for name, df in read_star_tables(spark, f"{tmp_path}/warehouse").items():
        assert_same_rows(
            read_star_tables(spark, f"{tmp_path}/again/warehouse")[name], df
        )


def test_filter_is_pushed_down_to_fact_scan_without_broadcast(
    spark, small_data, as_if_large, capsys
):
    dashboard.star_view(spark, small_data).filter("dataset_type = 'Plantae'").explain(
        "formatted"
    )
    assert "EqualTo(dataset_type,Plantae)" in capsys.readouterr().out
    dashboard.dashboard_leaderboards(spark, small_data).explain("formatted")
    assert "In(dataset_type, [Dinosauria,Plantae])" in capsys.readouterr().out


def test_facts_are_partially_aggregated_before_shuffle(
    spark, small_data, as_if_large, capsys
):
    count_facts(read_star_tables(spark, small_data), STAR, ["cc"]).explain()
    plan_above_fact_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert plan_above_fact_scan.rindex("partial_count") > plan_above_fact_scan.rindex(
        "Exchange"
    )
