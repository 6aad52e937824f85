"""End-to-end pipeline from raw CSV text to a comparison by country and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from bonebed.fossils.columns import DATASETS
from bonebed.fossils.inputs import export_records
from bonebed.fossils.rules import DATASET_GROUPS, genus_label
from bonebed.fossils.star import STAR
from bonebed.operators.dimensions import Tables, flatten
from bonebed.plans.cleaning import run_cleaning
from bonebed.plans.ingestion import run_ingestion
from bonebed.plans.loading import open_warehouse, run_star_load
from bonebed.sources.outputs import write_table
from bonebed.sources.scratch import new_output_folder


def country_comparison(star: Tables) -> DataFrame:
    """Count facts per dataset, plus distinct collections and genera across both, by country and period."""
    facts = flatten(
        star,
        STAR,
        ["cc", "period_group", "dataset_type", "collection_no", "genus"],
        how="left",
    )
    return facts.groupBy("cc", "period_group").agg(
        *DATASET_GROUPS.counts(),
        count_distinct("collection_no").alias("collections"),
        count_distinct(genus_label()).alias("combined_genera"),
    )


def csv_to_dashboard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest, clean, load and compare, in that order. Each stage reports row counts; a rerun overwrites all output.

    Writes the raw, clean, warehouse and country_comparison folders under ``target``. Unparseable records are
    quarantined in raw, and rows rejected by the load are quarantined in warehouse.
    """
    target = target or new_output_folder(spark, "end-to-end")
    ingestion = run_ingestion(export_records(spark, data_dir), f"{target}/raw")
    run_cleaning(
        {DATASETS[name]: df for name, df in ingestion.raw.items()},
        f"{target}/clean",
        compressed=True,
    )
    run_star_load(spark, f"{target}/clean", f"{target}/warehouse")
    star = open_warehouse(spark, f"{target}/warehouse").read_all()
    return write_table(country_comparison(star), f"{target}/country_comparison")
