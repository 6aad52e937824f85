"""Approximate aggregations for cases where exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from bonebed.fossils.columns import MEASUREMENTS
from bonebed.fossils.inputs import clean_rows, read_downloads
from bonebed.operators import sketches
from bonebed.operators.cleaning import union_with_source
from bonebed.sources.outputs import write_table
from bonebed.sources.scratch import new_output_folder

PERCENTILES = (1, 25, 50, 75, 99)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the raw ages and coordinates, with at most 0.05% rank error."""
    estimates = {
        dataset_type: sketches.approximate_percentiles(
            raw, MEASUREMENTS, PERCENTILES, rank_error=0.0005
        )
        for dataset_type, raw in read_downloads(spark, data_dir).items()
    }
    return union_with_source(estimates, "dataset_type")


def approx_frequent_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxa that make up at least 0.5% of a dataset, with counts accurate to within 0.1% of its row count."""
    frequent_taxa = sketches.frequent_values(
        clean_rows(spark, data_dir), "accepted_name", 0.005, 0.001, ["dataset_type"]
    )
    return frequent_taxa.withColumnsRenamed(
        {"estimate": "approx_occurrences", "rows": "dataset_rows"}
    )


def approx_richness_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store mergeable sketches by dataset, period and country; estimate distinct taxa and collections per rollup."""
    group_columns = ["dataset_type", "period_group", "cc"]
    distinct_columns = {
        "approx_taxa": concat("dataset_type", lit(":"), "accepted_name"),
        "approx_collections": col("collection_no"),
    }
    summaries = sketches.build_distinct_summaries(
        clean_rows(spark, data_dir), group_columns, distinct_columns, "occurrences"
    )
    stored = write_table(
        summaries,
        f"{target or new_output_folder(spark, 'estimates')}/richness_summaries",
    )
    return sketches.merge_summaries(stored, group_columns, "occurrences")
