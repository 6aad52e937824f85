"""Aggregates for the charts that compare dinosaurs with plants. Rendering is left to downstream tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count

from bonebed.fossils.columns import PERIODS, PLANTS
from bonebed.fossils.inputs import clean_rows, assign_time_bins, read_clean_files
from bonebed.fossils.rules import PERIOD_AXES, period_no
from bonebed.functions.labels import UNKNOWN, is_known, nullify_unknown
from bonebed.operators.cleaning import union_with_source
from bonebed.operators.diversity import abundance, richness
from bonebed.operators.frequencies import (
    compute_composition,
    filter_top_values,
    top_values,
)
from bonebed.plans.cleaning import prepare_clean_downloads
from bonebed.plans.maps import build_map_layer
from bonebed.session import run_concurrently
from bonebed.sources.outputs import write_table
from bonebed.sources.scratch import materialize, new_output_folder, temporary_tables

CHARTED_COUNTRIES = 15
CHARTED_PHYLA = 5


def _build_timeline(df: DataFrame) -> DataFrame:
    return (
        assign_time_bins(df)
        .groupBy("dataset_type", "bin_ma")
        .agg(count("*").alias("occurrences"))
    )


def build_chart_tables(df: DataFrame) -> dict[str, DataFrame]:
    """Return a (dataset_type, label, n) DataFrame for each chart, keyed by chart name."""

    def to_chart_schema(
        table: DataFrame, label: Column, count_col: str = "n"
    ) -> DataFrame:
        return table.select(
            "dataset_type", label.alias("label"), col(count_col).alias("n")
        )

    top_phyla = filter_top_values(
        df.filter(col("dataset_type") == PLANTS),
        "phylum",
        CHARTED_PHYLA,
        exclude=[UNKNOWN],
    )
    top_phyla = top_phyla.groupBy(*PERIOD_AXES, "phylum").agg(count("*").alias("n"))
    return {
        "period": to_chart_schema(abundance(df, PERIOD_AXES, "n"), col("period_group")),
        "genera": to_chart_schema(
            richness(df, nullify_unknown("genus"), PERIOD_AXES, "n"),
            col("period_group"),
        ),
        "timeline": to_chart_schema(
            _build_timeline(df), col("bin_ma").cast("string"), "occurrences"
        ),
        "country": to_chart_schema(
            top_values(df, ["cc"], CHARTED_COUNTRIES, ["dataset_type"]), col("label")
        ),
        "phylum": to_chart_schema(top_phyla, concat_ws("/", "period_group", "phylum")),
    }


def run_chart_export(spark: SparkSession, clean_dir: str, chart_dir: str) -> DataFrame:
    """Write each chart table and the map layer, overwriting existing output, and return the union of the charts."""
    chart_cols = [
        "dataset_type",
        "period_group",
        "mid_ma",
        "cc",
        "phylum",
        "genus",
        "lat",
        "lng",
    ]
    with temporary_tables():
        df = materialize(read_clean_files(spark, clean_dir).select(chart_cols))
        charts = build_chart_tables(df)
        tables = {**charts, "map": build_map_layer(df)}
        written = run_concurrently(
            spark, lambda name: write_table(tables[name], f"{chart_dir}/{name}"), tables
        )
    return union_with_source(dict(zip(charts, written)), "chart")


def chart_data_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the chart job: clean the downloads, then export all chart data from the clean files."""
    target = target or new_output_folder(spark, "charts")
    return run_chart_export(
        spark,
        prepare_clean_downloads(spark, data_dir, target, compressed=True),
        f"{target}/charts",
    )


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per dataset in each of the three periods."""
    counts = abundance(clean_rows(spark, data_dir), PERIOD_AXES, "occurrences")
    return counts.select(*PERIOD_AXES, period_no(), "occurrences")


def genus_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct known genera per dataset in each of the three periods."""
    genera = richness(
        clean_rows(spark, data_dir), nullify_unknown("genus"), PERIOD_AXES, "genera"
    )
    return genera.select(*PERIOD_AXES, period_no(), "genera")


def occurrence_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per dataset and five-million-year bin, omitting empty bins."""
    return _build_timeline(clean_rows(spark, data_dir))


def plant_phylum_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per period for the five most frequent plant phyla overall."""
    plants = clean_rows(spark, data_dir, only="plants")
    composition = compute_composition(
        plants.filter(is_known("phylum")),
        "phylum",
        CHARTED_PHYLA,
        "period_group",
        PERIODS,
    )
    return composition.selectExpr(
        "period_group", "phylum", "rank_no AS phylum_rank", "n AS occurrences"
    )
