"""Genus diversity trends and peaks, by time and latitude, leading up to the extinction 66 million years ago."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lag,
    least,
    lit,
    rank,
)

from bonebed.fossils.columns import PERIODS
from bonebed.fossils.inputs import clean_rows, assign_time_bins
from bonebed.fossils.rules import TIME_BIN_AXES, DATASET_GROUPS, has_valid_age_range
from bonebed.functions.geo import is_valid_coordinate
from bonebed.functions.labels import is_known, nullify_unknown
from bonebed.functions.numbers import floor_to, percent
from bonebed.operators.diversity import (
    compute_rarefied_diversity,
    richness,
    compute_turnover,
)
from bonebed.operators.domains import aggregate_over_domain
from bonebed.operators.intervals import summarize_coverage

RAREFACTION_SAMPLE_SIZE = 50
BAND_DEGREES = 10


def _read_known_genus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(spark, data_dir).filter(is_known("genus"))


def diversity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genera per dataset and time bin, with the change from the previous (older) bin."""
    genus_counts = richness(
        assign_time_bins(_read_known_genus_rows(spark, data_dir)),
        "genus",
        TIME_BIN_AXES,
        "genera",
    )
    previous_count = lag("genera").over(
        Window.partitionBy("dataset_type").orderBy(desc("bin_ma"))
    )
    change = col("genera") - previous_count
    return genus_counts.withColumns(
        {"genera_change": change, "change_pct": percent(change, previous_count)}
    )


def peak_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three periods by combined dinosaur and plant genus count. Ties share a rank."""
    genera = (
        _read_known_genus_rows(spark, data_dir)
        .select("period_group", "dataset_type", "genus")
        .distinct()
    )
    per_period = aggregate_over_domain(
        genera,
        {"period_group": PERIODS},
        *DATASET_GROUPS.counts("genera"),
        count("genus").alias("combined_genera"),
    )
    return per_period.withColumn(
        "rank_no", rank().over(Window.orderBy(desc("combined_genera")))
    )


def genus_age_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last appearance of each genus, and the gaps in its fossil record between them."""
    valid_ranges = _read_known_genus_rows(spark, data_dir).filter(has_valid_age_range())
    return summarize_coverage(
        valid_ranges, ["dataset_type", "genus"], "min_ma", "max_ma"
    ).selectExpr(
        "dataset_type",
        "genus",
        "rows AS occurrences",
        "highest AS oldest_ma",
        "lowest AS youngest_ma",
        "stretches",
        "covered AS covered_ma",
        "longest_gap AS longest_gap_ma",
    )


def genus_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the genera that appear, persist and disappear per time bin, treating them as present across gaps."""
    return compute_turnover(
        assign_time_bins(_read_known_genus_rows(spark, data_dir)),
        "genus",
        TIME_BIN_AXES,
        "bin_ma",
    ).selectExpr(
        *TIME_BIN_AXES,
        "sampled AS sampled_genera",
        "standing AS standing_genera",
        "first_appearances",
        "last_appearances",
        "single_bin AS single_bin_genera",
    )


def rarefied_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare time bins at a fixed sample size, since raw genus counts mostly reflect sampling effort."""
    rarefied = compute_rarefied_diversity(
        assign_time_bins(_read_known_genus_rows(spark, data_dir)),
        "genus",
        list(TIME_BIN_AXES),
        RAREFACTION_SAMPLE_SIZE,
    )
    return rarefied.toDF(
        *TIME_BIN_AXES, "occurrences", "genera", "expected_genera", "effective_genera"
    )


def latitude_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report genus counts and sampling effort per dataset, period and ten-degree band of present-day latitude."""
    lat_band = least(floor_to("lat", BAND_DEGREES), lit(90 - BAND_DEGREES)).alias(
        "lat_band"
    )
    grouped = (
        clean_rows(spark, data_dir)
        .filter(is_valid_coordinate())
        .groupBy("dataset_type", "period_group", lat_band)
    )
    return grouped.agg(
        count("*").alias("occurrences"),
        count_distinct("collection_no").alias("collections"),
        count_distinct(nullify_unknown("genus")).alias("genera"),
    )
