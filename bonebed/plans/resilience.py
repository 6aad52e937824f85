"""Geographic range of taxa and their resilience to local extinction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    log,
    struct,
    when,
)

from bonebed.fossils.inputs import clean_rows, assign_time_bins
from bonebed.fossils.rules import DATASET_GROUPS, TIME_BINS, grid_cell_columns
from bonebed.functions.geo import is_valid_coordinate
from bonebed.functions.labels import is_known
from bonebed.functions.numbers import classify, percent
from bonebed.learning.regression import fit_logistic
from bonebed.sources.scratch import materialize


def _read_species_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(spark, data_dir).filter(
        "accepted_rank = 'species' AND accepted_name IS NOT NULL"
    )


def _label_genus_extinctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per genus and time bin, flagging its last appearance; the flag is null in the most recent bin."""
    occurrences = assign_time_bins(clean_rows(spark, data_dir)).filter(
        is_known("genus")
    )
    genus_bins = occurrences.groupBy("dataset_type", "genus", "bin_ma").agg(
        count_distinct("cc").alias("countries"), count("*").alias("occurrences")
    )
    last_seen = F.min("bin_ma").over(Window.partitionBy("dataset_type", "genus"))
    return genus_bins.withColumn(
        "vanished", when(col("bin_ma") > TIME_BINS.start, col("bin_ma") == last_seen)
    )


def species_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each species' range in countries, collections, five-degree cells and degrees of latitude."""
    cell = when(is_valid_coordinate(), struct(*grid_cell_columns().values()))
    lat = when(is_valid_coordinate(), col("lat"))
    return (
        _read_species_rows(spark, data_dir)
        .groupBy("dataset_type", "accepted_name")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("cc").alias("countries"),
            count_distinct("collection_no").alias("collections"),
            count_distinct(cell).alias("cells"),
            (F.max(lat) - F.min(lat)).alias("lat_span"),
        )
    )


def local_extinction_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the endemic species per period and country, which a local extinction would eliminate globally."""
    group_keys = ["dataset_type", "period_group"]
    # Window partitions hold one row per country, both after the distinct and after the aggregation.
    species_window = Window.partitionBy(*group_keys, "accepted_name")
    ranges = (
        _read_species_rows(spark, data_dir)
        .select(*group_keys, "accepted_name", "cc")
        .distinct()
    )
    ranges = ranges.withColumns(
        {
            "homes": count("*").over(species_window),
            "first_home": F.min("cc").over(species_window),
        }
    )
    country_counts = ranges.groupBy(*group_keys, "cc").agg(
        count("*").alias("species"),
        count_if(col("homes") == 1).alias("endemic_species"),
        count_if(col("cc") == col("first_home")).alias("counted_here"),
    )
    total_species = F.sum("counted_here").over(Window.partitionBy(*group_keys))
    percentages = {
        "endemic_pct": percent("endemic_species", "species"),
        "world_loss_pct": percent("endemic_species", total_species),
    }
    return country_counts.withColumns(percentages).drop("counted_here")


def survival_by_range_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of genera that survive into a later time bin, by range size (1, 2-3 or 4+ countries)."""
    range_class = classify("countries", {"2-3": 2, "4+": 4}, default="1").alias(
        "range_class"
    )
    grouped = (
        _label_genus_extinctions(spark, data_dir)
        .dropna(subset="vanished")
        .groupBy("dataset_type", "bin_ma", range_class)
    )
    counts = grouped.agg(
        count("*").alias("cases"), count_if(~col("vanished")).alias("survivors")
    )
    return counts.withColumn("survival_pct", percent("survivors", "cases"))


def extinction_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a time bin is a genus's last appearance, from its range, abundance and group."""
    genus_bins = materialize(_label_genus_extinctions(spark, data_dir))
    features = [
        log("countries"),
        log("occurrences"),
        DATASET_GROUPS.holds("plant").cast("double"),
    ]
    return genus_bins.withColumn(
        "risk", fit_logistic(genus_bins, features, col("vanished"))(features)
    )
