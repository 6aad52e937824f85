"""Exploratory profiling of the raw downloads: row counts, missing values, duplicates and distributions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when

from bonebed.fossils.columns import (
    DATASET_TYPES,
    DINOSAURS,
    MEASUREMENTS,
    PLANTS,
    RANKS,
    ROCK_UNITS,
)
from bonebed.fossils.inputs import read_downloads, raw_rows, read_download
from bonebed.fossils.rules import BIRDS, PLACEHOLDER_RANKS
from bonebed.functions.predicates import all_not_null
from bonebed.operators import profiling
from bonebed.operators.cleaning import union_with_source
from bonebed.operators.distributions import describe, histogram
from bonebed.operators.domains import align_to_domain
from bonebed.operators.frequencies import rank_values, top_values
from bonebed.operators.ordering import ascending, top_k_per_group
from bonebed.session import run_concurrently
from bonebed.sources.outputs import write_report
from bonebed.sources.scratch import new_output_folder

# How many of the most frequent values the exploration job reports for each column.
TOP_K_BY_COLUMN = {"early_interval": 20, "cc": 15, "class": 10, "phylum": 10}

# No Mesozoic plant can be younger than this many million years.
IMPLAUSIBLY_YOUNG_MA = 10


def _profile_each_download(
    downloads: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile each download separately, so that empty downloads are still reported."""
    profiles = run_concurrently(
        downloads[DINOSAURS].sparkSession, profile_fn, downloads.values()
    )
    return union_with_source(dict(zip(downloads, profiles)), "dataset_type")


def _most_frequent_values(df: DataFrame) -> DataFrame:
    labels = {
        "early_interval": col("early_interval"),
        "cc": col("cc"),
        "class": when(col("dataset_type") == DINOSAURS, col("class")),
        "phylum": when(col("dataset_type") == PLANTS, col("phylum")),
    }
    limit = coalesce(
        *[when(col("column_name") == name, k) for name, k in TOP_K_BY_COLUMN.items()]
    )
    return top_values(
        df, labels, max(TOP_K_BY_COLUMN.values()), ["dataset_type"]
    ).filter(col("rank_no") <= limit)


def exploration_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Summarize each download's size, duplicates, ID uniqueness, coordinate coverage and share of bird records.

    Writes this summary along with reports on the downloads' shared columns and most frequent values.
    """
    downloads = read_downloads(spark, data_dir, own_columns=True)
    share_conditions = {
        "coord": all_not_null("lat", "lng"),
        "aves": col("class") == BIRDS,
    }
    distinct_columns = {"countries": "cc", "intervals": "early_interval"}
    reports = {
        "summary": _profile_each_download(
            downloads,
            lambda df: profiling.overview(
                df, "occurrence_no", share_conditions, distinct_columns
            ),
        ),
        "columns": profiling.compare_columns(downloads),
        "most_frequent": _most_frequent_values(
            union_with_source(downloads, "dataset_type")
        ),
    }
    target = target or new_output_folder(spark, "exploration")
    return run_concurrently(
        spark, lambda name: write_report(reports[name], f"{target}/{name}"), reports
    )[0]


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw column with its data type and null count, ranked by missing values."""
    return _profile_each_download(
        read_downloads(spark, data_dir, own_columns=True), profiling.null_profile
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five records with the lowest IDs in each download."""
    output_columns = [
        "occurrence_no",
        "collection_no",
        "accepted_name",
        "early_interval",
        "max_ma",
        "min_ma",
        "cc",
    ]
    preview = top_k_per_group(
        raw_rows(spark, data_dir),
        ascending(*output_columns),
        5,
        ["dataset_type"],
        rank="row_no",
    )
    return preview.select("dataset_type", "row_no", *output_columns)


def rows_without_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that cleaning drops for a missing country, with coordinates that could help impute it."""
    missing_country = raw_rows(spark, data_dir).filter("cc IS NULL")
    return missing_country.select(
        "dataset_type", "occurrence_no", "accepted_name", "lng", "lat"
    )


def young_age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten plant records with an implausibly low minimum age, with the total outlier count."""
    output_columns = [
        "occurrence_no",
        "identified_name",
        "early_interval",
        "late_interval",
        "max_ma",
        "min_ma",
    ]
    outliers = (
        read_download(spark, data_dir, "plants")
        .filter(col("min_ma") < IMPLAUSIBLY_YOUNG_MA)
        .select(output_columns)
    )
    preview = top_k_per_group(outliers, ascending(*output_columns), 10, rank="row_no")
    return preview.select(
        "row_no",
        *output_columns,
        lit(outliers.count()).cast("bigint").alias("total_outliers"),
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all classes, phyla, stages, countries and formations in each download by row count."""
    columns = ["class", "phylum", "early_interval", "cc", "formation"]
    return rank_values(raw_rows(spark, data_dir), columns, ["dataset_type"])


def taxonomy_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values per taxonomic rank, including null, to help identify placeholders."""
    most_frequent = top_values(
        raw_rows(spark, data_dir), RANKS, 10, ["dataset_type"], keep_null=True
    )
    return most_frequent.select("dataset_type", "column_name", "rank_no", "label", "n")


def missing_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten countries with the most nulls per region or rock unit column, compared with their row counts."""
    null_counts = profiling.missing_by_group(
        raw_rows(spark, data_dir), ["state", *ROCK_UNITS], "cc", ["dataset_type"]
    )
    sort_order = [desc("missing_rows"), "cc"]
    top_countries = top_k_per_group(
        null_counts.filter("missing_rows > 0"),
        sort_order,
        10,
        ["dataset_type", "column_name"],
    )
    count_columns = ["rank_no", "missing_rows", col("group_rows").alias("country_rows")]
    pct_columns = ["missing_share_pct", "overall_share_pct", "missing_rate_pct"]
    return top_countries.select(
        "dataset_type", "column_name", "cc", *count_columns, *pct_columns
    )


def co_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null co-occurrence among the rock unit columns and among the ranks below phylum."""
    return _profile_each_download(
        read_downloads(spark, data_dir),
        lambda df: profiling.co_missing(df, [ROCK_UNITS, RANKS[1:]]),
    )


def placeholder_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many missing taxonomy values are encoded as placeholders."""
    downloads = read_downloads(spark, data_dir)
    profiles = {
        dataset_type: profiling.hidden_nulls(downloads[dataset_type], ranks)
        for dataset_type, ranks in PLACEHOLDER_RANKS.items()
    }
    return union_with_source(profiles, "dataset_type")


def describe_ages_and_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for each download's ages and coordinates."""
    stats = describe(raw_rows(spark, data_dir), MEASUREMENTS, ["dataset_type"])
    domain = {"dataset_type": DATASET_TYPES, "column_name": MEASUREMENTS}
    return align_to_domain(stats, domain, fill=None).fillna(0, ["n"])


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count maximum ages in 50 equal-width bins over each download's own range."""
    counts = histogram(raw_rows(spark, data_dir), "max_ma", 50, ["dataset_type"])
    return counts.withColumnsRenamed({"lower": "lower_ma", "upper": "upper_ma"})
