"""Data quality reports on inconsistent and missing values that a curator can fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    stack,
    when,
)

from bonebed.fossils.columns import DATASETS, RANKS
from bonebed.fossils.inputs import clean_rows, raw_rows, read_download, read_table
from bonebed.fossils.rules import MESOZOIC, PERIOD_ENDS, has_valid_age_range
from bonebed.functions.aggregates import top_label_by_weight
from bonebed.functions.geo import is_valid_coordinate, unit_vector
from bonebed.functions.labels import nullify_unknown, nullify_placeholder
from bonebed.functions.predicates import in_range
from bonebed.operators.cleaning import union_with_source
from bonebed.operators.frequencies import find_conflicting_values, melt
from bonebed.operators.graphs import resolve_chains
from bonebed.operators.joins import lookup_join
from bonebed.operators.ordering import first_per_key
from bonebed.operators.spatial import find_nearest
from bonebed.session import run_concurrently
from bonebed.sources.scratch import materialize

COUNTRY_IMPUTATION_METRES = 100_000

# Duration of the Cretaceous, the longest of the three periods. A wider age range cannot fit within any one period.
LONGEST_PERIOD_MA = PERIOD_ENDS["Jurassic"] - MESOZOIC[0]


def implausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List implausible ages and coordinates that pass cleaning, with one row per record and failed check."""
    checks = {
        "swapped_ages": ~has_valid_age_range(),
        "vague_age": F.abs(col("max_ma") - col("min_ma")) > LONGEST_PERIOD_MA,
        "outside_mesozoic": ~in_range("mid_ma", *MESOZOIC),
        "half_a_position": isnull("lat") != isnull("lng"),
        "off_the_map": ~is_valid_coordinate(),
    }
    problem = explode(
        array(*[when(condition, name) for name, condition in checks.items()])
    ).alias("problem")
    output_columns = [
        "dataset_type",
        "occurrence_no",
        problem,
        "max_ma",
        "min_ma",
        "lat",
        "lng",
    ]
    return clean_rows(spark, data_dir).select(output_columns).dropna(subset="problem")


def stage_age_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List downloaded and revised records with an age outside the expected range of their geological stages.

    A stage's expected range is the most frequent one among downloaded records dated to that stage alone; ties go to
    the wider range. excess_ma is the largest amount by which either of the record's ages falls outside the range.
    """
    dating_columns = ["early_interval", "late_interval", "max_ma", "min_ma"]
    age_columns = ["max_ma", "min_ma"]
    raw = {
        name: read_download(spark, data_dir, name).select(
            "occurrence_no", *dating_columns
        )
        for name in DATASETS
    }
    downloaded = union_with_source(raw, "dataset")
    output_columns = ["dataset", "occurrence_no", "revision_no", *dating_columns]
    upserts = (
        read_table(spark, data_dir, "revisions")
        .filter("change_type = 'upsert'")
        .select(output_columns)
    )
    last_stage = coalesce(
        nullify_unknown("late_interval"), nullify_unknown("early_interval")
    )

    single_stage_rows = downloaded.filter(
        (col("early_interval") == last_stage) & has_valid_age_range()
    )
    range_counts = single_stage_rows.groupBy("early_interval", *age_columns).count()
    stage_ranges = materialize(
        first_per_key(
            range_counts, ["early_interval"], [-col("count"), -col("max_ma"), "min_ma"]
        )
    )
    with_bounds = records = upserts.unionByName(
        downloaded, allowMissingColumns=True
    ).withColumn("last_stage", last_stage)
    for stage, age in (("early_interval", "max_ma"), ("last_stage", "min_ma")):
        bounds = stage_ranges.select(
            col("early_interval").alias(stage), col(age).alias(f"stage_{age}")
        )
        with_bounds = lookup_join(
            with_bounds, bounds, [stage], keys_like=records, row_id=["occurrence_no"]
        )
    excess = greatest(
        greatest(*age_columns) - col("stage_max_ma"),
        col("stage_min_ma") - least(*age_columns),
    )
    return with_bounds.select(
        *output_columns, "stage_max_ma", "stage_min_ma", excess.alias("excess_ma")
    ).filter("excess_ma > 0")


def collection_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collections with conflicting rock units or countries, which deduplicating by collection would hide."""
    labels = {
        name: nullify_unknown(name) for name in ("formation", "geological_group", "cc")
    }
    unpivoted = melt(
        clean_rows(spark, data_dir).dropna(subset="collection_no"),
        labels,
        ["collection_no"],
    )
    return find_conflicting_values(unpivoted, ["collection_no", "column_name"], "label")


def taxonomy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxa with more than one parent, which appear as duplicates in a drill-down."""
    lineages = raw_rows(spark, data_dir).withColumns(
        {rank: nullify_placeholder(nullify_unknown(rank)) for rank in RANKS}
    )
    stack_args = [
        arg
        for parent, rank in zip(RANKS, RANKS[1:])
        for arg in (lit(rank), rank, parent)
    ]
    stack_expr = stack(lit(len(RANKS) - 1), *stack_args).alias(
        "column_name", "label", "parent"
    )
    edges = lineages.select("dataset_type", stack_expr)
    conflicts = find_conflicting_values(
        edges.dropna(subset="label"), ["dataset_type", "column_name", "label"], "parent"
    )
    renames = {"distinct_values": "parents", "majority_value": "usual_parent"}
    return conflicts.withColumnsRenamed(renames).drop("majority_rows")


def resolve_final_names(raw: DataFrame) -> DataFrame:
    """Resolve each replaced identified_name to its final name, following the most frequent replacement at each step."""
    key_columns = ["dataset_type", "identified_name"]
    replaced = raw.filter("difference IS NOT NULL AND identified_name <> accepted_name")
    replacement_counts = replaced.groupBy(*key_columns, "accepted_name").count()
    edges = replacement_counts.groupBy(*key_columns).agg(
        top_label_by_weight("accepted_name", "count").alias("successor")
    )
    chains = resolve_chains(edges, "identified_name", "successor", ["dataset_type"])
    return chains.withColumnRenamed("final", "final_name")


def resolve_name_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve replaced names to their current name, and flag replacement chains that contain a cycle."""
    return resolve_final_names(raw_rows(spark, data_dir))


def country_from_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a value for each missing country from the nearest record with a known country within 100 km."""
    raw = raw_rows(spark, data_dir)
    missing_country = raw.filter("cc IS NULL").select(
        "dataset_type", "occurrence_no", "lat", "lng"
    )
    query_points = (
        missing_country.filter(is_valid_coordinate())
        .select("lat", "lng")
        .distinct()
        .withColumn("at", unit_vector())
    )
    candidates = (
        raw.dropna(subset="cc")
        .filter(is_valid_coordinate())
        .select("lat", "lng", "cc")
        .distinct()
    )
    query_points, candidates = run_concurrently(
        spark,
        materialize,
        [query_points, candidates.select(unit_vector().alias("at"), "cc")],
    )
    matches = find_nearest(query_points, candidates, "cc", COUNTRY_IMPUTATION_METRES)
    matches = matches.selectExpr("lat", "lng", "cc AS proposed_cc", "distance_m")
    return lookup_join(missing_country, materialize(matches), ["lat", "lng"])
