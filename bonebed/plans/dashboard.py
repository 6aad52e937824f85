"""Dashboard metrics, leaderboards and drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    rank,
    when,
)

from bonebed.fossils.columns import CLEAN_COLUMNS, DATASET_TYPES, PERIODS, RANKS
from bonebed.fossils.inputs import clean_rows, read_table, read_star_tables
from bonebed.fossils.rules import DATASET_GROUPS
from bonebed.fossils.star import STAR
from bonebed.functions.aggregates import top_label_by_weight, sum_or_zero
from bonebed.functions.geo import is_valid_coordinate
from bonebed.functions.labels import UNKNOWN, nullify_unknown
from bonebed.functions.numbers import percent
from bonebed.operators.cleaning import union_with_source
from bonebed.operators.comparison import count_by_side
from bonebed.operators.dimensions import Tables, count_facts, flatten
from bonebed.operators.frequencies import melt
from bonebed.operators.ordering import top_k_per_group
from bonebed.operators.rollups import (
    expand_grouping_sets,
    rollup_hierarchy,
    match_selections,
    filter_by_selection,
)
from bonebed.schema import Table
from bonebed.session import run_concurrently
from bonebed.sources.catalog import create_tables, refresh_table
from bonebed.sources.outputs import write_table
from bonebed.sources.scratch import materialize, new_output_folder

# Maps each slicer column to the column that lists its selected values in a saved selection.
SLICERS = {"period_group": "periods", "dataset_type": "datasets", "cc": "countries"}

LEADERBOARD_COLUMNS = ("cc", "genus", "family")
LEADERBOARD_SIZE = 10

_COUNT_COLUMNS = ["occurrences", *DATASET_GROUPS.names()]


def _count_facts(star: Tables, detail_column: str) -> DataFrame:
    """Pre-aggregate fact counts by the slicer columns and ``detail_column``. Later steps use only these counts."""
    counts = count_facts(star, STAR, [*SLICERS, detail_column, "has_valid_coords"])
    located_count = sum_or_zero("facts", col("has_valid_coords")).alias("located")
    return counts.groupBy(*SLICERS, detail_column).agg(
        sum_or_zero("facts").alias("occurrences"),
        *DATASET_GROUPS.totals("facts"),
        located_count,
    )


def headline_figures(star: Tables) -> DataFrame:
    """Compute totals, country count, coordinate coverage and the top stage and country per slicer combination."""
    counts = _count_facts(star, "early_interval")
    facets = melt(
        counts,
        ["early_interval", "cc"],
        keep=[*SLICERS, *_COUNT_COLUMNS, "located"],
        name="facet",
    )
    per_label = expand_grouping_sets(facets, list(SLICERS)).groupBy(
        *SLICERS, "facet", "label"
    )
    per_label = per_label.agg(
        *[F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "located")]
    )
    # Each facet covers every fact in a slice once, so sum only one facet to avoid double counting.
    is_country_facet = col("facet") == "cc"
    country = when(is_country_facet, col("label"))
    interval = when(~is_country_facet, col("label"))
    return per_label.groupBy(*SLICERS).agg(
        *[sum_or_zero(name, is_country_facet).alias(name) for name in _COUNT_COLUMNS],
        count(country).alias("countries"),
        percent(
            sum_or_zero("located", is_country_facet),
            sum_or_zero("occurrences", is_country_facet),
        ).alias("coord_pct"),
        top_label_by_weight(interval, "occurrences").alias("top_interval"),
        top_label_by_weight(country, "occurrences").alias("top_country"),
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored star schema into the wide view that the dashboard queries."""
    return flatten(read_star_tables(spark, data_dir), STAR, CLEAN_COLUMNS)


def publish_star_to_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str = "bonebed",
) -> DataFrame:
    """Create or refresh the star schema's catalog tables for SQL and BI tools, and return their row counts.

    ``target`` sets the database's storage location if the database does not exist yet.
    """
    create_tables(
        spark,
        database,
        STAR.tables,
        f"{target or new_output_folder(spark, 'catalog')}/{database}",
    )

    def publish_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, refresh_table(star[table.name], database, table).agg(
            count("*").alias("n_rows")
        )

    star = read_star_tables(spark, data_dir)
    counts = [
        *run_concurrently(spark, publish_table, STAR.dimensions),
        publish_table(STAR.fact),
    ]
    return materialize(
        union_with_source(dict(counts), "table_name").withColumn(
            "database_name", lit(database)
        )
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the dashboard job: compute headline metrics from the star schema and overwrite the previous output."""
    metrics = headline_figures(read_star_tables(spark, data_dir))
    return write_table(
        metrics, f"{target or new_output_folder(spark, 'dashboard')}/headline_figures"
    )


def sliced_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved selection of periods, datasets and countries against the stored star schema."""
    selections = read_table(spark, data_dir, "slicers")
    counts = _count_facts(read_star_tables(spark, data_dir), "collection_no")
    selected = match_selections(counts, selections, "slicer_no", SLICERS)
    with_empty_selections = selected.unionByName(
        selections.select("slicer_no"), allowMissingColumns=True
    )
    return with_empty_selections.groupBy("slicer_no").agg(
        *[sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS],
        count_distinct("cc").alias("n_countries"),
        count_distinct("collection_no").alias("collections"),
        percent(sum_or_zero("located"), sum_or_zero("occurrences")).alias("coord_pct"),
    )


def dashboard_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten countries, genera and families per dataset in the stored star schema."""
    counts = _count_facts_by_dataset(
        read_star_tables(spark, data_dir), *LEADERBOARD_COLUMNS
    )
    return _rank_leaderboard_entries(
        _aggregate_by_leaderboard(counts, ["dataset_type"]), "dataset_type"
    ).drop(*DATASET_GROUPS.names())


def sliced_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten countries, genera and families across both datasets for each saved selection."""
    counts = _aggregate_by_leaderboard(
        _count_facts_by_dataset(
            read_star_tables(spark, data_dir), *SLICERS, *LEADERBOARD_COLUMNS
        ),
        list(SLICERS),
    )
    return _rank_leaderboard_entries(
        match_selections(
            counts, read_table(spark, data_dir, "slicers"), "slicer_no", SLICERS
        ),
        "slicer_no",
    )


def sliced_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the map points for each saved selection, with occurrence and collection counts per dataset."""
    counts = _count_facts_by_dataset(
        read_star_tables(spark, data_dir), *SLICERS, "lat", "lng", "collection_no"
    )
    selected = match_selections(
        counts.filter(is_valid_coordinate()),
        read_table(spark, data_dir, "slicers"),
        "slicer_no",
        SLICERS,
    )
    return selected.groupBy("slicer_no", "dataset_type", "lat", "lng").agg(
        sum_or_zero("facts").alias("occurrences"),
        count_distinct("collection_no").alias("collections"),
    )


def sliced_biodiversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three periods by genus count across both datasets for each saved selection. Ties share a rank."""
    selections = read_table(spark, data_dir, "slicers")
    counts = filter_by_selection(
        _count_facts_by_dataset(read_star_tables(spark, data_dir), *SLICERS, "genus"),
        period_group=PERIODS,
    )
    selection_periods = selections.select(
        "slicer_no", explode(lit(list(PERIODS))).alias("period_group")
    )
    selected = match_selections(counts, selections, "slicer_no", SLICERS).unionByName(
        selection_periods, allowMissingColumns=True
    )
    per_dataset = selected.groupBy("slicer_no", "period_group", "dataset_type").agg(
        sum_or_zero("facts").alias("facts"),
        count_distinct(nullify_unknown("genus")).alias("genera"),
    )
    per_period = per_dataset.groupBy("slicer_no", "period_group").agg(
        *DATASET_GROUPS.totals("facts"),
        *DATASET_GROUPS.totals("genera", "genera"),
        sum_or_zero("genera").alias("combined_genera"),
    )
    rank_window = Window.partitionBy("slicer_no").orderBy(desc("combined_genera"))
    return per_period.withColumn("rank_no", rank().over(rank_window))


def _count_facts_by_dataset(star: Tables, *columns: str) -> DataFrame:
    """Count dinosaur and plant facts, grouped by dataset_type and ``columns``."""
    return filter_by_selection(
        count_facts(star, STAR, sorted({"dataset_type", *columns})),
        dataset_type=DATASET_TYPES,
    )


def _aggregate_by_leaderboard(counts: DataFrame, group_columns: list[str]) -> DataFrame:
    unpivoted = melt(
        counts,
        {name: nullify_unknown(name) for name in LEADERBOARD_COLUMNS},
        [*group_columns, "facts"],
        "board",
    ).dropna(subset="label")
    return unpivoted.groupBy(*group_columns, "board", "label").agg(
        F.sum("facts").alias("facts")
    )


def _rank_leaderboard_entries(label_counts: DataFrame, group_column: str) -> DataFrame:
    totals = label_counts.groupBy(group_column, "board", "label").agg(
        sum_or_zero("facts").alias("occurrences"), *DATASET_GROUPS.totals("facts")
    )
    top_entries = top_k_per_group(
        totals,
        [desc("occurrences"), "label"],
        LEADERBOARD_SIZE,
        [group_column, "board"],
    )
    return top_entries.select(
        group_column, "board", "rank_no", "label", *_COUNT_COLUMNS
    )


def compare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dinosaur and plant counts by country, region, stage, formation and class.

    Region names are not unique across countries, so each is prefixed with its country code.
    """
    comparison_columns = ["cc", "state", "early_interval", "formation", "class"]
    labels = {name: coalesce(name, lit(UNKNOWN)) for name in comparison_columns}
    labels["state"] = concat_ws("/", "cc", labels["state"])
    unpivoted = melt(
        clean_rows(spark, data_dir), labels, ["dataset_type"], "compared_by"
    )
    dino_count, plant_count = map(col, DATASET_GROUPS.names())
    counts = count_by_side(unpivoted, DATASET_GROUPS, ["compared_by", "label"])
    return counts.withColumn("dino_pct", percent(dino_count, dino_count + plant_count))


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occurrences, collections and share of the parent taxon at each rank from phylum to genus."""
    hierarchy = rollup_hierarchy(
        clean_rows(spark, data_dir), ["dataset_type"], RANKS, distinct="collection_no"
    )
    return hierarchy.withColumnsRenamed(
        {"rows": "occurrences", "distinct_values": "collections"}
    )
