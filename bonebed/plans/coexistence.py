"""Spatial and temporal co-occurrence of dinosaurs and plants.

Results describe the fossil record, which is subject to sampling and preservation bias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, when

from bonebed.fossils.inputs import clean_rows, assign_time_bins
from bonebed.fossils.rules import (
    DATASET_GROUPS,
    EXCLUSIVE_GROUP_LABELS,
    has_valid_age_range,
    grid_cell_columns,
    place_columns,
)
from bonebed.functions.aggregates import top_label_by_weight
from bonebed.functions.geo import is_valid_coordinate, unit_vector
from bonebed.functions.labels import is_known, nullify_unknown
from bonebed.operators.comparison import count_co_occurrences, count_by_side
from bonebed.operators.frequencies import melt
from bonebed.operators.graphs import connected_components
from bonebed.operators.intervals import count_overlaps
from bonebed.operators.joins import lookup_join
from bonebed.operators.neighbourhoods import count_nearby
from bonebed.operators.ordering import top_k_per_group
from bonebed.operators.spatial import build_proximity_edges
from bonebed.sources.scratch import materialize

VEGETATION_METRES = 10_000
FOSSIL_FIELD_METRES = 2_000

_PLACE_KEY = ["place_kind", "place"]


def _explode_places(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot country, formation and dig site into one row per known place."""
    return melt(df, place_columns(), ["dataset_type", *id_cols], *_PLACE_KEY).dropna(
        subset="place"
    )


def shared_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify countries, formations and dig sites by whether they appear in both datasets or only one."""
    counts = count_by_side(
        _explode_places(clean_rows(spark, data_dir)), DATASET_GROUPS, _PLACE_KEY
    )
    return counts.select(
        *_PLACE_KEY, DATASET_GROUPS.presence(EXCLUSIVE_GROUP_LABELS).alias("presence")
    )


def co_presence_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries, formations and dig sites where both groups occur in the same period."""
    return count_co_occurrences(
        _explode_places(clean_rows(spark, data_dir), "period_group"),
        DATASET_GROUPS,
        [*_PLACE_KEY, "period_group"],
    )


def co_presence_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five-degree cells and five-million-year bins where both groups occur, with their genus counts."""
    df = (
        assign_time_bins(clean_rows(spark, data_dir))
        .filter(is_valid_coordinate())
        .withColumns(grid_cell_columns())
    )
    cell_keys = ["lat_cell", "lng_cell", "bin_ma"]
    genus_counts = df.groupBy(
        *cell_keys, "dataset_type", nullify_unknown("genus").alias("genus")
    ).count()
    genus_counts = genus_counts.withColumn("named", isnotnull("genus").cast("int"))
    cells = genus_counts.groupBy(*cell_keys).agg(
        *DATASET_GROUPS.totals("count"), *DATASET_GROUPS.totals("named", "genera")
    )
    return cells.filter(DATASET_GROUPS.both_present())


def age_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dinosaur-plant pairs with overlapping age ranges at each place, without enumerating the pairs."""
    age_ranges = _explode_places(
        clean_rows(spark, data_dir).filter(has_valid_age_range()), "min_ma", "max_ma"
    )
    return count_overlaps(age_ranges, DATASET_GROUPS, _PLACE_KEY, "min_ma", "max_ma")


def formation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each period's top ten formations containing both groups by genus count, with each group's top genus."""
    df = clean_rows(spark, data_dir).filter(is_known("formation") & is_known("genus"))
    genus_counts = df.groupBy(
        "period_group", "formation", "dataset_type", "genus"
    ).count()
    top_genus_aggs = [
        top_label_by_weight(
            when(DATASET_GROUPS.holds(group), col("genus")), "count"
        ).alias(f"top_{group}_genus")
        for group in DATASET_GROUPS.labels
    ]
    formations = genus_counts.groupBy("period_group", "formation").agg(
        *DATASET_GROUPS.counts("genera"),
        F.sum("count").alias("occurrences"),
        *top_genus_aggs,
    )
    order_by = [expr("dino_genera + plant_genera").desc(), "formation"]
    ranked = top_k_per_group(
        formations.filter(DATASET_GROUPS.both_present("genera")),
        order_by,
        10,
        ["period_group"],
    )
    return ranked.select("period_group", "rank_no", *formations.columns[1:])


def coeval_plants_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plant sites and genera of overlapping age within 10 km of each dinosaur site."""
    df = clean_rows(spark, data_dir).filter(
        isnotnull("collection_no") & has_valid_age_range() & is_valid_coordinate()
    )
    df = df.withColumnsRenamed({"min_ma": "low", "max_ma": "high"}).withColumn(
        "at", unit_vector()
    )
    cols_to_count = {
        "plant_collections": col("collection_no"),
        "plant_genera": nullify_unknown("genus"),
    }
    plants = df.filter(DATASET_GROUPS.holds("plant")).withColumns(cols_to_count)
    return count_nearby(
        df.filter(DATASET_GROUPS.holds("dino")),
        "collection_no",
        plants,
        list(cols_to_count),
        VEGETATION_METRES,
    )


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each period's dig sites into fossil fields, using single linkage with a 2 km threshold.

    A cluster is identified by its smallest collection_no, and has_both indicates whether it contains both groups.
    """
    site_keys = ["collection_no", "period_group"]
    cluster_keys = ["period_group", "component"]
    df = clean_rows(spark, data_dir).filter(
        isnotnull("collection_no") & is_valid_coordinate()
    )
    points = materialize(
        df.groupBy(*site_keys, "lat", "lng")
        .agg(*DATASET_GROUPS.counts())
        .withColumn("at", unit_vector())
    )
    edges = build_proximity_edges(
        points, "collection_no", FOSSIL_FIELD_METRES, ["period_group"]
    )
    components = connected_components(edges, ["period_group"]).withColumnRenamed(
        "node", "collection_no"
    )

    sums = [F.sum(name).alias(name) for name in DATASET_GROUPS.names()]
    sites = points.groupBy(*site_keys).agg(*sums).join(components, site_keys, "left")
    sites = materialize(
        sites.withColumn("component", coalesce("component", "collection_no"))
    )
    clusters = sites.groupBy(*cluster_keys).agg(
        F.min("collection_no").alias("cluster_no"),
        count("*").alias("cluster_sites"),
        *sums,
    )
    clusters = clusters.select(
        *cluster_keys,
        "cluster_no",
        "cluster_sites",
        DATASET_GROUPS.both_present().alias("has_both"),
    )
    return lookup_join(
        sites.select(*site_keys, "component"), clusters, cluster_keys
    ).drop("component")
