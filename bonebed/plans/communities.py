"""Genus co-occurrence, dig site similarity and formation clustering."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
)

from bonebed.fossils.inputs import clean_rows
from bonebed.fossils.rules import DATASET_GROUPS, genus_label
from bonebed.functions.aggregates import top_label_by_weight
from bonebed.functions.labels import is_known
from bonebed.functions.numbers import percent
from bonebed.learning.set_clusters import cluster_sets
from bonebed.operators.itemsets import (
    frequent_pairs_and_trios,
    frequent_bipartite_pairs,
)
from bonebed.operators.joins import lookup_join, reusable_lookup_join
from bonebed.operators.ordering import with_preceding_aggregates
from bonebed.operators.similarity import find_similar_groups
from bonebed.sources.scratch import materialize

# A genus itemset is frequent if it occurs at MIN_SUPPORT_SITES or more sites and at least 1 / MIN_SUPPORT_DIVISOR of all sites.
MIN_SUPPORT_SITES = 5
MIN_SUPPORT_DIVISOR = 1000

_PROVINCE_KEY = ["period_group", "cluster"]


def _genera_by_site(
    spark: SparkSession, data_dir: str, *member_cols: Column
) -> DataFrame:
    """Return a materialized, deduplicated table with one row per dig site and known genus."""
    df = clean_rows(spark, data_dir).filter(
        isnotnull("collection_no") & is_known("genus")
    )
    return materialize(
        df.select(col("collection_no").alias("group"), *member_cols).distinct()
    )


def genus_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dinosaur-plant genus pairs that share at least two dig sites, with their Jaccard similarity."""
    genera = _genera_by_site(
        spark,
        data_dir,
        col("genus").alias("member"),
        DATASET_GROUPS.holds("dino").alias("side"),
    )
    return frequent_bipartite_pairs(genera, min_support=2).selectExpr(
        "a_member AS dino_genus",
        "b_member AS plant_genus",
        "support AS shared_collections",
        "a_support AS dino_collections",
        "b_support AS plant_collections",
        "support / (a_support + b_support - support) AS jaccard",
    )


def frequent_assemblages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two or three genera that co-occur at dig sites.

    lift is the ratio of observed support to that expected under independence. genus_c is empty for a pair.
    """
    genera = _genera_by_site(spark, data_dir, genus_label().alias("member"))
    site_count = genera.select("group").distinct().count()
    itemsets = frequent_pairs_and_trios(
        genera, max(MIN_SUPPORT_SITES, math.ceil(site_count / MIN_SUPPORT_DIVISOR))
    )
    labels = array_sort(array("a_member", "b_member", "c_member"))
    expected_support = math.prod(
        coalesce(col(f"{slot}_support") / max(site_count, 1), lit(1.0))
        for slot in "abc"
    )
    return itemsets.select(
        *[
            coalesce(labels[index], lit("")).alias(f"genus_{slot}")
            for index, slot in enumerate("abc")
        ],
        col("support").alias("collections"),
        (col("support") / max(site_count, 1) / expected_support).alias("lift"),
    )


def similar_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of dig sites with five or more genera each and a Jaccard similarity of at least 0.5.

    A match indicates either similar ecosystems or a duplicate entry of the same genus list.
    """
    genera = _genera_by_site(spark, data_dir, genus_label().alias("member"))
    pairs = find_similar_groups(genera, threshold=Fraction(1, 2), min_size=5)
    return pairs.toDF("collection_a", "collection_b", "shared_genera", "jaccard")


def biotic_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each period's formations into provinces by shared genera, regardless of country borders.

    Returns one row per period and formation with known genera. Provinces are numbered by descending size.
    signature_genus is the province's best indicator: frequent inside it and rare outside (Dufrêne and Legendre 1997).

    Three metrics measure how well a formation fits its province. shared_pct is the percentage of its genera found in
    any other formation of the province. affinity_pct is the mean percentage found in each other formation, and drops
    if unrelated floras are merged. endemic_pct is the percentage of its genera's formations that lie in the province,
    and drops if a flora is split.
    """
    formation_keys = ["period_group", "formation"]
    genus_keys = ["period_group", "genus"]
    df = clean_rows(spark, data_dir).filter(is_known("formation") & is_known("genus"))
    genera = materialize(
        df.select(*formation_keys, genus_label().alias("genus")).distinct()
    )
    assignments = materialize(
        cluster_sets(genera, "formation", "genus", ["period_group"])
    )
    clustered_genera = reusable_lookup_join(genera, assignments, formation_keys)
    genus_counts = clustered_genera.groupBy(*_PROVINCE_KEY, "genus").agg(
        count("*").alias("formations")
    )
    genus_counts = materialize(
        genus_counts.join(
            genera.groupBy(genus_keys).agg(count("*").alias("anywhere")), genus_keys
        )
    )

    overlap = lookup_join(
        clustered_genera, genus_counts, [*_PROVINCE_KEY, "genus"]
    ).groupBy(*formation_keys, "cluster")
    overlap = overlap.agg(
        count("*").alias("genera"),
        percent(count_if(col("formations") > 1), count("*")).alias("shared_pct"),
        avg(col("formations") - 1).alias("sharers"),
        percent(F.sum("formations"), F.sum("anywhere")).alias("endemic_pct"),
    )
    enriched = lookup_join(
        overlap,
        materialize(_summarize_provinces(assignments, genus_counts)),
        _PROVINCE_KEY,
        keys_like=assignments,
    )
    affinity = percent("sharers", col("province_formations") - 1).alias("affinity_pct")
    metrics = "genera", "shared_pct", affinity, "endemic_pct"
    return enriched.select(
        *formation_keys,
        "province_no",
        "province_formations",
        "signature_genus",
        *metrics,
    )


def _summarize_provinces(assignments: DataFrame, genus_counts: DataFrame) -> DataFrame:
    """Return each province's number, size and signature genus."""
    sizes = assignments.groupBy(_PROVINCE_KEY).agg(
        count("*").alias("province_formations"), F.min("formation").alias("first")
    )
    order_by = [desc("province_formations"), "first"]
    ranked = with_preceding_aggregates(
        sizes, ["period_group"], order_by, sums={"larger": lit(1)}
    )
    signatures = genus_counts.groupBy(_PROVINCE_KEY).agg(
        top_label_by_weight("genus", expr("formations * formations / anywhere")).alias(
            "signature_genus"
        )
    )
    return ranked.withColumn("province_no", (col("larger") + 1).cast("int")).join(
        signatures, _PROVINCE_KEY
    )
