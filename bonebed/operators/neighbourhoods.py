"""Count the distinct items that are near a site and overlap it in time.

A spot is a position ``at`` with a closed time interval from ``low`` to ``high``. In sparse areas, each spot is
joined directly to its nearby items. In a dense grid cell, or patch, the spots match mostly the same items and
that join would be quadratic. Each patch therefore counts its core items, those within range of all its spots,
only once. Its sites then enumerate only their matches outside the core.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, struct

from bonebed.functions.aggregates import sum_or_zero
from bonebed.functions.geo import chord_distance, metres_to_chord
from bonebed.operators.cubes import (
    DISTANCE_TOLERANCE,
    cells,
    cube_index,
    max_distance_to_cell,
    min_distance_to_cell,
)
from bonebed.operators.frequencies import melt
from bonebed.operators.joins import join_in_blocks, lookup_join
from bonebed.operators.ordering import first_per_key, with_preceding_aggregates
from bonebed.operators.spatial import join_within_distance
from bonebed.session import run_concurrently
from bonebed.sources.scratch import materialize

# Grid cell size as a fraction of the search radius, and the spot count above which a cell is treated as a patch.
_PATCH_SHARE = 0.25
PATCH_SPOTS = 200

_OVERLAP = "low <= other_high AND other_low <= high"


def count_nearby(
    sites: DataFrame,
    key: str,
    targets: DataFrame,
    item_cols: Sequence[str],
    radius_m: float,
    patch_threshold: int = PATCH_SPOTS,
) -> DataFrame:
    """For each site, count the distinct non-null values in each of the matching targets' ``item_cols``.

    A site consists of the spots of all rows that share a ``key``. A target matches if it is within ``radius_m``
    metres of one of those spots and overlaps that spot's time interval.
    """
    cell_size = metres_to_chord(radius_m) * _PATCH_SHARE
    targets = targets.withColumnsRenamed(
        {name: f"other_{name}" for name in ("at", "low", "high")}
    )
    items = melt(
        targets, item_cols, ["other_at", "other_low", "other_high"], "kind", "item"
    ).dropna(subset="item")
    spots = (
        sites.select(key, "at", "low", "high")
        .distinct()
        .withColumn("patch", cube_index("at", cell_size))
    )
    spots, items = run_concurrently(
        sites.sparkSession, materialize, [spots, items.distinct()]
    )

    patches = (
        cells(spots, [], cell_size)
        .filter(col("cell.points") > patch_threshold)
        .withColumnRenamed("cube", "patch")
    )
    if patches.isEmpty():
        partial_counts = (
            _find_nearby_items(spots, key, items, radius_m)
            .distinct()
            .withColumn("n", lit(1))
        )
    else:
        partial_counts = _count_with_patches(
            spots, key, items, materialize(patches), radius_m
        )
    padded = partial_counts.select(key, "kind", "n").unionByName(
        spots.select(key), allowMissingColumns=True
    )
    return padded.groupBy(key).agg(
        *[sum_or_zero("n", col("kind") == column).alias(column) for column in item_cols]
    )


def _find_nearby_items(
    spots: DataFrame, key: str, items: DataFrame, radius_m: float
) -> DataFrame:
    return join_within_distance(
        spots, items, radius_m, condition=expr(_OVERLAP)
    ).select(key, "kind", "item")


def _count_with_patches(
    spots: DataFrame, key: str, items: DataFrame, patches: DataFrame, radius_m: float
) -> DataFrame:
    """Return partial counts (key, kind, n) that sum to each site's totals."""
    chord_radius = metres_to_chord(radius_m)
    candidates = join_within_distance(
        patches.withColumn("at", col("cell.sample")),
        items,
        radius_m * (1 + 2 * _PATCH_SHARE),
        condition=min_distance_to_cell("other_at", "cell")
        <= chord_radius + DISTANCE_TOLERANCE,
    )
    in_core = (
        max_distance_to_cell("other_at", "cell") <= chord_radius - DISTANCE_TOLERANCE
    )
    candidates = materialize(
        candidates.select("patch", *items.columns, in_core.alias("in_core"))
    )
    core = materialize(
        candidates.filter("in_core")
        .select("patch", "kind", "item", "other_low", "other_high")
        .distinct()
    )

    # A site can reuse only one core count, that of its base: its longest interval in its densest patch.
    dense_spots = lookup_join(
        spots, patches.select("patch", "cell.points"), ["patch"], "inner"
    )
    bases = first_per_key(
        dense_spots, [key], [-col("points"), col("low") - col("high")]
    )
    bases = materialize(bases.select(key, struct("patch", "low", "high").alias("base")))
    within_base = expr(
        "coalesce(patch = base.patch AND base.low <= low AND high <= base.high, false)"
    )
    spots = materialize(lookup_join(spots, bases, [key]))

    is_match = expr(_OVERLAP) & (chord_distance("at", "other_at") <= chord_radius)
    boundary = join_in_blocks(
        spots.filter(within_base), candidates.filter("NOT in_core"), ["patch"], is_match
    )
    matches = (
        boundary.select(key, "kind", "item")
        .union(_find_nearby_items(spots.filter(~within_base), key, items, radius_m))
        .distinct()
    )
    matches = materialize(
        lookup_join(matches, bases, [key], keys_like=spots).withColumn(
            "patch", col("base.patch")
        )
    )
    item_key = ["patch", "kind", "item"]
    core_intervals = core.groupBy(item_key).agg(
        collect_list(struct("other_low", "other_high")).alias("spans")
    )
    overlaps_base = expr(
        "exists(spans, span -> base.low <= span.other_high AND span.other_low <= base.high)"
    )
    extra_matches = lookup_join(matches, core_intervals, item_key, row_id=[key]).filter(
        ~overlaps_base.eqNullSafe(True)
    )
    core_counts = lookup_join(
        bases, materialize(_count_core_items(bases, core)), ["base"], "inner"
    )
    return extra_matches.select(key, "kind", lit(1).alias("n")).unionByName(
        core_counts.drop("base")
    )


def _count_core_items(bases: DataFrame, core: DataFrame) -> DataFrame:
    """For each base and kind, return the number n of distinct core items that overlap the base's interval.

    Of an item's sorted intervals, only the first that ends at or after the base's start is tested for overlap.
    This prevents double counting and allows items with the same intervals to be pre-aggregated.
    """
    interval_cols = ["other_low", "other_high"]
    intervals = with_preceding_aggregates(
        core, ["patch", "kind", "item"], interval_cols, maxima={"until": "other_high"}
    )
    interval_counts = materialize(
        intervals.groupBy("patch", "kind", *interval_cols, "until").count()
    )
    distinct_bases = materialize(bases.select("base", "base.*").distinct())
    overlaps = join_in_blocks(
        distinct_bases,
        interval_counts,
        ["patch"],
        expr(f"{_OVERLAP} AND coalesce(until < low, true)"),
    )
    return overlaps.groupBy("base", "kind").agg(F.sum("count").alias("n"))
