"""Exact geospatial proximity queries, implemented as equi-joins on the grid index from ``cubes``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, struct

from bonebed.functions.geo import chord_distance, metres_to_chord, great_circle_metres
from bonebed.operators.cubes import (
    DISTANCE_TOLERANCE,
    cells,
    cube_index,
    min_distance_between_cells,
    min_distance_to_cell,
    explode_cubes_in_radius,
)
from bonebed.operators.joins import join_in_blocks, lookup_join
from bonebed.operators.measures import count_where
from bonebed.sources.scratch import materialize, release

# A cube with more points than this is subdivided before any pairwise comparison.
LEAF_POINTS = 1_000

# Subdivisions per cube edge. Must be a power of two so that the grids nest exactly.
_GRID_SPLIT_FACTOR = 8


def join_within_distance(
    left: DataFrame,
    right: DataFrame,
    max_distance_m: float,
    on: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Join rows that share the ``on`` keys and whose ``at`` and ``other_at`` are at most ``max_distance_m`` apart."""
    radius = metres_to_chord(max_distance_m)
    in_range = chord_distance("at", "other_at") <= radius
    return join_in_blocks(
        explode_cubes_in_radius(left, radius, side=2 * radius),
        right.withColumn("cube", cube_index("other_at", side=2 * radius)),
        [*on, "cube"],
        in_range if condition is None else condition & in_range,
    ).drop("cube")


def find_nearest(
    queries: DataFrame,
    targets: DataFrame,
    label: str,
    max_distance_m: int,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Return the nearest target's label and distance_m for each query point with a target in range.

    Distances are rounded to whole metres before comparison, and ties are broken by the smallest label. Both
    DataFrames should be materialized and deduplicated.

    The grid is refined while any cube has more than ``leaf_points`` targets. At each level, a query point keeps
    only the cubes that could contain a target at least as close as its nearest sampled target.
    """
    radius = metres_to_chord(max_distance_m + 1)
    side = 2 * radius
    candidates = explode_cubes_in_radius(queries, radius, side)
    while (
        side > DISTANCE_TOLERANCE
        and not targets.groupBy(cube_index("at", side))
        .count()
        .filter(f"count > {leaf_points}")
        .isEmpty()
    ):
        lower_bound = min_distance_to_cell("at", "cell")
        upper_bound = F.min(chord_distance("at", "cell.sample")).over(
            Window.partitionBy(queries.columns)
        )
        coarse_candidates = candidates
        subcells = _subdivide_cells(targets, [], side)
        candidates = materialize(
            join_in_blocks(
                coarse_candidates.withColumnRenamed("cube", "parent"),
                subcells,
                ["parent"],
                lower_bound <= radius,
            )
            .withColumn("best_seen", upper_bound)
            .filter(
                lower_bound
                <= col("best_seen") + metres_to_chord(1) + DISTANCE_TOLERANCE
            )
            .select(*queries.columns, "cube")
        )
        release(coarse_candidates, subcells)
        side /= _GRID_SPLIT_FACTOR

    indexed_targets = targets.select(
        cube_index("at", side).alias("cube"), col("at").alias("other_at"), label
    )
    pairs = lookup_join(candidates, indexed_targets, ["cube"], "inner").filter(
        chord_distance("at", "other_at") <= radius
    )
    distance = floor(great_circle_metres("at", "other_at") + 0.5)
    label_distances = pairs.groupBy(*queries.columns, label).agg(
        F.min(distance).alias("distance_m")
    )
    nearest = label_distances.groupBy(queries.columns).agg(
        F.min(struct("distance_m", label)).alias("best")
    )
    return nearest.select(*queries.columns, "best.*").filter(
        col("distance_m") <= max_distance_m
    )


def build_proximity_edges(
    points: DataFrame,
    node_col: str,
    max_distance_m: float,
    by: Sequence[str] = (),
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Build (src, dst) edges that connect two nodes if and only if a path with hops of at most ``max_distance_m`` does.

    Pairs in range are not enumerated, as a dense cluster of n points has O(n^2) of them. Instead, points are binned
    into cubes small enough that all points in a cube are in range, and linked to the cube's smallest node. Two cubes
    then need one edge if any of their points are in range. Their sample points or bounding boxes usually decide
    this; otherwise dense cubes are subdivided and rechecked. ``points`` is read repeatedly and should be materialized.
    """
    radius = metres_to_chord(max_distance_m)
    edge_keys = [*by, "src", "dst"]
    side = radius / math.sqrt(3) - DISTANCE_TOLERANCE
    occupied_cells = materialize(cells(points, by, side, F.min(node_col).alias("src")))
    members = points.select(
        *by, cube_index("at", side).alias("cube"), col(node_col).alias("dst")
    )
    edges = [
        lookup_join(members, occupied_cells.select(*by, "cube", "src"), [*by, "cube"])
    ]

    bounds_in_range = (
        min_distance_between_cells("own", "other") <= radius + DISTANCE_TOLERANCE
    )
    samples_in_range = chord_distance("own.sample", "other.sample") <= radius
    is_dense = col("own.points") * col("other.points") > leaf_points**2
    pairs = _neighbouring_cells(occupied_cells, by, radius)
    while True:
        pairs = materialize(pairs.filter(bounds_in_range))
        edges.append(pairs.filter(samples_in_range))
        unresolved_count, dense_count = count_where(
            pairs, ~samples_in_range, ~samples_in_range & is_dense
        )
        if not dense_count or side <= DISTANCE_TOLERANCE:
            break
        subcells = _subdivide_cells(points, by, side)
        pairs = lookup_join(
            pairs, edges[-1].select(edge_keys).distinct(), edge_keys, "anti"
        )
        for endpoint in ("own", "other"):
            parents = materialize(
                pairs.drop(endpoint).withColumnRenamed(f"{endpoint}_cube", "parent")
            )
            children = subcells.withColumnsRenamed(
                {"cube": f"{endpoint}_cube", "cell": endpoint}
            )
            pairs = join_in_blocks(
                parents, children, [*by, "parent"], bounds_in_range
            ).drop("parent")
        side /= _GRID_SPLIT_FACTOR

    if unresolved_count:
        unresolved_pairs = lookup_join(
            pairs, edges[-1].select(edge_keys).distinct(), edge_keys, "anti"
        )
        edges.append(
            _filter_cell_pairs_by_distance(unresolved_pairs, points, by, side, radius)
        )
    return reduce(DataFrame.union, [df.select(edge_keys) for df in edges])


def _filter_cell_pairs_by_distance(
    pairs: DataFrame, points: DataFrame, by: Sequence[str], side: float, radius: float
) -> DataFrame:
    """Keep the pairs of sparse cells that have points within ``radius`` of each other."""
    cubes = pairs.select(
        *by, explode(array("own_cube", "other_cube")).alias("own_cube")
    ).distinct()
    indexed_points = points.select(*by, cube_index("at", side).alias("own_cube"), "at")
    # Exclude points in all other cells, which may be dense, to bound the rows per key in both joins.
    own_points = lookup_join(indexed_points, cubes, [*by, "own_cube"], "semi")
    other_points = own_points.withColumnsRenamed(
        {"own_cube": "other_cube", "at": "other_at"}
    )
    probes = pairs.join(own_points, [*by, "own_cube"]).filter(
        min_distance_to_cell("at", "other") <= radius + DISTANCE_TOLERANCE
    )
    return probes.join(other_points, [*by, "other_cube"]).filter(
        chord_distance("at", "other_at") <= radius
    )


def _neighbouring_cells(
    occupied_cells: DataFrame, by: Sequence[str], radius: float
) -> DataFrame:
    """Return candidate cell pairs. Each cube has a bounded number of neighbours, so the join has no hot keys."""
    # Each cell's sample is at most one cube diagonal (the radius) from the point that links it to the other cell.
    search_radius = 3 * radius
    own_cells = occupied_cells.selectExpr(
        *by, "src", "cube AS own_cube", "cell AS own", "cell.sample AS at"
    )
    other_cells = occupied_cells.selectExpr(
        *by, "src AS dst", "cube AS other_cube", "cell AS other"
    )
    other_cells = other_cells.withColumn(
        "cube", cube_index("other.sample", 2 * search_radius)
    )
    return (
        explode_cubes_in_radius(own_cells, search_radius, 2 * search_radius)
        .join(other_cells, [*by, "cube"])
        .filter("src < dst")
        .drop("at", "cube")
    )


def _subdivide_cells(points: DataFrame, by: Sequence[str], side: float) -> DataFrame:
    """Return the cells of the next finer grid, each with its parent cube."""
    return materialize(
        cells(
            points.withColumn("parent", cube_index("at", side)),
            [*by, "parent"],
            side / _GRID_SPLIT_FACTOR,
        )
    )
