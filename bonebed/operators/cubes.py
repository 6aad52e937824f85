"""Spatial index of the globe: a grid of cubes, with a bounding box for the points in each cube.

Positions are unit vectors (see ``functions.geo``) in a column named ``at``. The grid is three-dimensional,
so the poles and the antimeridian need no special handling. Distances are chord lengths on the unit sphere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, struct

from bonebed.functions.geo import AXES, vector_length

# Less than 0.1 mm on Earth, but well above any floating-point error in a distance.
DISTANCE_TOLERANCE = 1e-11


def cube_index(point: str, side: float) -> Column:
    return expr(
        f"struct({', '.join(f'floor({point}.{axis} / {side!r}D) AS {axis}' for axis in AXES)})"
    )


def explode_cubes_in_radius(df: DataFrame, radius: float, side: float) -> DataFrame:
    """Explode each row into one row per cube that may lie within ``radius`` of its position."""
    exploded = df
    for axis in AXES:
        first, last = (
            f"floor((at.{axis} {sign} {radius + DISTANCE_TOLERANCE!r}D) / {side!r}D)"
            for sign in "-+"
        )
        exploded = exploded.withColumn(
            f"_{axis}", explode(expr(f"sequence({first}, {last})"))
        )
    return exploded.selectExpr(*df.columns, "struct(_x AS x, _y AS y, _z AS z) AS cube")


def cells(
    points: DataFrame, by: Sequence[str], side: float, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each non-empty cube into a cell: its point count, a sample point and its bounding box corners."""
    low, high = (
        struct(*[agg_fn(f"at.{axis}").alias(axis) for axis in AXES])
        for agg_fn in (F.min, F.max)
    )
    cell = struct(
        count("*").alias("points"),
        F.min("at").alias("sample"),
        low.alias("low"),
        high.alias("high"),
    )
    return points.groupBy(*by, cube_index("at", side).alias("cube")).agg(
        cell.alias("cell"), *extra_aggs
    )


def min_distance_to_cell(point: str, cell: str) -> Column:
    """Return a lower bound on the distance from ``point`` to any point in the cell."""
    return _min_box_distance(point, point, f"{cell}.low", f"{cell}.high")


def max_distance_to_cell(point: str, cell: str) -> Column:
    """Return an upper bound on the distance from ``point`` to any point in the cell."""
    low, high = f"{cell}.low", f"{cell}.high"
    return vector_length(
        f"greatest({point}.{axis} - {low}.{axis}, {high}.{axis} - {point}.{axis})"
        for axis in AXES
    )


def min_distance_between_cells(cell: str, other_cell: str) -> Column:
    """Return a lower bound on the distance between any point in one cell and any point in the other."""
    return _min_box_distance(
        f"{cell}.low", f"{cell}.high", f"{other_cell}.low", f"{other_cell}.high"
    )


def _min_box_distance(low: str, high: str, other_low: str, other_high: str) -> Column:
    return vector_length(
        f"greatest({low}.{axis} - {other_high}.{axis}, {other_low}.{axis} - {high}.{axis}, 0D)"
        for axis in AXES
    )
