"""Geospatial expressions for a spherical Earth.

Distances are computed between unit vectors, which avoids discontinuities at the antimeridian and the poles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, least, lit, radians, sin, struct

from bonebed.functions import ColumnOrName, as_column
from bonebed.functions.predicates import in_range

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: ColumnOrName = "lat", lng: ColumnOrName = "lng") -> Column:
    """Return true when latitude and longitude are within their valid ranges."""
    return in_range(lat, -90, 90) & in_range(lng, -180, 180)


def unit_vector(lat: ColumnOrName = "lat", lng: ColumnOrName = "lng") -> Column:
    """Convert latitude and longitude to a unit vector struct (x, y, z)."""
    lat = radians(as_column(lat))
    lng = radians(as_column(lng))
    return struct(
        (cos(lat) * cos(lng)).alias("x"),
        (cos(lat) * sin(lng)).alias("y"),
        sin(lat).alias("z"),
    )


def vector_length(components: Iterable[str]) -> Column:
    """Return the Euclidean norm of a vector whose components are SQL expressions."""
    return expr(
        f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
    )


def chord_distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between the vectors in two columns or struct fields."""
    return vector_length(f"{left}.{axis} - {right}.{axis}" for axis in AXES)


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


def great_circle_metres(left: str, right: str) -> Column:
    """Return the great-circle distance in metres between two unit vectors."""
    return asin(least(chord_distance(left, right) / 2, lit(1.0))) * (2 * EARTH_RADIUS_M)
