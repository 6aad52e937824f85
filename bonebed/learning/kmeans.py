"""Deterministic k-means for low-dimensional points, in a few passes over the data.

Running many initializations on the full dataset would take hundreds of passes, so Spark first aggregates the points
into weighted grid cells, whose number does not grow with the data. The initializations run on those cells, and
the best result is then refined on all points until it converges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    lit,
    rint,
)

_NUM_INITIALIZATIONS = 16
_MAX_ITERATIONS = 200

# The grid is refined by this factor per axis until it has this many non-empty cells per centre.
_GRID_REFINEMENT_FACTOR = 4
_CELLS_PER_CENTRE = 20

# Points closer than roughly this distance are treated as identical.
_RESOLUTION = 1e-12


def fit_centres(
    points_df: DataFrame, axes: Sequence[str], k: int, tolerance: float, seed: int = 0
) -> list[list[float]]:
    """Fit ``k`` cluster centres to points in [-1, 1] on every axis, or fewer if there are fewer distinct points.

    Every cluster is non-empty, and its centre is within ``tolerance`` of the mean of its points.
    """
    cells, weights = _aggregate_to_grid(points_df, axes, k)
    if len(cells) <= k:
        return cells.tolist()
    rng = np.random.default_rng(seed)
    candidates = [
        _run_lloyd_iterations(
            cells, weights, _init_kmeans_plus_plus(cells, weights, k, rng)
        )
        for _ in range(_NUM_INITIALIZATIONS)
    ]
    centres = min(
        candidates,
        key=lambda candidate: weights
        @ _squared_distances(cells, candidate).min(axis=1),
    )

    for _ in range(_MAX_ITERATIONS):
        clusters = points_df.groupBy(nearest_centre(axes, centres.tolist()))
        means = {
            row[0]: row[1:]
            for row in clusters.agg(
                *[_deterministic_mean(axis) for axis in axes]
            ).collect()
        }
        new_centres = np.array(
            [means.get(index, centre) for index, centre in enumerate(centres)]
        )
        if (
            len(means) == k
            and np.linalg.norm(new_centres - centres, axis=1).max() <= tolerance
        ):
            return centres.tolist()
        for empty_cluster in sorted(set(range(k)) - set(means)):
            new_centres[empty_cluster] = cells[
                _squared_distances(cells, new_centres).min(axis=1).argmax()
            ]
        centres = new_centres
    raise RuntimeError(f"k-means did not settle within {_MAX_ITERATIONS} steps")


def nearest_centre(axes: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Return the 0-based index of the centre nearest to each row, breaking ties by the lowest index."""
    if not centres:
        return lit(None).cast("int")
    distance_exprs = (
        " + ".join(
            f"pow({axis} - ({coord!r}D), 2)" for axis, coord in zip(axes, centre)
        )
        for centre in centres
    )
    distances = array(*map(expr, distance_exprs))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _deterministic_mean(axis: str) -> Column:
    """Compute the mean using a decimal sum, so the result does not depend on row order."""
    return F.sum(col(axis).cast("decimal(18,16)")).cast("double") / count("*")


def _aggregate_to_grid(
    points_df: DataFrame, axes: Sequence[str], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each non-empty cell. The grid is refined only while it has too few cells."""
    cell_size = 1 / 8
    while True:
        cell = array(*[rint(col(axis) / cell_size) for axis in axes]).alias("cell")
        rows = sorted(
            points_df.groupBy(cell)
            .agg(count("*"), *[_deterministic_mean(axis) for axis in axes])
            .collect()
        )
        if (
            len(rows) >= _CELLS_PER_CENTRE * k
            or cell_size < _RESOLUTION
            or all(row[1] == 1 for row in rows)
        ):
            return np.array([row[2:] for row in rows]), np.array(
                [row[1] for row in rows], dtype=float
            )
        cell_size /= _GRID_REFINEMENT_FACTOR


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((cells[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii 2007): each new centre is the best of a few cells sampled by distance."""
    centre_indices = [rng.choice(len(cells), p=weights / weights.sum())]
    distances = _squared_distances(cells, cells[centre_indices])[:, 0]
    while len(centre_indices) < k:
        sampling_weights = weights * distances
        candidates = rng.choice(
            len(cells),
            size=2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_distances = np.minimum(
            distances[:, None], _squared_distances(cells, cells[candidates])
        )
        best_index = (weights @ candidate_distances).argmin()
        centre_indices.append(candidates[best_index])
        distances = candidate_distances[:, best_index]
    return cells[centre_indices]


def _run_lloyd_iterations(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Move each centre to the weighted mean of its cells until the cluster assignments stop changing."""
    assignments = None
    for _ in range(_MAX_ITERATIONS):
        previous_assignments = assignments
        assignments = _squared_distances(cells, centres).argmin(axis=1)
        if np.array_equal(previous_assignments, assignments):
            break
        membership_weights = (assignments == np.arange(len(centres))[:, None]) * weights
        cluster_weights = membership_weights.sum(axis=1, keepdims=True)
        centres = np.divide(
            membership_weights @ cells,
            cluster_weights,
            out=centres.copy(),
            where=cluster_weights > 0,
        )
    return centres
